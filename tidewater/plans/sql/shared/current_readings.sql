-- One row per (series_id, observed_at): the version loaded last, ties to the
-- greatest value then the greatest flag (nulls last); -999.99 and NaN are null.
SELECT series_id, observed_at, value, flag, loaded_at, versions
FROM (
  SELECT series_id, observed_at, v AS value, flag, loaded_at,
         count(*) OVER (PARTITION BY series_id, observed_at) AS versions,
         row_number() OVER (PARTITION BY series_id, observed_at
                            ORDER BY loaded_at DESC, v DESC NULLS LAST, flag DESC NULLS LAST) AS rn
  FROM (SELECT *, CASE WHEN isnan(value) OR value = -999.99 THEN NULL ELSE value END AS v FROM readings) r
) ranked
WHERE rn = 1
