WITH k AS (
  SELECT series_id, observed_at, count(*) AS rows,
         count(DISTINCT (value, flag, loaded_at)) AS distinct_versions
  FROM readings GROUP BY series_id, observed_at
),
d AS (
  SELECT series_id, count(*) AS rows,
         count(*) - (SELECT 0) AS r2,
         count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS null_values,
         count(*) FILTER (WHERE value = -999.99) AS sentinels,
         count(*) FILTER (WHERE loaded_at > observed_at + INTERVAL 30 DAY) AS late
  FROM readings GROUP BY series_id
),
u AS (SELECT series_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM readings) GROUP BY series_id),
rv AS (SELECT series_id, count(*) FILTER (WHERE distinct_versions > 1) AS revised_keys FROM k GROUP BY series_id)
SELECT d.series_id, CAST(d.rows AS BIGINT) AS rows, CAST(d.rows - u.distinct_rows AS BIGINT) AS exact_repeats,
       CAST(rv.revised_keys AS BIGINT) AS revised_keys, CAST(d.null_values AS BIGINT) AS null_values,
       CAST(d.sentinels AS BIGINT) AS sentinels, CAST(d.late AS BIGINT) AS late,
       d.series_id IN (SELECT series_id FROM stations WHERE series_id IS NOT NULL) AS listed
FROM d JOIN u USING (series_id) JOIN rv USING (series_id)
