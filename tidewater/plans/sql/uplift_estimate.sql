WITH s AS (
  SELECT count(*) FILTER (WHERE pclass = 3) AS n_source,
         avg(CAST(survived AS DOUBLE)) FILTER (WHERE pclass = 3) AS rate_source,
         avg(CAST(survived AS DOUBLE)) FILTER (WHERE pclass = 1) AS rate_target
  FROM cleaned_manifest
)
SELECT share, n_source, rate_source, rate_target, share * n_source * (rate_target - rate_source) AS extra
FROM (VALUES (1.0::DOUBLE), (0.5::DOUBLE)) t(share), s
