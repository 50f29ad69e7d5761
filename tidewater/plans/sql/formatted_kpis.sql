WITH a AS (
  SELECT avg(CAST(survived AS DOUBLE)) AS r, avg(fare) AS f, CAST(count(*) AS DOUBLE) AS n,
         avg(CAST(age_missing AS DOUBLE)) * 100 AS m
  FROM cleaned_manifest
)
SELECT 'survival_rate' AS metric, r AS value, printf('%.1f', round_even(r * 100, 1)) || '%' AS text FROM a
UNION ALL SELECT 'mean_fare', f, '$' || printf('%.2f', round_even(f, 2)) FROM a
UNION ALL SELECT 'passengers', n, CAST(CAST(n AS BIGINT) AS VARCHAR) FROM a
UNION ALL SELECT 'age_missing_pct', m, printf('%.2f', round_even(m, 2)) FROM a
