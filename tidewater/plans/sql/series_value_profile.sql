SELECT k.series_id, CAST(COALESCE(v.n, 0) AS BIGINT) AS n, v.mean, v.std, v.min, v.q1, v.median, v.q3, v.max, v.skewness
FROM (SELECT DISTINCT series_id FROM current_readings) k
LEFT JOIN (
  SELECT series_id, count(*) AS n, avg(value) AS mean, CASE WHEN count(*) >= 2 THEN stddev_samp(value) END AS std,
         min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3, max(value) AS max,
         CASE WHEN count(*) >= 3 AND var_pop(value) > 0 THEN skewness(value) END AS skewness
  FROM current_readings WHERE value IS NOT NULL GROUP BY series_id
) v ON v.series_id = k.series_id
