SELECT column_name, q, value FROM (
  SELECT column_name,
         unnest(CAST([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9] AS DOUBLE[])) AS q,
         unnest(quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])) AS value
  FROM manifest_measures WHERE column_name IN ('age', 'fare') GROUP BY column_name
)
