-- Month-end means of current values per series, every month from the first
-- to the last month with a value, empty months forward-filled.
SELECT c.series_id, c.period,
       last_value(m.mean_value IGNORE NULLS) OVER (
           PARTITION BY c.series_id ORDER BY c.period
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value,
       m.mean_value IS NULL AS was_filled
FROM (
  SELECT series_id, last_day(CAST(month_start AS DATE)) AS period
  FROM (
    SELECT series_id,
           unnest(generate_series(CAST(date_trunc('month', min(period)) AS TIMESTAMP),
                                  CAST(date_trunc('month', max(period)) AS TIMESTAMP),
                                  INTERVAL 1 MONTH)) AS month_start
    FROM (SELECT series_id, last_day(CAST(observed_at AT TIME ZONE 'UTC' AS DATE)) AS period
          FROM current_readings WHERE value IS NOT NULL) v
    GROUP BY series_id
  ) s
) c
LEFT JOIN (
  SELECT series_id, last_day(CAST(observed_at AT TIME ZONE 'UTC' AS DATE)) AS period, avg(value) AS mean_value
  FROM current_readings WHERE value IS NOT NULL
  GROUP BY ALL
) m ON m.series_id = c.series_id AND m.period = c.period
