SELECT series_id, last_day(CAST(observed_at AT TIME ZONE 'UTC' AS DATE)) AS month_end,
       count(value) AS n, avg(value) AS mean_value
FROM current_readings GROUP BY ALL
