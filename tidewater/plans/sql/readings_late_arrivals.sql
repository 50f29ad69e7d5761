-- Rows loaded, rows loaded more than 30 days after observation, their
-- percentage and the longest delay in days, per series and UTC load month.
SELECT series_id,
       last_day(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE)) AS load_month,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE loaded_at > observed_at + INTERVAL 30 DAY) AS BIGINT) AS late,
       100.0 * count(*) FILTER (WHERE loaded_at > observed_at + INTERVAL 30 DAY) / count(*) AS late_pct,
       max(epoch_us(loaded_at) - epoch_us(observed_at)) / 86400e6 AS max_delay_days
FROM readings
GROUP BY series_id, last_day(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE))
