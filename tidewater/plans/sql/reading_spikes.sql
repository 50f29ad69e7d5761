SELECT series_id, observed_at, value, flag, usual, deviation, spread
FROM (
  SELECT *, median(abs(deviation)) OVER (PARTITION BY series_id) AS spread
  FROM (
    SELECT *, value - usual AS deviation
    FROM (
      SELECT *, median(value) OVER (PARTITION BY series_id, date_trunc('quarter', observed_at)) AS usual
      FROM current_readings WHERE value IS NOT NULL
    ) q
  ) d
) s
WHERE abs(deviation) > 10 * spread + 1e-6
