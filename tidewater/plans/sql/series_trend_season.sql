-- Deviations from the mean of each calendar month give the slope.
WITH points AS (
  SELECT series_id, month(period) AS m, value AS y, row_number() OVER (PARTITION BY series_id ORDER BY period) AS x
  FROM monthly_series),
centred AS (
  SELECT *, x - avg(x) OVER (PARTITION BY series_id, m) AS dx, y - avg(y) OVER (PARTITION BY series_id, m) AS dy FROM points),
slopes AS (
  SELECT series_id, count(*) AS months, CASE WHEN count(*) >= 13 THEN sum(dx * dy) / sum(dx * dx) END AS slope
  FROM centred GROUP BY series_id),
effects AS (
  SELECT series_id, m, round(avg(y - slope * x), 9) AS effect FROM points JOIN slopes USING (series_id) GROUP BY series_id, m),
swings AS (SELECT series_id, max(effect) - min(effect) AS swing, max(effect) AS top, min(effect) AS low FROM effects GROUP BY series_id)
SELECT series_id, months, 12 * slope AS slope_per_year, swing,
       CASE WHEN swing >= 1e-6 THEN (SELECT min(m) FROM effects e WHERE e.series_id = s.series_id AND effect = top) END AS peak_month,
       CASE WHEN swing >= 1e-6 THEN (SELECT min(m) FROM effects e WHERE e.series_id = s.series_id AND effect = low) END AS trough_month
FROM slopes s JOIN swings USING (series_id)
