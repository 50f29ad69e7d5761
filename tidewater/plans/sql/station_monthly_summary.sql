SELECT m.series_id, s.station_code, s.unit, m.first_period, m.last_period, m.periods, m.filled, m.mean_value
FROM (SELECT series_id, min(period) AS first_period, max(period) AS last_period, count(*) AS periods,
             count(*) FILTER (WHERE was_filled) AS filled, avg(value) AS mean_value
      FROM monthly_series GROUP BY series_id) m
LEFT JOIN stations s ON s.series_id = m.series_id
