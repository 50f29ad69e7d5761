SELECT series_id, count(*) AS n, avg(abs(actual - forecast)) AS mae FROM seasonal_naive_forecast GROUP BY series_id
