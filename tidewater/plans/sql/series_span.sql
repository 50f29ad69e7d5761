SELECT series_id, split, min(period) AS first_period, max(period) AS last_period, count(*) AS periods
FROM holdout_split GROUP BY series_id, split
