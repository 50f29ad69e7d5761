-- The last 24 months of each monthly series are test, earlier ones train.
SELECT series_id, period,
       CAST(row_number() OVER (PARTITION BY series_id ORDER BY period) AS INTEGER) AS position,
       CASE WHEN row_number() OVER (PARTITION BY series_id ORDER BY period)
                 > count(*) OVER (PARTITION BY series_id) - 24 THEN 'test' ELSE 'train' END AS split,
       value
FROM monthly_series
