SELECT * FROM monthly_series
