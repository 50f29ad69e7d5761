SELECT * FROM seasonal_naive_forecast
