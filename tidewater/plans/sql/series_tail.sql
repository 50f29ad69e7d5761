SELECT * FROM (
  SELECT series_id, period, value, CAST(row_number() OVER (PARTITION BY series_id ORDER BY period DESC) AS INTEGER) AS rank
  FROM monthly_series
) WHERE rank <= 48
