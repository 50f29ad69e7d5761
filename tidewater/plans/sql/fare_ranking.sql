SELECT * FROM (
  SELECT CAST(rank() OVER (ORDER BY fare DESC NULLS LAST) AS INTEGER) AS rank, voyage_id, pclass, sex, fare
  FROM cleaned_manifest
) WHERE rank <= 100
