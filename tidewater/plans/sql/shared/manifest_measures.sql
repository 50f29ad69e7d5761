-- Non-null values of the four measures of the cleaned manifest, long form.
SELECT column_name, value FROM (
  SELECT 'age' AS column_name, CAST(age AS DOUBLE) AS value FROM cleaned_manifest
  UNION ALL SELECT 'fare', CAST(fare AS DOUBLE) FROM cleaned_manifest
  UNION ALL SELECT 'family_size', CAST(family_size AS DOUBLE) FROM cleaned_manifest
  UNION ALL SELECT 'fare_per_person', CAST(fare_per_person AS DOUBLE) FROM cleaned_manifest
) WHERE value IS NOT NULL AND NOT isnan(value)
