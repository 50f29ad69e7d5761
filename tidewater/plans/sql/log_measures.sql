SELECT *,
       CASE WHEN fare > -1 AND NOT isnan(fare) THEN ln(1 + fare) END AS fare_log,
       CASE WHEN fare_per_person > -1 AND NOT isnan(fare_per_person) THEN ln(1 + fare_per_person) END AS fare_per_person_log
FROM cleaned_manifest
