SELECT 'passenger_count' AS metric, 'overall' AS grain, CAST(NULL AS VARCHAR) AS segment, CAST(count(*) AS DOUBLE) AS value FROM cleaned_manifest
UNION ALL SELECT 'survival_rate', 'overall', NULL, avg(CAST(survived AS DOUBLE)) FROM cleaned_manifest
UNION ALL SELECT 'mean_fare', 'overall', NULL, avg(fare) FROM cleaned_manifest
UNION ALL SELECT 'mean_age', 'overall', NULL, avg(age) FROM cleaned_manifest
UNION ALL SELECT 'survival_rate_by_class', 'pclass', CAST(pclass AS VARCHAR), avg(CAST(survived AS DOUBLE)) FROM cleaned_manifest WHERE pclass IS NOT NULL GROUP BY pclass
UNION ALL SELECT 'survival_rate_by_sex', 'sex', sex, avg(CAST(survived AS DOUBLE)) FROM cleaned_manifest WHERE sex IS NOT NULL GROUP BY sex
