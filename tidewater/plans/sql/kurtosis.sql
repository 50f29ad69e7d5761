SELECT column_name, count(*) AS n,
       CASE WHEN count(*) >= 4 AND var_pop(value) > 0 THEN kurtosis(value) END AS kurtosis
FROM manifest_measures GROUP BY column_name
