SELECT column_name, count(*) AS n,
       CASE WHEN count(*) >= 3 AND var_pop(value) > 0 THEN skewness(value) END AS skewness
FROM manifest_measures GROUP BY column_name
