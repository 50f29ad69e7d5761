WITH f AS (SELECT CAST(age AS DOUBLE) AS age, CASE WHEN fare > -1 THEN ln(1 + fare) END AS fare_log,
                  CAST(family_size AS DOUBLE) AS family_size FROM cleaned_manifest),
k AS (SELECT * FROM f WHERE age IS NOT NULL AND fare_log IS NOT NULL AND family_size IS NOT NULL
      AND NOT isnan(age) AND NOT isnan(fare_log) AND NOT isnan(family_size)),
s AS (SELECT avg(age) AS ma, stddev_pop(age) AS sa, avg(fare_log) AS mf, stddev_pop(fare_log) AS sf,
             avg(family_size) AS mz, stddev_pop(family_size) AS sz FROM k)
SELECT age, fare_log, family_size,
       CASE WHEN sa > 0 THEN (age - ma) / sa ELSE 0.0 END AS age_scaled,
       CASE WHEN sf > 0 THEN (fare_log - mf) / sf ELSE 0.0 END AS fare_log_scaled,
       CASE WHEN sz > 0 THEN (family_size - mz) / sz ELSE 0.0 END AS family_size_scaled
FROM k, s
