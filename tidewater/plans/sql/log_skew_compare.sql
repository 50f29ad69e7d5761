WITH raw AS (SELECT column_name,
                    CASE WHEN count(*) >= 3 AND var_pop(value) > 0 THEN skewness(value) END AS skew_raw
             FROM manifest_measures WHERE column_name <> 'age' GROUP BY column_name),
lg AS (SELECT column_name,
              CASE WHEN count(*) >= 3 AND var_pop(lv) > 0 THEN skewness(lv) END AS skew_log
       FROM (SELECT column_name, ln(1 + value) AS lv FROM manifest_measures WHERE value > -1 AND column_name <> 'age')
       GROUP BY column_name)
SELECT raw.column_name, skew_raw, skew_log FROM raw LEFT JOIN lg USING (column_name)
