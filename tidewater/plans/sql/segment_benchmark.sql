WITH o AS (SELECT avg(CAST(survived AS DOUBLE)) AS overall_rate FROM cleaned_manifest),
s AS (
  SELECT 'overall' AS grain, CAST(NULL AS VARCHAR) AS segment, count(*) AS n, avg(CAST(survived AS DOUBLE)) AS rate FROM cleaned_manifest
  UNION ALL SELECT 'pclass', CAST(pclass AS VARCHAR), count(*), avg(CAST(survived AS DOUBLE)) FROM cleaned_manifest WHERE pclass IS NOT NULL GROUP BY pclass
  UNION ALL SELECT 'sex', sex, count(*), avg(CAST(survived AS DOUBLE)) FROM cleaned_manifest WHERE sex IS NOT NULL GROUP BY sex
  UNION ALL SELECT 'pclass_sex', CAST(pclass AS VARCHAR) || '|' || sex, count(*), avg(CAST(survived AS DOUBLE))
            FROM cleaned_manifest WHERE pclass IS NOT NULL AND sex IS NOT NULL GROUP BY pclass, sex
)
SELECT grain, segment, n, rate, overall_rate,
       CASE WHEN overall_rate = 0 THEN NULL ELSE rate / overall_rate END AS ratio_to_overall,
       rate - overall_rate AS diff_to_overall
FROM s, o
