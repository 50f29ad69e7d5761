WITH r AS (
  SELECT 'pclass' AS dimension, CAST(pclass AS VARCHAR) AS value, avg(CAST(survived AS DOUBLE)) AS rate FROM cleaned_manifest WHERE pclass IS NOT NULL GROUP BY pclass
  UNION ALL SELECT 'sex', sex, avg(CAST(survived AS DOUBLE)) FROM cleaned_manifest WHERE sex IS NOT NULL GROUP BY sex
  UNION ALL SELECT 'embark_town', embark_town, avg(CAST(survived AS DOUBLE)) FROM cleaned_manifest WHERE embark_town IS NOT NULL GROUP BY embark_town
  UNION ALL SELECT 'who', who, avg(CAST(survived AS DOUBLE)) FROM cleaned_manifest WHERE who IS NOT NULL GROUP BY who
),
b AS (SELECT dimension, value AS best, rate AS best_rate FROM (
        SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY rate DESC, value) AS k FROM r) WHERE k = 1),
w AS (SELECT dimension, value AS worst, rate AS worst_rate FROM (
        SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY rate ASC, value) AS k FROM r) WHERE k = 1),
g AS (SELECT b.dimension, best, best_rate, worst, worst_rate, best_rate - worst_rate AS gap,
             CASE WHEN worst_rate = 0 THEN NULL ELSE best_rate / worst_rate END AS ratio
      FROM b JOIN w USING (dimension))
SELECT *, CAST(row_number() OVER (ORDER BY gap DESC NULLS LAST, dimension) AS INTEGER) AS rank FROM g
