WITH m AS (
  SELECT s.selection_id, c.pclass, c.sex, c.embark_town, c.survived
  FROM selections s JOIN cleaned_manifest c
    ON (list_contains(list_distinct(s.classes), c.pclass) OR (c.pclass IS NULL AND list_count(s.classes) < len(s.classes)))
   AND (list_contains(list_distinct(s.sexes), c.sex) OR (c.sex IS NULL AND list_count(s.sexes) < len(s.sexes)))
   AND (list_contains(list_distinct(s.ports), c.embark_town) OR (c.embark_town IS NULL AND list_count(s.ports) < len(s.ports)))
),
o AS (SELECT avg(CAST(survived AS DOUBLE)) AS overall_rate FROM cleaned_manifest)
SELECT selection_id, 'pclass' AS dimension, CAST(pclass AS VARCHAR) AS segment, count(*) AS n,
       avg(CAST(survived AS DOUBLE)) AS rate, (SELECT overall_rate FROM o) AS overall_rate
FROM m WHERE pclass IS NOT NULL GROUP BY selection_id, pclass
UNION ALL
SELECT selection_id, 'sex', sex, count(*), avg(CAST(survived AS DOUBLE)), (SELECT overall_rate FROM o)
FROM m WHERE sex IS NOT NULL GROUP BY selection_id, sex
UNION ALL
SELECT selection_id, 'embark_town', embark_town, count(*), avg(CAST(survived AS DOUBLE)), (SELECT overall_rate FROM o)
FROM m WHERE embark_town IS NOT NULL GROUP BY selection_id, embark_town
