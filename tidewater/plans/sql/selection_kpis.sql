WITH sel AS (SELECT selection_id, classes, sexes, ports FROM selections),
m AS (
  SELECT s.selection_id, c.pclass, c.survived
  FROM sel s JOIN cleaned_manifest c
    ON (list_contains(list_distinct(s.classes), c.pclass) OR (c.pclass IS NULL AND list_count(s.classes) < len(s.classes)))
   AND (list_contains(list_distinct(s.sexes), c.sex) OR (c.sex IS NULL AND list_count(s.sexes) < len(s.sexes)))
   AND (list_contains(list_distinct(s.ports), c.embark_town) OR (c.embark_town IS NULL AND list_count(s.ports) < len(s.ports)))
),
t AS (SELECT selection_id, count(*) AS shown, avg(CAST(survived AS DOUBLE)) AS rate FROM m GROUP BY selection_id),
g AS (SELECT selection_id, pclass, avg(CAST(survived AS DOUBLE)) AS r FROM m WHERE pclass IS NOT NULL GROUP BY ALL),
w AS (SELECT selection_id, pclass AS worst_class, r AS worst_rate FROM (
        SELECT *, row_number() OVER (PARTITION BY selection_id ORDER BY r, pclass) AS k FROM g) WHERE k = 1)
SELECT s.selection_id, COALESCE(t.rate, 0.0) AS rate, w.worst_class, w.worst_rate,
       CAST(COALESCE(t.shown, 0) AS BIGINT) AS shown, (SELECT count(*) FROM cleaned_manifest) AS total
FROM sel s LEFT JOIN t USING (selection_id) LEFT JOIN w USING (selection_id)
