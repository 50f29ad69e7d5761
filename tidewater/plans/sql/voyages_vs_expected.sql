SELECT p.voyage_id, v.ship_name, v.departed_on, p.n, p.survivors, p.expected, p.survivors - p.expected AS difference,
       (p.survivors - p.expected) / NULLIF(sqrt(p.variance), 0) AS z
FROM (
  SELECT c.voyage_id, count(*) AS n, count(*) FILTER (WHERE c.survived) AS survivors,
         sum(r.chance) AS expected, sum(r.chance * (1 - r.chance)) AS variance
  FROM cleaned_manifest c
  JOIN (SELECT pclass, sex, avg(CAST(survived AS DOUBLE)) AS chance FROM cleaned_manifest GROUP BY ALL) r
    ON r.pclass = c.pclass AND r.sex = c.sex
  GROUP BY c.voyage_id
) p
LEFT JOIN voyages v ON v.voyage_id = p.voyage_id
