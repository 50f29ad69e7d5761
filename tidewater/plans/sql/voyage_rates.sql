SELECT p.voyage_id, v.ship_name, v.departed_on, p.n, p.rate, p.mean_fare
FROM (SELECT voyage_id, count(*) AS n, avg(CAST(survived AS DOUBLE)) AS rate, avg(fare) AS mean_fare
      FROM cleaned_manifest GROUP BY voyage_id) p
LEFT JOIN voyages v ON v.voyage_id = p.voyage_id
