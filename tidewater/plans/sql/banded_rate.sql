SELECT band, count(*) AS n, avg(CAST(survived AS DOUBLE)) AS rate
FROM (SELECT *, CASE WHEN family_size < 2 THEN '1' WHEN family_size < 5 THEN '2-4' ELSE '5+' END AS band
      FROM cleaned_manifest WHERE family_size IS NOT NULL)
GROUP BY band
