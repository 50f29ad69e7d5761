SELECT family_size, count(*) AS n, avg(CAST(survived AS DOUBLE)) AS rate
FROM cleaned_manifest WHERE family_size IS NOT NULL GROUP BY family_size
