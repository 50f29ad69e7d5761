SELECT pclass, who, count(*) AS n, avg(CAST(survived AS DOUBLE)) AS rate
FROM cleaned_manifest WHERE pclass IS NOT NULL AND who IS NOT NULL GROUP BY pclass, who
