SELECT pclass, sex, count(*) AS n, avg(CAST(survived AS DOUBLE)) AS rate
FROM cleaned_manifest WHERE pclass IS NOT NULL AND sex IS NOT NULL GROUP BY pclass, sex
