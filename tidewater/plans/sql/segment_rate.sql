SELECT count(*) FILTER (WHERE pclass = 3 AND sex = 'male') AS n,
       avg(CAST(survived AS DOUBLE)) FILTER (WHERE pclass = 3 AND sex = 'male') AS rate
FROM cleaned_manifest
