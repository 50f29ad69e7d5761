SELECT pclass, sex, count(*) AS n FROM cleaned_manifest
WHERE pclass IS NOT NULL AND sex IS NOT NULL
GROUP BY pclass, sex ORDER BY n DESC, pclass, sex LIMIT 1
