SELECT 'pclass' AS column_name, CAST(v AS VARCHAR) AS level, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT pclass AS v FROM cleaned_manifest WHERE pclass IS NOT NULL)
UNION ALL SELECT 'sex', v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) FROM (SELECT DISTINCT sex AS v FROM cleaned_manifest WHERE sex IS NOT NULL)
UNION ALL SELECT 'embark_town', v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) FROM (SELECT DISTINCT embark_town AS v FROM cleaned_manifest WHERE embark_town IS NOT NULL)
UNION ALL SELECT 'who', v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) FROM (SELECT DISTINCT who AS v FROM cleaned_manifest WHERE who IS NOT NULL)
