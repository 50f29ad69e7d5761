SELECT CAST(a AS BIGINT) AS actual, CAST(e AS BIGINT) AS expected, a = e AS passed
FROM (SELECT (SELECT count(*) FROM cleaned_manifest) AS a,
             (SELECT count(*) FROM normalized_manifest WHERE embarked IS NOT NULL AND embark_town IS NOT NULL) AS e)
