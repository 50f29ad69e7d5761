SELECT CAST(r AS BIGINT) AS rows, CAST(d AS BIGINT) AS distinct_rows, CAST(r - d AS BIGINT) AS duplicates
FROM (SELECT (SELECT count(*) FROM passengers) AS r, (SELECT count(*) FROM (SELECT DISTINCT * FROM passengers)) AS d)
