WITH b AS (SELECT survived, age, fare FROM cleaned_manifest WHERE age IS NOT NULL AND fare IS NOT NULL),
g AS (
  SELECT CAST(NULL AS BOOLEAN) AS survived, count(*) AS n, covar_samp(age, fare) AS c, stddev_samp(age) AS sa, stddev_samp(fare) AS sb FROM b
  UNION ALL SELECT survived, count(*), covar_samp(age, fare), stddev_samp(age), stddev_samp(fare) FROM b GROUP BY survived
)
SELECT survived, n, CASE WHEN n >= 2 AND sa > 0 AND sb > 0 THEN greatest(-1.0, least(1.0, c / (sa * sb))) END AS r FROM g
