SELECT 'voyage_id' AS column_name, count(*) FILTER (WHERE voyage_id < 0) AS negatives, count(*) FILTER (WHERE voyage_id = 0) AS zeros, count(*) FILTER (WHERE voyage_id IS NULL) AS nulls FROM passengers
UNION ALL
SELECT 'survived', count(*) FILTER (WHERE survived < 0), count(*) FILTER (WHERE survived = 0), count(*) FILTER (WHERE survived IS NULL) FROM passengers
UNION ALL
SELECT 'pclass', count(*) FILTER (WHERE pclass < 0), count(*) FILTER (WHERE pclass = 0), count(*) FILTER (WHERE pclass IS NULL) FROM passengers
UNION ALL
SELECT 'age', count(*) FILTER (WHERE age < 0), count(*) FILTER (WHERE age = 0), count(*) FILTER (WHERE age IS NULL OR isnan(age)) FROM passengers
UNION ALL
SELECT 'sibsp', count(*) FILTER (WHERE sibsp < 0), count(*) FILTER (WHERE sibsp = 0), count(*) FILTER (WHERE sibsp IS NULL) FROM passengers
UNION ALL
SELECT 'parch', count(*) FILTER (WHERE parch < 0), count(*) FILTER (WHERE parch = 0), count(*) FILTER (WHERE parch IS NULL) FROM passengers
UNION ALL
SELECT 'fare', count(*) FILTER (WHERE fare < 0), count(*) FILTER (WHERE fare = 0), count(*) FILTER (WHERE fare IS NULL OR isnan(fare)) FROM passengers
