WITH r AS (SELECT count(*) AS n FROM passengers)
SELECT CAST(NULL AS VARCHAR) AS left_out, CAST((SELECT n FROM r) - (SELECT count(*) FROM (SELECT DISTINCT * FROM passengers)) AS BIGINT) AS duplicates
UNION ALL SELECT 'voyage_id', CAST((SELECT n FROM r) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (voyage_id) FROM passengers)) AS BIGINT)
UNION ALL SELECT 'survived', CAST((SELECT n FROM r) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (survived) FROM passengers)) AS BIGINT)
UNION ALL SELECT 'pclass', CAST((SELECT n FROM r) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (pclass) FROM passengers)) AS BIGINT)
UNION ALL SELECT 'sex', CAST((SELECT n FROM r) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (sex) FROM passengers)) AS BIGINT)
UNION ALL SELECT 'age', CAST((SELECT n FROM r) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (age) FROM passengers)) AS BIGINT)
UNION ALL SELECT 'sibsp', CAST((SELECT n FROM r) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (sibsp) FROM passengers)) AS BIGINT)
UNION ALL SELECT 'parch', CAST((SELECT n FROM r) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (parch) FROM passengers)) AS BIGINT)
UNION ALL SELECT 'fare', CAST((SELECT n FROM r) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (fare) FROM passengers)) AS BIGINT)
UNION ALL SELECT 'embarked', CAST((SELECT n FROM r) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (embarked) FROM passengers)) AS BIGINT)
UNION ALL SELECT 'class', CAST((SELECT n FROM r) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (class) FROM passengers)) AS BIGINT)
UNION ALL SELECT 'who', CAST((SELECT n FROM r) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (who) FROM passengers)) AS BIGINT)
UNION ALL SELECT 'adult_male', CAST((SELECT n FROM r) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (adult_male) FROM passengers)) AS BIGINT)
UNION ALL SELECT 'deck', CAST((SELECT n FROM r) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (deck) FROM passengers)) AS BIGINT)
UNION ALL SELECT 'embark_town', CAST((SELECT n FROM r) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (embark_town) FROM passengers)) AS BIGINT)
UNION ALL SELECT 'alive', CAST((SELECT n FROM r) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (alive) FROM passengers)) AS BIGINT)
UNION ALL SELECT 'alone', CAST((SELECT n FROM r) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (alone) FROM passengers)) AS BIGINT)
