WITH r AS (SELECT count(*) AS n FROM passengers), c AS (
  SELECT 'voyage_id' AS column_name, count(DISTINCT voyage_id) AS distinct_count, count(*) FILTER (WHERE voyage_id IS NULL) AS null_count FROM passengers
  UNION ALL
  SELECT 'survived' AS column_name, count(DISTINCT survived) AS distinct_count, count(*) FILTER (WHERE survived IS NULL) AS null_count FROM passengers
  UNION ALL
  SELECT 'pclass' AS column_name, count(DISTINCT pclass) AS distinct_count, count(*) FILTER (WHERE pclass IS NULL) AS null_count FROM passengers
  UNION ALL
  SELECT 'sex' AS column_name, count(DISTINCT sex) AS distinct_count, count(*) FILTER (WHERE sex IS NULL) AS null_count FROM passengers
  UNION ALL
  SELECT 'age' AS column_name, count(DISTINCT age) AS distinct_count, count(*) FILTER (WHERE age IS NULL) AS null_count FROM passengers
  UNION ALL
  SELECT 'sibsp' AS column_name, count(DISTINCT sibsp) AS distinct_count, count(*) FILTER (WHERE sibsp IS NULL) AS null_count FROM passengers
  UNION ALL
  SELECT 'parch' AS column_name, count(DISTINCT parch) AS distinct_count, count(*) FILTER (WHERE parch IS NULL) AS null_count FROM passengers
  UNION ALL
  SELECT 'fare' AS column_name, count(DISTINCT fare) AS distinct_count, count(*) FILTER (WHERE fare IS NULL) AS null_count FROM passengers
  UNION ALL
  SELECT 'embarked' AS column_name, count(DISTINCT embarked) AS distinct_count, count(*) FILTER (WHERE embarked IS NULL) AS null_count FROM passengers
  UNION ALL
  SELECT 'class' AS column_name, count(DISTINCT class) AS distinct_count, count(*) FILTER (WHERE class IS NULL) AS null_count FROM passengers
  UNION ALL
  SELECT 'who' AS column_name, count(DISTINCT who) AS distinct_count, count(*) FILTER (WHERE who IS NULL) AS null_count FROM passengers
  UNION ALL
  SELECT 'adult_male' AS column_name, count(DISTINCT adult_male) AS distinct_count, count(*) FILTER (WHERE adult_male IS NULL) AS null_count FROM passengers
  UNION ALL
  SELECT 'deck' AS column_name, count(DISTINCT deck) AS distinct_count, count(*) FILTER (WHERE deck IS NULL) AS null_count FROM passengers
  UNION ALL
  SELECT 'embark_town' AS column_name, count(DISTINCT embark_town) AS distinct_count, count(*) FILTER (WHERE embark_town IS NULL) AS null_count FROM passengers
  UNION ALL
  SELECT 'alive' AS column_name, count(DISTINCT alive) AS distinct_count, count(*) FILTER (WHERE alive IS NULL) AS null_count FROM passengers
  UNION ALL
  SELECT 'alone' AS column_name, count(DISTINCT alone) AS distinct_count, count(*) FILTER (WHERE alone IS NULL) AS null_count FROM passengers
)
SELECT column_name, CAST(distinct_count AS BIGINT) AS distinct_count, CAST(null_count AS BIGINT) AS null_count,
       null_count = 0 AND distinct_count = (SELECT n FROM r) AS is_key FROM c
