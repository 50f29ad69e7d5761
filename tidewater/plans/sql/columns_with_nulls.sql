WITH m AS (
  SELECT * FROM (VALUES
   (1, 'voyage_id', (SELECT count(*) FILTER (WHERE voyage_id IS NULL) FROM passengers)),
   (2, 'survived', (SELECT count(*) FILTER (WHERE survived IS NULL) FROM passengers)),
   (3, 'pclass', (SELECT count(*) FILTER (WHERE pclass IS NULL) FROM passengers)),
   (4, 'sex', (SELECT count(*) FILTER (WHERE sex IS NULL) FROM passengers)),
   (5, 'age', (SELECT count(*) FILTER (WHERE age IS NULL OR isnan(age)) FROM passengers)),
   (6, 'sibsp', (SELECT count(*) FILTER (WHERE sibsp IS NULL) FROM passengers)),
   (7, 'parch', (SELECT count(*) FILTER (WHERE parch IS NULL) FROM passengers)),
   (8, 'fare', (SELECT count(*) FILTER (WHERE fare IS NULL OR isnan(fare)) FROM passengers)),
   (9, 'embarked', (SELECT count(*) FILTER (WHERE embarked IS NULL) FROM passengers)),
   (10, 'class', (SELECT count(*) FILTER (WHERE class IS NULL) FROM passengers)),
   (11, 'who', (SELECT count(*) FILTER (WHERE who IS NULL) FROM passengers)),
   (12, 'adult_male', (SELECT count(*) FILTER (WHERE adult_male IS NULL) FROM passengers)),
   (13, 'deck', (SELECT count(*) FILTER (WHERE deck IS NULL) FROM passengers)),
   (14, 'embark_town', (SELECT count(*) FILTER (WHERE embark_town IS NULL) FROM passengers)),
   (15, 'alive', (SELECT count(*) FILTER (WHERE alive IS NULL) FROM passengers)),
   (16, 'alone', (SELECT count(*) FILTER (WHERE alone IS NULL) FROM passengers))
  ) t(pos, column_name, missing_count)
)
SELECT * FROM (
  SELECT column_name, missing_count,
         round_even(100.0 * missing_count / (SELECT count(*) FROM passengers), 2) AS missing_pct,
         CAST(row_number() OVER (ORDER BY missing_count DESC, pos) AS INTEGER) AS rank
  FROM m
) WHERE missing_count > 0
