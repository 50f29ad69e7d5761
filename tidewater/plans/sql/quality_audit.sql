WITH r AS (SELECT count(*) AS n FROM passengers),
nulls AS (
  SELECT column_name, missing_count FROM (VALUES
   ('voyage_id', (SELECT count(*) FILTER (WHERE voyage_id IS NULL) FROM passengers)),
   ('survived', (SELECT count(*) FILTER (WHERE survived IS NULL) FROM passengers)),
   ('pclass', (SELECT count(*) FILTER (WHERE pclass IS NULL) FROM passengers)),
   ('sex', (SELECT count(*) FILTER (WHERE sex IS NULL) FROM passengers)),
   ('age', (SELECT count(*) FILTER (WHERE age IS NULL OR isnan(age)) FROM passengers)),
   ('sibsp', (SELECT count(*) FILTER (WHERE sibsp IS NULL) FROM passengers)),
   ('parch', (SELECT count(*) FILTER (WHERE parch IS NULL) FROM passengers)),
   ('fare', (SELECT count(*) FILTER (WHERE fare IS NULL OR isnan(fare)) FROM passengers)),
   ('embarked', (SELECT count(*) FILTER (WHERE embarked IS NULL) FROM passengers)),
   ('class', (SELECT count(*) FILTER (WHERE class IS NULL) FROM passengers)),
   ('who', (SELECT count(*) FILTER (WHERE who IS NULL) FROM passengers)),
   ('adult_male', (SELECT count(*) FILTER (WHERE adult_male IS NULL) FROM passengers)),
   ('deck', (SELECT count(*) FILTER (WHERE deck IS NULL) FROM passengers)),
   ('embark_town', (SELECT count(*) FILTER (WHERE embark_town IS NULL) FROM passengers)),
   ('alive', (SELECT count(*) FILTER (WHERE alive IS NULL) FROM passengers)),
   ('alone', (SELECT count(*) FILTER (WHERE alone IS NULL) FROM passengers))
  ) t(column_name, missing_count)
),
dups AS (SELECT (SELECT n FROM r) - (SELECT count(*) FROM (SELECT DISTINCT * FROM passengers)) AS d),
labels AS (
  SELECT DISTINCT column_name FROM (
    SELECT column_name, lower(regexp_replace(value, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS normalized, count(DISTINCT value) AS v
    FROM (
      SELECT 'sex' AS column_name, sex AS value FROM passengers WHERE sex IS NOT NULL
      UNION ALL
      SELECT 'embarked' AS column_name, embarked AS value FROM passengers WHERE embarked IS NOT NULL
      UNION ALL
      SELECT 'class' AS column_name, class AS value FROM passengers WHERE class IS NOT NULL
      UNION ALL
      SELECT 'who' AS column_name, who AS value FROM passengers WHERE who IS NOT NULL
      UNION ALL
      SELECT 'deck' AS column_name, deck AS value FROM passengers WHERE deck IS NOT NULL
      UNION ALL
      SELECT 'embark_town' AS column_name, embark_town AS value FROM passengers WHERE embark_town IS NOT NULL
      UNION ALL
      SELECT 'alive' AS column_name, alive AS value FROM passengers WHERE alive IS NOT NULL
    ) GROUP BY ALL
  ) WHERE v > 1
),
keys AS (
  SELECT count(*) AS k FROM (
    SELECT 'voyage_id' AS c FROM passengers HAVING count(*) FILTER (WHERE voyage_id IS NULL) = 0 AND count(DISTINCT voyage_id) = count(*)
    UNION ALL
    SELECT 'survived' AS c FROM passengers HAVING count(*) FILTER (WHERE survived IS NULL) = 0 AND count(DISTINCT survived) = count(*)
    UNION ALL
    SELECT 'pclass' AS c FROM passengers HAVING count(*) FILTER (WHERE pclass IS NULL) = 0 AND count(DISTINCT pclass) = count(*)
    UNION ALL
    SELECT 'sex' AS c FROM passengers HAVING count(*) FILTER (WHERE sex IS NULL) = 0 AND count(DISTINCT sex) = count(*)
    UNION ALL
    SELECT 'age' AS c FROM passengers HAVING count(*) FILTER (WHERE age IS NULL) = 0 AND count(DISTINCT age) = count(*)
    UNION ALL
    SELECT 'sibsp' AS c FROM passengers HAVING count(*) FILTER (WHERE sibsp IS NULL) = 0 AND count(DISTINCT sibsp) = count(*)
    UNION ALL
    SELECT 'parch' AS c FROM passengers HAVING count(*) FILTER (WHERE parch IS NULL) = 0 AND count(DISTINCT parch) = count(*)
    UNION ALL
    SELECT 'fare' AS c FROM passengers HAVING count(*) FILTER (WHERE fare IS NULL) = 0 AND count(DISTINCT fare) = count(*)
    UNION ALL
    SELECT 'embarked' AS c FROM passengers HAVING count(*) FILTER (WHERE embarked IS NULL) = 0 AND count(DISTINCT embarked) = count(*)
    UNION ALL
    SELECT 'class' AS c FROM passengers HAVING count(*) FILTER (WHERE class IS NULL) = 0 AND count(DISTINCT class) = count(*)
    UNION ALL
    SELECT 'who' AS c FROM passengers HAVING count(*) FILTER (WHERE who IS NULL) = 0 AND count(DISTINCT who) = count(*)
    UNION ALL
    SELECT 'adult_male' AS c FROM passengers HAVING count(*) FILTER (WHERE adult_male IS NULL) = 0 AND count(DISTINCT adult_male) = count(*)
    UNION ALL
    SELECT 'deck' AS c FROM passengers HAVING count(*) FILTER (WHERE deck IS NULL) = 0 AND count(DISTINCT deck) = count(*)
    UNION ALL
    SELECT 'embark_town' AS c FROM passengers HAVING count(*) FILTER (WHERE embark_town IS NULL) = 0 AND count(DISTINCT embark_town) = count(*)
    UNION ALL
    SELECT 'alive' AS c FROM passengers HAVING count(*) FILTER (WHERE alive IS NULL) = 0 AND count(DISTINCT alive) = count(*)
    UNION ALL
    SELECT 'alone' AS c FROM passengers HAVING count(*) FILTER (WHERE alone IS NULL) = 0 AND count(DISTINCT alone) = count(*)
  )
),
skew AS (
  SELECT column_name, s FROM (
    SELECT 'survived' AS column_name, CASE WHEN count(survived) >= 3 AND var_pop(survived) > 0 THEN skewness(survived) END AS s FROM passengers WHERE survived IS NOT NULL
    UNION ALL
    SELECT 'pclass' AS column_name, CASE WHEN count(pclass) >= 3 AND var_pop(pclass) > 0 THEN skewness(pclass) END AS s FROM passengers WHERE pclass IS NOT NULL
    UNION ALL
    SELECT 'age' AS column_name, CASE WHEN count(age) >= 3 AND var_pop(age) > 0 THEN skewness(age) END AS s FROM passengers WHERE age IS NOT NULL AND NOT isnan(age)
    UNION ALL
    SELECT 'sibsp' AS column_name, CASE WHEN count(sibsp) >= 3 AND var_pop(sibsp) > 0 THEN skewness(sibsp) END AS s FROM passengers WHERE sibsp IS NOT NULL
    UNION ALL
    SELECT 'parch' AS column_name, CASE WHEN count(parch) >= 3 AND var_pop(parch) > 0 THEN skewness(parch) END AS s FROM passengers WHERE parch IS NOT NULL
    UNION ALL
    SELECT 'fare' AS column_name, CASE WHEN count(fare) >= 3 AND var_pop(fare) > 0 THEN skewness(fare) END AS s FROM passengers WHERE fare IS NOT NULL AND NOT isnan(fare)
  ) WHERE abs(s) > 2
),
issues AS (
  SELECT 'nulls' AS "check", column_name, missing_count / (SELECT n FROM r) AS measure FROM nulls WHERE missing_count > 0
  UNION ALL SELECT 'duplicates', NULL, d / (SELECT n FROM r) FROM dups WHERE d > 0
  UNION ALL SELECT 'label_variants', column_name, NULL FROM labels
  UNION ALL SELECT 'no_key', NULL, NULL FROM keys WHERE k = 0
  UNION ALL SELECT 'skew', column_name, s FROM skew
)
SELECT "check", column_name, CAST(measure AS DOUBLE) AS measure,
       CASE WHEN "check" IN ('nulls', 'duplicates') AND measure >= 0.10 THEN 'high'
            WHEN "check" = 'skew' THEN 'medium' ELSE 'low' END AS severity,
       CASE "check" WHEN 'nulls' THEN 'impute (median or mode), flag, or drop the column if too sparse'
                  WHEN 'duplicates' THEN 'drop whole-row repeats before any other step'
                  WHEN 'label_variants' THEN 'strip white space and lower-case the labels'
                  WHEN 'no_key' THEN 'add a surrogate row key; order-dependent steps need one'
                  ELSE 'log-transform or cap at the box-plot fences before modelling' END AS fix
FROM issues
