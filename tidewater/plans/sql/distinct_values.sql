SELECT column_name, value, count(*) AS n FROM (
  SELECT 'sex' AS column_name, sex AS value FROM passengers
  UNION ALL
  SELECT 'embarked' AS column_name, embarked AS value FROM passengers
  UNION ALL
  SELECT 'class' AS column_name, class AS value FROM passengers
  UNION ALL
  SELECT 'who' AS column_name, who AS value FROM passengers
  UNION ALL
  SELECT 'deck' AS column_name, deck AS value FROM passengers
  UNION ALL
  SELECT 'embark_town' AS column_name, embark_town AS value FROM passengers
  UNION ALL
  SELECT 'alive' AS column_name, alive AS value FROM passengers
) GROUP BY column_name, value
