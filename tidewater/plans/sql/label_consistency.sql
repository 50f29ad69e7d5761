SELECT column_name, normalized, count(*) AS variants, CAST(sum(n) AS BIGINT) AS rows FROM (
  SELECT column_name, value, n, lower(regexp_replace(value, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS normalized FROM (
    SELECT column_name, value, count(*) AS n FROM (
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
    ) GROUP BY column_name, value
  )
) GROUP BY column_name, normalized HAVING count(*) > 1
