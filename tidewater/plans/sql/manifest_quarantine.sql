WITH labels AS (
  SELECT *, lower(regexp_replace(who, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{3000}]+$', '', 'g')) AS _who,
         lower(regexp_replace(alive, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{3000}]+$', '', 'g')) AS _alive,
         lower(regexp_replace(class, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{3000}]+$', '', 'g')) AS _class,
         lower(regexp_replace(embarked, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{3000}]+$', '', 'g')) AS _port,
         lower(regexp_replace(embark_town, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{3000}]+$', '', 'g')) AS _town
  FROM passengers),
marked AS (
  SELECT *, concat_ws(',',
    CASE WHEN adult_male <> (_who = 'man') THEN 'adult_male' END,
    CASE WHEN (survived <> 0 AND _alive <> 'yes') OR (survived = 0 AND _alive <> 'no') THEN 'alive' END,
    CASE WHEN alone <> (sibsp + parch = 0) THEN 'alone' END,
    CASE WHEN pclass NOT IN (1, 2, 3) OR _class <> ['first', 'second', 'third'][pclass] THEN 'class' END,
    CASE WHEN _port IS DISTINCT FROM left(_town, 1) THEN 'port' END) AS reasons
  FROM labels)
SELECT * EXCLUDE (_who, _alive, _class, _port, _town) FROM marked WHERE reasons <> ''
