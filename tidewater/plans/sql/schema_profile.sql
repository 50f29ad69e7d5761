SELECT CAST(p AS INTEGER) AS position, column_name, data_type, non_null FROM (VALUES
 (1, 'voyage_id', 'bigint', (SELECT count(voyage_id) FROM passengers)),
 (2, 'survived', 'int', (SELECT count(survived) FROM passengers)),
 (3, 'pclass', 'int', (SELECT count(pclass) FROM passengers)),
 (4, 'sex', 'string', (SELECT count(sex) FROM passengers)),
 (5, 'age', 'double', (SELECT count(age) FROM passengers)),
 (6, 'sibsp', 'int', (SELECT count(sibsp) FROM passengers)),
 (7, 'parch', 'int', (SELECT count(parch) FROM passengers)),
 (8, 'fare', 'double', (SELECT count(fare) FROM passengers)),
 (9, 'embarked', 'string', (SELECT count(embarked) FROM passengers)),
 (10, 'class', 'string', (SELECT count(class) FROM passengers)),
 (11, 'who', 'string', (SELECT count(who) FROM passengers)),
 (12, 'adult_male', 'boolean', (SELECT count(adult_male) FROM passengers)),
 (13, 'deck', 'string', (SELECT count(deck) FROM passengers)),
 (14, 'embark_town', 'string', (SELECT count(embark_town) FROM passengers)),
 (15, 'alive', 'string', (SELECT count(alive) FROM passengers)),
 (16, 'alone', 'boolean', (SELECT count(alone) FROM passengers))
) t(p, column_name, data_type, non_null)
