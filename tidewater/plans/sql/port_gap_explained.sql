WITH people AS (SELECT embark_town, pclass, CAST(survived AS DOUBLE) AS y FROM cleaned_manifest),
overall AS (SELECT avg(y) AS rate, count(*) AS n FROM people),
classes AS (SELECT pclass, avg(y) AS rate, count(*) / (SELECT n FROM overall) AS share FROM people GROUP BY pclass),
ports AS (SELECT embark_town, count(*) AS n, avg(y) AS rate FROM people GROUP BY embark_town),
cells AS (SELECT embark_town, pclass, count(*) AS n, avg(y) AS rate FROM people GROUP BY ALL),
parts AS (
  SELECT p.embark_town, (coalesce(x.n, 0) / p.n - c.share) * c.rate AS mix,
         coalesce(x.n / p.n * (x.rate - c.rate), 0) AS within_class
  FROM ports p CROSS JOIN classes c LEFT JOIN cells x ON x.embark_town = p.embark_town AND x.pclass = c.pclass)
SELECT p.embark_town, p.n, p.rate, p.rate - (SELECT rate FROM overall) AS gap,
       sum(mix) AS mix_part, sum(within_class) AS within_part
FROM ports p JOIN parts USING (embark_town) GROUP BY ALL
