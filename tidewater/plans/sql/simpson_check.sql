WITH o AS (SELECT sex AS g, avg(CAST(survived AS DOUBLE)) AS rate FROM cleaned_manifest WHERE sex IS NOT NULL GROUP BY sex),
s AS (SELECT sex AS g, pclass AS s, avg(CAST(survived AS DOUBLE)) AS rate FROM cleaned_manifest
      WHERE sex IS NOT NULL AND pclass IS NOT NULL GROUP BY sex, pclass),
p AS (SELECT a.g AS group_a, b.g AS group_b, a.rate - b.rate AS overall_diff FROM o a JOIN o b ON a.g < b.g),
d AS (SELECT a.g AS group_a, b.g AS group_b, a.rate - b.rate AS d FROM s a JOIN s b ON a.s = b.s AND a.g < b.g),
j AS (SELECT p.*, d.d FROM p LEFT JOIN d USING (group_a, group_b))
SELECT group_a, group_b, overall_diff, count(d) AS strata,
       count(*) FILTER (WHERE sign(d) = sign(overall_diff) AND sign(overall_diff) <> 0) AS same_sign,
       count(d) > 0 AND count(*) FILTER (WHERE sign(d) = sign(overall_diff) AND sign(overall_diff) <> 0) = 0
         AND count(*) FILTER (WHERE sign(d) = -sign(overall_diff) AND sign(overall_diff) <> 0) = count(d) AS reversal
FROM j GROUP BY group_a, group_b, overall_diff
