WITH r AS (SELECT CAST(age AS DOUBLE) AS a, fare AS f, survived FROM cleaned_manifest
           WHERE age IS NOT NULL AND fare IS NOT NULL AND NOT isnan(age) AND NOT isnan(fare)),
s AS (SELECT CASE WHEN min(a) = max(a) THEN min(a) - 0.5 ELSE min(a) END AS alo,
             CASE WHEN min(a) = max(a) THEN max(a) + 0.5 ELSE max(a) END AS ahi,
             CASE WHEN min(f) = max(f) THEN min(f) - 0.5 ELSE min(f) END AS flo,
             CASE WHEN min(f) = max(f) THEN max(f) + 0.5 ELSE max(f) END AS fhi FROM r),
w AS (SELECT r.*, alo, (ahi - alo) / 20 AS aw, flo, (fhi - flo) / 20 AS fw FROM r, s),
g AS (SELECT *, least(greatest(CAST(floor((a - alo) / aw) AS INTEGER) + 1, 1), 20) AS ag,
                least(greatest(CAST(floor((f - flo) / fw) AS INTEGER) + 1, 1), 20) AS fg FROM w),
b AS (SELECT survived,
             CASE WHEN a < alo + (ag - 1) * aw AND ag > 1 THEN ag - 1
                  WHEN a >= alo + ag * aw AND ag < 20 THEN ag + 1 ELSE ag END AS age_bin,
             CASE WHEN f < flo + (fg - 1) * fw AND fg > 1 THEN fg - 1
                  WHEN f >= flo + fg * fw AND fg < 20 THEN fg + 1 ELSE fg END AS fare_bin
      FROM g)
SELECT CAST(age_bin AS INTEGER) AS age_bin, CAST(fare_bin AS INTEGER) AS fare_bin, survived, count(*) AS n
FROM b GROUP BY ALL
