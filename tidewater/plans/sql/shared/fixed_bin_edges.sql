-- Thirty equal bins over each measure's range (a constant measure spans v +- 0.5).
SELECT column_name, 30 AS bins, lo, hi_all, (hi_all - lo) / 30 AS width FROM (
  SELECT column_name,
         CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
         CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi_all
  FROM manifest_measures GROUP BY column_name
) s
