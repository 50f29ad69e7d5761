-- Data-driven bin count and width per measure.
SELECT column_name, n, bins, lo, hi_all, (hi_all - lo) / bins AS width FROM (
  SELECT column_name, n,
         CASE WHEN vmax = vmin THEN 1
              ELSE greatest(CAST(ceil((vmax - vmin) / least(greatest(2 * (q3 - q1) / pow(n, 1.0 / 3.0),
                                                                       (vmax - vmin) / (2 * sqrt(n))),
                                                              (vmax - vmin) / (log2(n) + 1))) AS INTEGER), 1) END AS bins,
         CASE WHEN vmax = vmin THEN vmin - 0.5 ELSE vmin END AS lo,
         CASE WHEN vmax = vmin THEN vmax + 0.5 ELSE vmax END AS hi_all
  FROM (SELECT column_name, CAST(count(*) AS DOUBLE) AS n, min(value) AS vmin, max(value) AS vmax,
               quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
        FROM manifest_measures GROUP BY column_name) s
) t
