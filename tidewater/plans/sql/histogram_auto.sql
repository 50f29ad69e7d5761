WITH e AS (SELECT column_name, bins, lo, hi_all, width FROM auto_bin_edges),
g AS (SELECT m.column_name, m.value, e.lo, e.width, e.bins,
             least(greatest(CAST(floor((m.value - e.lo) / e.width) AS INTEGER) + 1, 1), e.bins) AS guess
      FROM manifest_measures m JOIN e USING (column_name)),
b AS (SELECT column_name,
             CASE WHEN value < lo + (guess - 1) * width AND guess > 1 THEN guess - 1
                  WHEN value >= lo + guess * width AND guess < bins THEN guess + 1
                  ELSE guess END AS bin
      FROM g),
c AS (SELECT column_name, bin, count(*) AS n FROM b GROUP BY ALL),
grid AS (SELECT column_name, lo, width, bins, hi_all, unnest(generate_series(1, bins)) AS bin FROM e)
SELECT grid.column_name, CAST(grid.bin AS INTEGER) AS bin, grid.lo + (grid.bin - 1) * grid.width AS lo,
       CASE WHEN grid.bin = grid.bins THEN grid.hi_all ELSE grid.lo + grid.bin * grid.width END AS hi,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS n
FROM grid LEFT JOIN c ON c.column_name = grid.column_name AND c.bin = grid.bin
