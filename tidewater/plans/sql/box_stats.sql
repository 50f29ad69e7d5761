SELECT f.column_name, f.q1, f.median, f.q3, f.lower_fence, f.upper_fence,
       min(m.value) FILTER (WHERE m.value >= f.lower_fence) AS lower_whisker,
       max(m.value) FILTER (WHERE m.value <= f.upper_fence) AS upper_whisker,
       count(*) FILTER (WHERE m.value < f.lower_fence OR m.value > f.upper_fence) AS outliers
FROM measure_fences f JOIN manifest_measures m USING (column_name)
GROUP BY f.column_name, f.q1, f.median, f.q3, f.lower_fence, f.upper_fence
