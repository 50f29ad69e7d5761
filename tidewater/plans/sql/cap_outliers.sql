WITH f AS (SELECT lower_fence AS lo, upper_fence AS hi FROM measure_fences WHERE column_name = 'fare')
SELECT voyage_id, pclass, sex,
       CASE WHEN fare < f.lo THEN f.lo WHEN fare > f.hi THEN f.hi ELSE fare END AS fare,
       COALESCE(fare < f.lo OR fare > f.hi, false) AS fare_capped
FROM cleaned_manifest, f
