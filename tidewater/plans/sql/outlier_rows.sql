WITH f AS (SELECT lower_fence, upper_fence FROM measure_fences WHERE column_name = 'fare')
SELECT voyage_id, pclass, sex, fare,
       CASE WHEN fare < (SELECT lower_fence FROM f) THEN 'low' ELSE 'high' END AS side
FROM cleaned_manifest
WHERE fare < (SELECT lower_fence FROM f) OR fare > (SELECT upper_fence FROM f)
