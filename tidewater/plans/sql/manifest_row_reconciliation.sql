WITH c AS (
  SELECT (SELECT count(*) FROM passengers) AS raw,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM passengers) d) AS dedup,
         (SELECT count(*) FROM cleaned_manifest) AS cleaned
)
SELECT CAST(0 AS INTEGER) AS stage_no, 'raw' AS stage, CAST(raw AS BIGINT) AS rows_after, CAST(NULL AS BIGINT) AS rows_removed FROM c
UNION ALL SELECT 1, 'deduplicated', dedup, raw - dedup FROM c
UNION ALL SELECT 2, 'complete_port', cleaned, dedup - cleaned FROM c
