WITH m AS (SELECT embark_town AS mode FROM normalized_manifest WHERE embark_town IS NOT NULL
           GROUP BY embark_town ORDER BY count(*) DESC, embark_town LIMIT 1)
SELECT voyage_id, pclass, sex, COALESCE(embark_town, (SELECT mode FROM m)) AS embark_town,
       embark_town IS NULL AS town_imputed
FROM normalized_manifest
