SELECT embark_town, count(*) AS n, avg(CAST(survived AS DOUBLE)) AS rate
FROM cleaned_manifest WHERE embark_town IS NOT NULL GROUP BY embark_town
