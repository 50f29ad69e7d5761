SELECT embark_town, pclass, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY embark_town) AS share
FROM cleaned_manifest GROUP BY embark_town, pclass
