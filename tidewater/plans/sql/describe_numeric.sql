SELECT 'voyage_id' AS column_name, count(voyage_id) AS count, avg(voyage_id) AS mean, CASE WHEN count(voyage_id) >= 2 THEN stddev_samp(voyage_id) END AS std, CAST(min(voyage_id) AS DOUBLE) AS min, quantile_cont(voyage_id, 0.25) AS q1, quantile_cont(voyage_id, 0.5) AS median, quantile_cont(voyage_id, 0.75) AS q3, CAST(max(voyage_id) AS DOUBLE) AS max FROM passengers
UNION ALL
SELECT 'survived' AS column_name, count(survived) AS count, avg(survived) AS mean, CASE WHEN count(survived) >= 2 THEN stddev_samp(survived) END AS std, CAST(min(survived) AS DOUBLE) AS min, quantile_cont(survived, 0.25) AS q1, quantile_cont(survived, 0.5) AS median, quantile_cont(survived, 0.75) AS q3, CAST(max(survived) AS DOUBLE) AS max FROM passengers
UNION ALL
SELECT 'pclass' AS column_name, count(pclass) AS count, avg(pclass) AS mean, CASE WHEN count(pclass) >= 2 THEN stddev_samp(pclass) END AS std, CAST(min(pclass) AS DOUBLE) AS min, quantile_cont(pclass, 0.25) AS q1, quantile_cont(pclass, 0.5) AS median, quantile_cont(pclass, 0.75) AS q3, CAST(max(pclass) AS DOUBLE) AS max FROM passengers
UNION ALL
SELECT 'age' AS column_name, count(age) AS count, avg(age) AS mean, CASE WHEN count(age) >= 2 THEN stddev_samp(age) END AS std, CAST(min(age) AS DOUBLE) AS min, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median, quantile_cont(age, 0.75) AS q3, CAST(max(age) AS DOUBLE) AS max FROM passengers
UNION ALL
SELECT 'sibsp' AS column_name, count(sibsp) AS count, avg(sibsp) AS mean, CASE WHEN count(sibsp) >= 2 THEN stddev_samp(sibsp) END AS std, CAST(min(sibsp) AS DOUBLE) AS min, quantile_cont(sibsp, 0.25) AS q1, quantile_cont(sibsp, 0.5) AS median, quantile_cont(sibsp, 0.75) AS q3, CAST(max(sibsp) AS DOUBLE) AS max FROM passengers
UNION ALL
SELECT 'parch' AS column_name, count(parch) AS count, avg(parch) AS mean, CASE WHEN count(parch) >= 2 THEN stddev_samp(parch) END AS std, CAST(min(parch) AS DOUBLE) AS min, quantile_cont(parch, 0.25) AS q1, quantile_cont(parch, 0.5) AS median, quantile_cont(parch, 0.75) AS q3, CAST(max(parch) AS DOUBLE) AS max FROM passengers
UNION ALL
SELECT 'fare' AS column_name, count(fare) AS count, avg(fare) AS mean, CASE WHEN count(fare) >= 2 THEN stddev_samp(fare) END AS std, CAST(min(fare) AS DOUBLE) AS min, quantile_cont(fare, 0.25) AS q1, quantile_cont(fare, 0.5) AS median, quantile_cont(fare, 0.75) AS q3, CAST(max(fare) AS DOUBLE) AS max FROM passengers
