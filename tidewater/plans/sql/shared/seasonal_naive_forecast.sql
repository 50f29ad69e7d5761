-- Each test month repeats the train value one season back from the end of train.
SELECT t.series_id, t.period, CAST(t.position - n.t AS INTEGER) AS step, tr.value AS forecast, t.value AS actual
FROM holdout_split t
JOIN (SELECT series_id, count(*) AS t FROM holdout_split WHERE split = 'train' GROUP BY series_id HAVING count(*) >= 12) n
  ON n.series_id = t.series_id
JOIN holdout_split tr
  ON tr.series_id = t.series_id AND tr.split = 'train'
 AND tr.position = n.t - 12 + ((t.position - n.t - 1) % 12) + 1
WHERE t.split = 'test'
