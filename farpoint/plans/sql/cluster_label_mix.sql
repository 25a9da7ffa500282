SELECT a.model_id, CAST(a.prediction AS INTEGER) AS prediction, t.label, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY a.model_id, a.prediction) AS share
FROM train_assign a JOIN train t ON t.rid = a.rid
GROUP BY a.model_id, a.prediction, t.label
