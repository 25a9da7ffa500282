SELECT a.model_id, t.conn_id, CAST(a.prediction AS INTEGER) AS prediction, a.dist
FROM train_assign a JOIN train t ON t.rid = a.rid
