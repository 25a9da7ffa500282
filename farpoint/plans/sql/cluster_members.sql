SELECT t.conn_id, list(x.x ORDER BY x.j) AS features
FROM train_assign a
JOIN train t ON t.rid = a.rid
JOIN train_scaled x ON x.model_id = a.model_id AND x.rid = a.rid
WHERE a.model_id = (SELECT min(model_id) FROM model_centers) AND a.prediction = 0
GROUP BY a.rid, t.conn_id
