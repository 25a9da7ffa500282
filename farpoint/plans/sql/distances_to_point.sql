SELECT t.conn_id, sqrt(sum((x.x - ce.c) * (x.x - ce.c))) AS distance
FROM hold_scaled x
JOIN hold t ON t.rid = x.rid
JOIN centres ce ON ce.model_id = x.model_id AND ce.j = x.j AND ce.cluster_id = 0
WHERE x.model_id = (SELECT min(model_id) FROM model_centers)
GROUP BY x.rid, t.conn_id
