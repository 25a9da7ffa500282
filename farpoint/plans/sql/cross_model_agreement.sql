SELECT h.conn_id,
       CAST(count(DISTINCT f.model_id) AS INTEGER) AS models_scored,
       CAST(count(DISTINCT CASE WHEN f.anomaly = 1 THEN f.model_id END) AS INTEGER) AS models_flagging
FROM (SELECT DISTINCT conn_id FROM conn_holdout) h
LEFT JOIN hold_flags f ON f.conn_id = h.conn_id
GROUP BY h.conn_id
