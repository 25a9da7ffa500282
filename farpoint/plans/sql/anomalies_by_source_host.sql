SELECT model_id, src_host, count(*) AS scored, sum(anomaly) AS flagged
FROM hold_flags GROUP BY model_id, src_host HAVING sum(anomaly) > 0
