SELECT model_id, CAST(ts AS DATE) AS day, count(*) AS scored, sum(anomaly) AS flagged
FROM hold_flags GROUP BY model_id, CAST(ts AS DATE)
