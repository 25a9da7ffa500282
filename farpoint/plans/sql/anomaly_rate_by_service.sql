SELECT model_id, service, count(*) AS scored, sum(anomaly) AS flagged, sum(anomaly) / count(*) AS rate
FROM hold_flags GROUP BY model_id, service
