SELECT model_id, conn_id, CAST(prediction AS INTEGER) AS prediction, dist, threshold
FROM hold_flags WHERE anomaly = 1
