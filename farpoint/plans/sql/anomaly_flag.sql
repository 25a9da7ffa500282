SELECT model_id, conn_id, CAST(prediction AS INTEGER) AS prediction, dist, threshold, anomaly FROM hold_flags
