SELECT model_id, conn_id, CAST(prediction AS INTEGER) AS prediction FROM hold_flags
