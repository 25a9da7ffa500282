SELECT t.* EXCLUDE (rid), CAST(h.prediction AS INTEGER) AS prediction, h.dist, s.threshold
FROM hold_assign h
JOIN hold t ON t.rid = h.rid
JOIN cluster_stats s ON s.model_id = h.model_id AND s.cluster_id = h.prediction
WHERE h.model_id = (SELECT max(model_id) FROM model_centers) AND h.dist > s.threshold
