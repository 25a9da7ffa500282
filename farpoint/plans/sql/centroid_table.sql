SELECT ce.model_id, CAST(ce.cluster_id AS INTEGER) AS cluster_id, f.feature, ce.c AS scaled,
       CASE WHEN d.s > 0 THEN ce.c * d.s ELSE 0.0 END AS raw
FROM centres ce
JOIN feat f ON f.model_id = ce.model_id AND f.j = ce.j
LEFT JOIN deviation d ON d.model_id = f.model_id AND d.feature = f.feature
