SELECT model_id, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM (
    SELECT m.model_id,
           count(*) FILTER (WHERE x.attack AND x.anomaly = 1) AS tp,
           count(*) FILTER (WHERE NOT x.attack AND x.anomaly = 1) AS fp,
           count(*) FILTER (WHERE x.attack AND x.anomaly = 0) AS fn,
           count(*) FILTER (WHERE NOT x.attack AND x.anomaly = 0) AS tn
    FROM (SELECT DISTINCT model_id FROM model_centers) m
    LEFT JOIN (
        SELECT f.model_id, f.anomaly, a.attack_class <> 'benign' AS attack
        FROM hold_flags f JOIN attack_classes a ON a.label = f.label
    ) x ON x.model_id = m.model_id
    GROUP BY m.model_id
)
