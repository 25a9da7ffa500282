SELECT f.model_id, coalesce(a.attack_class, 'unlabelled') AS attack_class,
       count(*) AS scored, sum(f.anomaly) AS flagged
FROM hold_flags f LEFT JOIN attack_classes a ON a.label = f.label
GROUP BY f.model_id, coalesce(a.attack_class, 'unlabelled')
