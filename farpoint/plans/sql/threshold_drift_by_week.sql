SELECT g.model_id, CAST(g.cluster_id AS INTEGER) AS cluster_id, g.week_start,
       coalesce(w.rows, 0) AS rows, coalesce(w.threshold, 0.0) AS threshold
FROM (
    SELECT DISTINCT a.model_id, k.cluster_id, CAST(date_trunc('week', t.ts) AS DATE) AS week_start
    FROM train_assign a
    JOIN train t ON t.rid = a.rid
    JOIN (SELECT DISTINCT model_id, cluster_id FROM model_centers) k ON k.model_id = a.model_id
) g
LEFT JOIN (
    SELECT a.model_id, a.prediction AS cluster_id, CAST(date_trunc('week', t.ts) AS DATE) AS week_start,
           count(*) AS rows, max(a.dist) AS threshold
    FROM train_assign a JOIN train t ON t.rid = a.rid
    GROUP BY ALL
) w USING (model_id, cluster_id, week_start)
