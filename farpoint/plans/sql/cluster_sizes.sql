SELECT model_id, CAST(cluster_id AS INTEGER) AS cluster_id, rows,
       rows / sum(rows) OVER (PARTITION BY model_id) AS share
FROM cluster_stats
