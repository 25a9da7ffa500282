SELECT model_id, CAST(cluster_id AS INTEGER) AS cluster_id, rows, threshold FROM cluster_stats
