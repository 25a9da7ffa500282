SELECT model_id, CAST(cluster_id AS INTEGER) AS cluster_id, rows, mean_dist FROM cluster_stats
