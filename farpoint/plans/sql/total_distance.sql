SELECT model_id, sum(rows) AS rows, sum(sum_dist) AS total_distance FROM cluster_stats GROUP BY model_id
