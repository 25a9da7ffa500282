SELECT model_id, CAST(count(*) AS INTEGER) AS k, sum(mean_dist) / count(*) AS score
FROM cluster_stats GROUP BY model_id
