SELECT a.model_id, CAST(a.cluster_id AS INTEGER) AS cluster_a, CAST(b.cluster_id AS INTEGER) AS cluster_b,
       sqrt(list_sum(list_transform(list_zip(a.center, b.center), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) AS distance
FROM model_centers a JOIN model_centers b ON a.model_id = b.model_id AND a.cluster_id < b.cluster_id
