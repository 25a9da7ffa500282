SELECT model_id, CAST(rank AS INTEGER) AS rank, conn_id, excess
FROM (
    SELECT model_id, conn_id, excess,
           row_number() OVER (PARTITION BY model_id ORDER BY excess DESC, conn_id ASC) AS rank
    FROM (SELECT model_id, conn_id, max(dist - threshold) AS excess
          FROM hold_flags WHERE anomaly = 1 GROUP BY model_id, conn_id)
)
WHERE rank <= 20
