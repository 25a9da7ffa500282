SELECT CAST(ts AS DATE) AS day,
       count(*) AS rows,
       count(*) FILTER (WHERE delay > 3600) AS late_rows,
       max(delay) AS max_delay_s,
       quantile_disc(delay, 0.99) AS p99_delay_s
FROM (
    SELECT ts, (epoch_us(received_at) - epoch_us(ts)) / 1000000.0 AS delay
    FROM conn_log WHERE ts IS NOT NULL AND received_at IS NOT NULL
)
GROUP BY CAST(ts AS DATE)
