SELECT 'conn_log' AS table_name, count(*) AS total_rows, count(*) AS sampled_rows FROM conn_log
UNION ALL
SELECT 'conn_holdout', count(*), count(*) FROM conn_holdout
