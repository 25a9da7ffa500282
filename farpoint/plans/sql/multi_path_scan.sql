SELECT * FROM conn_log UNION ALL SELECT * FROM conn_holdout
