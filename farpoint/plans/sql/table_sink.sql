SELECT * FROM conn_holdout UNION ALL SELECT * FROM conn_holdout
