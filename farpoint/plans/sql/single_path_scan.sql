SELECT * FROM conn_holdout
