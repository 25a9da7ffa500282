SELECT * EXCLUDE (label) FROM conn_log
