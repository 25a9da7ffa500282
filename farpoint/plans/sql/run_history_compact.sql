SELECT DISTINCT * FROM run_history
