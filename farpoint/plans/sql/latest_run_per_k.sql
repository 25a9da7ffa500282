SELECT technique, k,
       arg_max(run_id, (started_at, run_id)) AS run_id,
       arg_max(score, (started_at, run_id)) AS score,
       arg_max(total_distance, (started_at, run_id)) AS total_distance,
       max(started_at) AS started_at
FROM run_history WHERE score IS NOT NULL GROUP BY technique, k
