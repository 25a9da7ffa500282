SELECT model_id, k, center_rows, k_consistent, ids_contiguous, lengths_match, features_known,
       k_consistent AND ids_contiguous AND lengths_match AND features_known AS valid
FROM (
    SELECT model_id,
           min(k) AS k,
           CAST(count(*) AS INTEGER) AS center_rows,
           min(k) = max(k) AND count(*) = min(k) AS k_consistent,
           count(DISTINCT cluster_id) = count(*) AND min(cluster_id) = 0 AND max(cluster_id) = count(*) - 1 AS ids_contiguous,
           bool_and(len(center) = len(feature_names)) AS lengths_match,
           bool_and(list_has_all(['duration', 'src_bytes', 'dst_bytes', 'land', 'wrong_fragment', 'urgent', 'hot',
               'num_failed_logins', 'logged_in', 'num_compromised', 'root_shell', 'su_attempted', 'num_root',
               'num_file_creations', 'num_shells', 'num_access_files', 'num_outbound_cmds', 'is_host_login',
               'is_guest_login', 'count', 'srv_count', 'serror_rate', 'srv_serror_rate', 'rerror_rate',
               'srv_rerror_rate', 'same_srv_rate', 'diff_srv_rate', 'srv_diff_host_rate', 'dst_host_count',
               'dst_host_srv_count', 'dst_host_same_srv_rate', 'dst_host_diff_srv_rate',
               'dst_host_same_src_port_rate', 'dst_host_srv_diff_host_rate', 'dst_host_serror_rate',
               'dst_host_srv_serror_rate', 'dst_host_rerror_rate', 'dst_host_srv_rerror_rate'], feature_names)) AS features_known
    FROM model_centers GROUP BY model_id
)
