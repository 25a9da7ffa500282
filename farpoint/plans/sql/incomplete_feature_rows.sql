SELECT 'conn_log' AS table_name, conn_id, list_filter([CASE WHEN "duration" IS NULL THEN 'duration' END, CASE WHEN "protocol_type" IS NULL THEN 'protocol_type' END, CASE WHEN "service" IS NULL THEN 'service' END, CASE WHEN "flag" IS NULL THEN 'flag' END, CASE WHEN "src_bytes" IS NULL THEN 'src_bytes' END, CASE WHEN "dst_bytes" IS NULL THEN 'dst_bytes' END, CASE WHEN "land" IS NULL THEN 'land' END, CASE WHEN "wrong_fragment" IS NULL THEN 'wrong_fragment' END, CASE WHEN "urgent" IS NULL THEN 'urgent' END, CASE WHEN "hot" IS NULL THEN 'hot' END, CASE WHEN "num_failed_logins" IS NULL THEN 'num_failed_logins' END, CASE WHEN "logged_in" IS NULL THEN 'logged_in' END, CASE WHEN "num_compromised" IS NULL THEN 'num_compromised' END, CASE WHEN "root_shell" IS NULL THEN 'root_shell' END, CASE WHEN "su_attempted" IS NULL THEN 'su_attempted' END, CASE WHEN "num_root" IS NULL THEN 'num_root' END, CASE WHEN "num_file_creations" IS NULL THEN 'num_file_creations' END, CASE WHEN "num_shells" IS NULL THEN 'num_shells' END, CASE WHEN "num_access_files" IS NULL THEN 'num_access_files' END, CASE WHEN "num_outbound_cmds" IS NULL THEN 'num_outbound_cmds' END, CASE WHEN "is_host_login" IS NULL THEN 'is_host_login' END, CASE WHEN "is_guest_login" IS NULL THEN 'is_guest_login' END, CASE WHEN "count" IS NULL THEN 'count' END, CASE WHEN "srv_count" IS NULL THEN 'srv_count' END, CASE WHEN "serror_rate" IS NULL THEN 'serror_rate' END, CASE WHEN "srv_serror_rate" IS NULL THEN 'srv_serror_rate' END, CASE WHEN "rerror_rate" IS NULL THEN 'rerror_rate' END, CASE WHEN "srv_rerror_rate" IS NULL THEN 'srv_rerror_rate' END, CASE WHEN "same_srv_rate" IS NULL THEN 'same_srv_rate' END, CASE WHEN "diff_srv_rate" IS NULL THEN 'diff_srv_rate' END, CASE WHEN "srv_diff_host_rate" IS NULL THEN 'srv_diff_host_rate' END, CASE WHEN "dst_host_count" IS NULL THEN 'dst_host_count' END, CASE WHEN "dst_host_srv_count" IS NULL THEN 'dst_host_srv_count' END, CASE WHEN "dst_host_same_srv_rate" IS NULL THEN 'dst_host_same_srv_rate' END, CASE WHEN "dst_host_diff_srv_rate" IS NULL THEN 'dst_host_diff_srv_rate' END, CASE WHEN "dst_host_same_src_port_rate" IS NULL THEN 'dst_host_same_src_port_rate' END, CASE WHEN "dst_host_srv_diff_host_rate" IS NULL THEN 'dst_host_srv_diff_host_rate' END, CASE WHEN "dst_host_serror_rate" IS NULL THEN 'dst_host_serror_rate' END, CASE WHEN "dst_host_srv_serror_rate" IS NULL THEN 'dst_host_srv_serror_rate' END, CASE WHEN "dst_host_rerror_rate" IS NULL THEN 'dst_host_rerror_rate' END, CASE WHEN "dst_host_srv_rerror_rate" IS NULL THEN 'dst_host_srv_rerror_rate' END], lambda x: x IS NOT NULL) AS null_columns
FROM conn_log WHERE "duration" IS NULL OR "protocol_type" IS NULL OR "service" IS NULL OR "flag" IS NULL OR "src_bytes" IS NULL OR "dst_bytes" IS NULL OR "land" IS NULL OR "wrong_fragment" IS NULL OR "urgent" IS NULL OR "hot" IS NULL OR "num_failed_logins" IS NULL OR "logged_in" IS NULL OR "num_compromised" IS NULL OR "root_shell" IS NULL OR "su_attempted" IS NULL OR "num_root" IS NULL OR "num_file_creations" IS NULL OR "num_shells" IS NULL OR "num_access_files" IS NULL OR "num_outbound_cmds" IS NULL OR "is_host_login" IS NULL OR "is_guest_login" IS NULL OR "count" IS NULL OR "srv_count" IS NULL OR "serror_rate" IS NULL OR "srv_serror_rate" IS NULL OR "rerror_rate" IS NULL OR "srv_rerror_rate" IS NULL OR "same_srv_rate" IS NULL OR "diff_srv_rate" IS NULL OR "srv_diff_host_rate" IS NULL OR "dst_host_count" IS NULL OR "dst_host_srv_count" IS NULL OR "dst_host_same_srv_rate" IS NULL OR "dst_host_diff_srv_rate" IS NULL OR "dst_host_same_src_port_rate" IS NULL OR "dst_host_srv_diff_host_rate" IS NULL OR "dst_host_serror_rate" IS NULL OR "dst_host_srv_serror_rate" IS NULL OR "dst_host_rerror_rate" IS NULL OR "dst_host_srv_rerror_rate" IS NULL
UNION ALL
SELECT 'conn_holdout', conn_id, list_filter([CASE WHEN "duration" IS NULL THEN 'duration' END, CASE WHEN "protocol_type" IS NULL THEN 'protocol_type' END, CASE WHEN "service" IS NULL THEN 'service' END, CASE WHEN "flag" IS NULL THEN 'flag' END, CASE WHEN "src_bytes" IS NULL THEN 'src_bytes' END, CASE WHEN "dst_bytes" IS NULL THEN 'dst_bytes' END, CASE WHEN "land" IS NULL THEN 'land' END, CASE WHEN "wrong_fragment" IS NULL THEN 'wrong_fragment' END, CASE WHEN "urgent" IS NULL THEN 'urgent' END, CASE WHEN "hot" IS NULL THEN 'hot' END, CASE WHEN "num_failed_logins" IS NULL THEN 'num_failed_logins' END, CASE WHEN "logged_in" IS NULL THEN 'logged_in' END, CASE WHEN "num_compromised" IS NULL THEN 'num_compromised' END, CASE WHEN "root_shell" IS NULL THEN 'root_shell' END, CASE WHEN "su_attempted" IS NULL THEN 'su_attempted' END, CASE WHEN "num_root" IS NULL THEN 'num_root' END, CASE WHEN "num_file_creations" IS NULL THEN 'num_file_creations' END, CASE WHEN "num_shells" IS NULL THEN 'num_shells' END, CASE WHEN "num_access_files" IS NULL THEN 'num_access_files' END, CASE WHEN "num_outbound_cmds" IS NULL THEN 'num_outbound_cmds' END, CASE WHEN "is_host_login" IS NULL THEN 'is_host_login' END, CASE WHEN "is_guest_login" IS NULL THEN 'is_guest_login' END, CASE WHEN "count" IS NULL THEN 'count' END, CASE WHEN "srv_count" IS NULL THEN 'srv_count' END, CASE WHEN "serror_rate" IS NULL THEN 'serror_rate' END, CASE WHEN "srv_serror_rate" IS NULL THEN 'srv_serror_rate' END, CASE WHEN "rerror_rate" IS NULL THEN 'rerror_rate' END, CASE WHEN "srv_rerror_rate" IS NULL THEN 'srv_rerror_rate' END, CASE WHEN "same_srv_rate" IS NULL THEN 'same_srv_rate' END, CASE WHEN "diff_srv_rate" IS NULL THEN 'diff_srv_rate' END, CASE WHEN "srv_diff_host_rate" IS NULL THEN 'srv_diff_host_rate' END, CASE WHEN "dst_host_count" IS NULL THEN 'dst_host_count' END, CASE WHEN "dst_host_srv_count" IS NULL THEN 'dst_host_srv_count' END, CASE WHEN "dst_host_same_srv_rate" IS NULL THEN 'dst_host_same_srv_rate' END, CASE WHEN "dst_host_diff_srv_rate" IS NULL THEN 'dst_host_diff_srv_rate' END, CASE WHEN "dst_host_same_src_port_rate" IS NULL THEN 'dst_host_same_src_port_rate' END, CASE WHEN "dst_host_srv_diff_host_rate" IS NULL THEN 'dst_host_srv_diff_host_rate' END, CASE WHEN "dst_host_serror_rate" IS NULL THEN 'dst_host_serror_rate' END, CASE WHEN "dst_host_srv_serror_rate" IS NULL THEN 'dst_host_srv_serror_rate' END, CASE WHEN "dst_host_rerror_rate" IS NULL THEN 'dst_host_rerror_rate' END, CASE WHEN "dst_host_srv_rerror_rate" IS NULL THEN 'dst_host_srv_rerror_rate' END], lambda x: x IS NOT NULL)
FROM conn_holdout WHERE "duration" IS NULL OR "protocol_type" IS NULL OR "service" IS NULL OR "flag" IS NULL OR "src_bytes" IS NULL OR "dst_bytes" IS NULL OR "land" IS NULL OR "wrong_fragment" IS NULL OR "urgent" IS NULL OR "hot" IS NULL OR "num_failed_logins" IS NULL OR "logged_in" IS NULL OR "num_compromised" IS NULL OR "root_shell" IS NULL OR "su_attempted" IS NULL OR "num_root" IS NULL OR "num_file_creations" IS NULL OR "num_shells" IS NULL OR "num_access_files" IS NULL OR "num_outbound_cmds" IS NULL OR "is_host_login" IS NULL OR "is_guest_login" IS NULL OR "count" IS NULL OR "srv_count" IS NULL OR "serror_rate" IS NULL OR "srv_serror_rate" IS NULL OR "rerror_rate" IS NULL OR "srv_rerror_rate" IS NULL OR "same_srv_rate" IS NULL OR "diff_srv_rate" IS NULL OR "srv_diff_host_rate" IS NULL OR "dst_host_count" IS NULL OR "dst_host_srv_count" IS NULL OR "dst_host_same_srv_rate" IS NULL OR "dst_host_diff_srv_rate" IS NULL OR "dst_host_same_src_port_rate" IS NULL OR "dst_host_srv_diff_host_rate" IS NULL OR "dst_host_serror_rate" IS NULL OR "dst_host_srv_serror_rate" IS NULL OR "dst_host_rerror_rate" IS NULL OR "dst_host_srv_rerror_rate" IS NULL
