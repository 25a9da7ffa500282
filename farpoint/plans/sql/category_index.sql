SELECT column_name, value, n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, CAST(value AS BLOB)) - 1 AS INTEGER) AS idx
FROM (
    SELECT column_name, value, count(*) AS n
    FROM (
        SELECT 'protocol_type' AS column_name, protocol_type AS value FROM conn_log WHERE "duration" IS NOT NULL AND "protocol_type" IS NOT NULL AND "service" IS NOT NULL AND "flag" IS NOT NULL AND "src_bytes" IS NOT NULL AND "dst_bytes" IS NOT NULL AND "land" IS NOT NULL AND "wrong_fragment" IS NOT NULL AND "urgent" IS NOT NULL AND "hot" IS NOT NULL AND "num_failed_logins" IS NOT NULL AND "logged_in" IS NOT NULL AND "num_compromised" IS NOT NULL AND "root_shell" IS NOT NULL AND "su_attempted" IS NOT NULL AND "num_root" IS NOT NULL AND "num_file_creations" IS NOT NULL AND "num_shells" IS NOT NULL AND "num_access_files" IS NOT NULL AND "num_outbound_cmds" IS NOT NULL AND "is_host_login" IS NOT NULL AND "is_guest_login" IS NOT NULL AND "count" IS NOT NULL AND "srv_count" IS NOT NULL AND "serror_rate" IS NOT NULL AND "srv_serror_rate" IS NOT NULL AND "rerror_rate" IS NOT NULL AND "srv_rerror_rate" IS NOT NULL AND "same_srv_rate" IS NOT NULL AND "diff_srv_rate" IS NOT NULL AND "srv_diff_host_rate" IS NOT NULL AND "dst_host_count" IS NOT NULL AND "dst_host_srv_count" IS NOT NULL AND "dst_host_same_srv_rate" IS NOT NULL AND "dst_host_diff_srv_rate" IS NOT NULL AND "dst_host_same_src_port_rate" IS NOT NULL AND "dst_host_srv_diff_host_rate" IS NOT NULL AND "dst_host_serror_rate" IS NOT NULL AND "dst_host_srv_serror_rate" IS NOT NULL AND "dst_host_rerror_rate" IS NOT NULL AND "dst_host_srv_rerror_rate" IS NOT NULL
        UNION ALL SELECT 'service', service FROM conn_log WHERE "duration" IS NOT NULL AND "protocol_type" IS NOT NULL AND "service" IS NOT NULL AND "flag" IS NOT NULL AND "src_bytes" IS NOT NULL AND "dst_bytes" IS NOT NULL AND "land" IS NOT NULL AND "wrong_fragment" IS NOT NULL AND "urgent" IS NOT NULL AND "hot" IS NOT NULL AND "num_failed_logins" IS NOT NULL AND "logged_in" IS NOT NULL AND "num_compromised" IS NOT NULL AND "root_shell" IS NOT NULL AND "su_attempted" IS NOT NULL AND "num_root" IS NOT NULL AND "num_file_creations" IS NOT NULL AND "num_shells" IS NOT NULL AND "num_access_files" IS NOT NULL AND "num_outbound_cmds" IS NOT NULL AND "is_host_login" IS NOT NULL AND "is_guest_login" IS NOT NULL AND "count" IS NOT NULL AND "srv_count" IS NOT NULL AND "serror_rate" IS NOT NULL AND "srv_serror_rate" IS NOT NULL AND "rerror_rate" IS NOT NULL AND "srv_rerror_rate" IS NOT NULL AND "same_srv_rate" IS NOT NULL AND "diff_srv_rate" IS NOT NULL AND "srv_diff_host_rate" IS NOT NULL AND "dst_host_count" IS NOT NULL AND "dst_host_srv_count" IS NOT NULL AND "dst_host_same_srv_rate" IS NOT NULL AND "dst_host_diff_srv_rate" IS NOT NULL AND "dst_host_same_src_port_rate" IS NOT NULL AND "dst_host_srv_diff_host_rate" IS NOT NULL AND "dst_host_serror_rate" IS NOT NULL AND "dst_host_srv_serror_rate" IS NOT NULL AND "dst_host_rerror_rate" IS NOT NULL AND "dst_host_srv_rerror_rate" IS NOT NULL
        UNION ALL SELECT 'flag', flag FROM conn_log WHERE "duration" IS NOT NULL AND "protocol_type" IS NOT NULL AND "service" IS NOT NULL AND "flag" IS NOT NULL AND "src_bytes" IS NOT NULL AND "dst_bytes" IS NOT NULL AND "land" IS NOT NULL AND "wrong_fragment" IS NOT NULL AND "urgent" IS NOT NULL AND "hot" IS NOT NULL AND "num_failed_logins" IS NOT NULL AND "logged_in" IS NOT NULL AND "num_compromised" IS NOT NULL AND "root_shell" IS NOT NULL AND "su_attempted" IS NOT NULL AND "num_root" IS NOT NULL AND "num_file_creations" IS NOT NULL AND "num_shells" IS NOT NULL AND "num_access_files" IS NOT NULL AND "num_outbound_cmds" IS NOT NULL AND "is_host_login" IS NOT NULL AND "is_guest_login" IS NOT NULL AND "count" IS NOT NULL AND "srv_count" IS NOT NULL AND "serror_rate" IS NOT NULL AND "srv_serror_rate" IS NOT NULL AND "rerror_rate" IS NOT NULL AND "srv_rerror_rate" IS NOT NULL AND "same_srv_rate" IS NOT NULL AND "diff_srv_rate" IS NOT NULL AND "srv_diff_host_rate" IS NOT NULL AND "dst_host_count" IS NOT NULL AND "dst_host_srv_count" IS NOT NULL AND "dst_host_same_srv_rate" IS NOT NULL AND "dst_host_diff_srv_rate" IS NOT NULL AND "dst_host_same_src_port_rate" IS NOT NULL AND "dst_host_srv_diff_host_rate" IS NOT NULL AND "dst_host_serror_rate" IS NOT NULL AND "dst_host_srv_serror_rate" IS NOT NULL AND "dst_host_rerror_rate" IS NOT NULL AND "dst_host_srv_rerror_rate" IS NOT NULL
    )
    GROUP BY column_name, value
)
