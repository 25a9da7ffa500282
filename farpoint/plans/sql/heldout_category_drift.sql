WITH counts AS (
    SELECT column_name, value, sum(is_train) AS train_n, sum(1 - is_train) AS heldout_n
    FROM (
        SELECT 1 AS is_train, 'protocol_type' AS column_name, protocol_type AS value FROM conn_log
        UNION ALL SELECT 1, 'service', service FROM conn_log
        UNION ALL SELECT 1, 'flag', flag FROM conn_log
        UNION ALL SELECT 0, 'protocol_type', protocol_type FROM conn_holdout
        UNION ALL SELECT 0, 'service', service FROM conn_holdout
        UNION ALL SELECT 0, 'flag', flag FROM conn_holdout
    )
    GROUP BY column_name, value
)
SELECT column_name, value, train_n, heldout_n,
       train_n / (SELECT count(*) FROM conn_log) AS train_share,
       heldout_n / (SELECT count(*) FROM conn_holdout) AS heldout_share
FROM counts
