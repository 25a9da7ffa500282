WITH held AS (
    SELECT conn_id, 'protocol_type' AS column_name, protocol_type AS value FROM conn_holdout
    UNION ALL SELECT conn_id, 'service', service FROM conn_holdout
    UNION ALL SELECT conn_id, 'flag', flag FROM conn_holdout
),
seen AS (
    SELECT DISTINCT 'protocol_type' AS column_name, protocol_type AS value FROM conn_log WHERE protocol_type IS NOT NULL
    UNION SELECT DISTINCT 'service', service FROM conn_log WHERE service IS NOT NULL
    UNION SELECT DISTINCT 'flag', flag FROM conn_log WHERE flag IS NOT NULL
)
SELECT h.conn_id, h.column_name, h.value
FROM held h
WHERE h.value IS NULL
   OR NOT EXISTS (SELECT 1 FROM seen s WHERE s.column_name = h.column_name AND s.value = h.value)
