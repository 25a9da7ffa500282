-- Stored-model scores in long form: every numeric value unpivoted to
-- (row, feature, value), joined to each model's feature list, scaled by the
-- feature's sample deviation over the training rows complete for that model,
-- and compared with every centre.  Ties go to the lowest cluster id.
WITH
feat AS (
    SELECT model_id, unnest(feature_names) AS feature, generate_subscripts(feature_names, 1) AS j
    FROM (SELECT DISTINCT model_id, feature_names FROM model_centers)
),
width AS (SELECT model_id, count(*) AS n FROM feat GROUP BY model_id),
centres AS (
    SELECT model_id, cluster_id, unnest(center) AS c, generate_subscripts(center, 1) AS j
    FROM (SELECT DISTINCT model_id, cluster_id, center FROM model_centers)
),
train AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM conn_log),
hold AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM conn_holdout),
train_long AS MATERIALIZED (
    UNPIVOT (SELECT rid,
        CAST("duration" AS DOUBLE) AS "duration",
        CAST("src_bytes" AS DOUBLE) AS "src_bytes",
        CAST("dst_bytes" AS DOUBLE) AS "dst_bytes",
        CAST("land" AS DOUBLE) AS "land",
        CAST("wrong_fragment" AS DOUBLE) AS "wrong_fragment",
        CAST("urgent" AS DOUBLE) AS "urgent",
        CAST("hot" AS DOUBLE) AS "hot",
        CAST("num_failed_logins" AS DOUBLE) AS "num_failed_logins",
        CAST("logged_in" AS DOUBLE) AS "logged_in",
        CAST("num_compromised" AS DOUBLE) AS "num_compromised",
        CAST("root_shell" AS DOUBLE) AS "root_shell",
        CAST("su_attempted" AS DOUBLE) AS "su_attempted",
        CAST("num_root" AS DOUBLE) AS "num_root",
        CAST("num_file_creations" AS DOUBLE) AS "num_file_creations",
        CAST("num_shells" AS DOUBLE) AS "num_shells",
        CAST("num_access_files" AS DOUBLE) AS "num_access_files",
        CAST("num_outbound_cmds" AS DOUBLE) AS "num_outbound_cmds",
        CAST("is_host_login" AS DOUBLE) AS "is_host_login",
        CAST("is_guest_login" AS DOUBLE) AS "is_guest_login",
        CAST("count" AS DOUBLE) AS "count",
        CAST("srv_count" AS DOUBLE) AS "srv_count",
        CAST("serror_rate" AS DOUBLE) AS "serror_rate",
        CAST("srv_serror_rate" AS DOUBLE) AS "srv_serror_rate",
        CAST("rerror_rate" AS DOUBLE) AS "rerror_rate",
        CAST("srv_rerror_rate" AS DOUBLE) AS "srv_rerror_rate",
        CAST("same_srv_rate" AS DOUBLE) AS "same_srv_rate",
        CAST("diff_srv_rate" AS DOUBLE) AS "diff_srv_rate",
        CAST("srv_diff_host_rate" AS DOUBLE) AS "srv_diff_host_rate",
        CAST("dst_host_count" AS DOUBLE) AS "dst_host_count",
        CAST("dst_host_srv_count" AS DOUBLE) AS "dst_host_srv_count",
        CAST("dst_host_same_srv_rate" AS DOUBLE) AS "dst_host_same_srv_rate",
        CAST("dst_host_diff_srv_rate" AS DOUBLE) AS "dst_host_diff_srv_rate",
        CAST("dst_host_same_src_port_rate" AS DOUBLE) AS "dst_host_same_src_port_rate",
        CAST("dst_host_srv_diff_host_rate" AS DOUBLE) AS "dst_host_srv_diff_host_rate",
        CAST("dst_host_serror_rate" AS DOUBLE) AS "dst_host_serror_rate",
        CAST("dst_host_srv_serror_rate" AS DOUBLE) AS "dst_host_srv_serror_rate",
        CAST("dst_host_rerror_rate" AS DOUBLE) AS "dst_host_rerror_rate",
        CAST("dst_host_srv_rerror_rate" AS DOUBLE) AS "dst_host_srv_rerror_rate"
    FROM train) ON COLUMNS(* EXCLUDE rid) INTO NAME feature VALUE value
),
hold_long AS MATERIALIZED (
    UNPIVOT (SELECT rid,
        CAST("duration" AS DOUBLE) AS "duration",
        CAST("src_bytes" AS DOUBLE) AS "src_bytes",
        CAST("dst_bytes" AS DOUBLE) AS "dst_bytes",
        CAST("land" AS DOUBLE) AS "land",
        CAST("wrong_fragment" AS DOUBLE) AS "wrong_fragment",
        CAST("urgent" AS DOUBLE) AS "urgent",
        CAST("hot" AS DOUBLE) AS "hot",
        CAST("num_failed_logins" AS DOUBLE) AS "num_failed_logins",
        CAST("logged_in" AS DOUBLE) AS "logged_in",
        CAST("num_compromised" AS DOUBLE) AS "num_compromised",
        CAST("root_shell" AS DOUBLE) AS "root_shell",
        CAST("su_attempted" AS DOUBLE) AS "su_attempted",
        CAST("num_root" AS DOUBLE) AS "num_root",
        CAST("num_file_creations" AS DOUBLE) AS "num_file_creations",
        CAST("num_shells" AS DOUBLE) AS "num_shells",
        CAST("num_access_files" AS DOUBLE) AS "num_access_files",
        CAST("num_outbound_cmds" AS DOUBLE) AS "num_outbound_cmds",
        CAST("is_host_login" AS DOUBLE) AS "is_host_login",
        CAST("is_guest_login" AS DOUBLE) AS "is_guest_login",
        CAST("count" AS DOUBLE) AS "count",
        CAST("srv_count" AS DOUBLE) AS "srv_count",
        CAST("serror_rate" AS DOUBLE) AS "serror_rate",
        CAST("srv_serror_rate" AS DOUBLE) AS "srv_serror_rate",
        CAST("rerror_rate" AS DOUBLE) AS "rerror_rate",
        CAST("srv_rerror_rate" AS DOUBLE) AS "srv_rerror_rate",
        CAST("same_srv_rate" AS DOUBLE) AS "same_srv_rate",
        CAST("diff_srv_rate" AS DOUBLE) AS "diff_srv_rate",
        CAST("srv_diff_host_rate" AS DOUBLE) AS "srv_diff_host_rate",
        CAST("dst_host_count" AS DOUBLE) AS "dst_host_count",
        CAST("dst_host_srv_count" AS DOUBLE) AS "dst_host_srv_count",
        CAST("dst_host_same_srv_rate" AS DOUBLE) AS "dst_host_same_srv_rate",
        CAST("dst_host_diff_srv_rate" AS DOUBLE) AS "dst_host_diff_srv_rate",
        CAST("dst_host_same_src_port_rate" AS DOUBLE) AS "dst_host_same_src_port_rate",
        CAST("dst_host_srv_diff_host_rate" AS DOUBLE) AS "dst_host_srv_diff_host_rate",
        CAST("dst_host_serror_rate" AS DOUBLE) AS "dst_host_serror_rate",
        CAST("dst_host_srv_serror_rate" AS DOUBLE) AS "dst_host_srv_serror_rate",
        CAST("dst_host_rerror_rate" AS DOUBLE) AS "dst_host_rerror_rate",
        CAST("dst_host_srv_rerror_rate" AS DOUBLE) AS "dst_host_srv_rerror_rate"
    FROM hold) ON COLUMNS(* EXCLUDE rid) INTO NAME feature VALUE value
),
train_complete AS MATERIALIZED (
    SELECT l.rid, f.model_id
    FROM train_long l JOIN feat f USING (feature) JOIN width w USING (model_id)
    GROUP BY l.rid, f.model_id, w.n HAVING count(*) = w.n
),
hold_complete AS MATERIALIZED (
    SELECT l.rid, f.model_id
    FROM hold_long l JOIN feat f USING (feature) JOIN width w USING (model_id)
    GROUP BY l.rid, f.model_id, w.n HAVING count(*) = w.n
),
deviation AS (
    SELECT f.model_id, f.feature, stddev_samp(l.value) AS s
    FROM train_complete c
    JOIN feat f ON f.model_id = c.model_id
    JOIN train_long l ON l.rid = c.rid AND l.feature = f.feature
    GROUP BY f.model_id, f.feature
),
train_scaled AS (
    SELECT c.model_id, c.rid, f.j, CASE WHEN d.s > 0 THEN l.value / d.s ELSE 0.0 END AS x
    FROM train_complete c
    JOIN feat f ON f.model_id = c.model_id
    JOIN train_long l ON l.rid = c.rid AND l.feature = f.feature
    JOIN deviation d ON d.model_id = f.model_id AND d.feature = f.feature
),
hold_scaled AS (
    SELECT c.model_id, c.rid, f.j, CASE WHEN d.s > 0 THEN l.value / d.s ELSE 0.0 END AS x
    FROM hold_complete c
    JOIN feat f ON f.model_id = c.model_id
    JOIN hold_long l ON l.rid = c.rid AND l.feature = f.feature
    JOIN deviation d ON d.model_id = f.model_id AND d.feature = f.feature
),
train_assign AS MATERIALIZED (
    SELECT model_id, rid, arg_min(cluster_id, (d2, cluster_id)) AS prediction, sqrt(min(d2)) AS dist
    FROM (
        SELECT x.model_id, x.rid, ce.cluster_id, sum((x.x - ce.c) * (x.x - ce.c)) AS d2
        FROM train_scaled x JOIN centres ce ON ce.model_id = x.model_id AND ce.j = x.j
        GROUP BY x.model_id, x.rid, ce.cluster_id
    )
    GROUP BY model_id, rid
),
hold_assign AS MATERIALIZED (
    SELECT model_id, rid, arg_min(cluster_id, (d2, cluster_id)) AS prediction, sqrt(min(d2)) AS dist
    FROM (
        SELECT x.model_id, x.rid, ce.cluster_id, sum((x.x - ce.c) * (x.x - ce.c)) AS d2
        FROM hold_scaled x JOIN centres ce ON ce.model_id = x.model_id AND ce.j = x.j
        GROUP BY x.model_id, x.rid, ce.cluster_id
    )
    GROUP BY model_id, rid
),
cluster_stats AS (
    SELECT k.model_id, k.cluster_id,
           count(a.rid) AS rows,
           coalesce(max(a.dist), 0.0) AS threshold,
           coalesce(avg(a.dist), 0.0) AS mean_dist,
           coalesce(sum(a.dist), 0.0) AS sum_dist
    FROM (SELECT DISTINCT model_id, cluster_id FROM model_centers) k
    LEFT JOIN train_assign a ON a.model_id = k.model_id AND a.prediction = k.cluster_id
    GROUP BY k.model_id, k.cluster_id
),
hold_flags AS (
    SELECT h.model_id, t.conn_id, t.src_host, t.service, t.ts, t.label, h.prediction, h.dist, s.threshold,
           CASE WHEN h.dist > s.threshold THEN 1 ELSE 0 END AS anomaly
    FROM hold_assign h
    JOIN hold t ON t.rid = h.rid
    JOIN cluster_stats s ON s.model_id = h.model_id AND s.cluster_id = h.prediction
)
