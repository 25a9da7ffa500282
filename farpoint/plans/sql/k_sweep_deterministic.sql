-- Reproducible k-means for k in 2, 4, 8 and 16 side by side (3 rounds each), then one
-- more assignment to the final centres: per k the unweighted mean of the
-- clusters' mean distances (0 for an empty one), the total distance and the
-- number of empty clusters.
WITH
kept AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM conn_log WHERE "duration" IS NOT NULL AND "src_bytes" IS NOT NULL AND "dst_bytes" IS NOT NULL AND "count" IS NOT NULL AND "srv_count" IS NOT NULL AND "serror_rate" IS NOT NULL AND "rerror_rate" IS NOT NULL AND "same_srv_rate" IS NOT NULL AND "diff_srv_rate" IS NOT NULL AND "dst_host_count" IS NOT NULL AND "dst_host_srv_count" IS NOT NULL AND "dst_host_same_srv_rate" IS NOT NULL),
deviation AS (SELECT stddev_samp(CAST("duration" AS DOUBLE)) AS s0, stddev_samp(CAST("src_bytes" AS DOUBLE)) AS s1, stddev_samp(CAST("dst_bytes" AS DOUBLE)) AS s2, stddev_samp(CAST("count" AS DOUBLE)) AS s3, stddev_samp(CAST("srv_count" AS DOUBLE)) AS s4, stddev_samp(CAST("serror_rate" AS DOUBLE)) AS s5, stddev_samp(CAST("rerror_rate" AS DOUBLE)) AS s6, stddev_samp(CAST("same_srv_rate" AS DOUBLE)) AS s7, stddev_samp(CAST("diff_srv_rate" AS DOUBLE)) AS s8, stddev_samp(CAST("dst_host_count" AS DOUBLE)) AS s9, stddev_samp(CAST("dst_host_srv_count" AS DOUBLE)) AS s10, stddev_samp(CAST("dst_host_same_srv_rate" AS DOUBLE)) AS s11 FROM kept),
points AS MATERIALIZED (SELECT k.rid, k.conn_id, k.received_at, CASE WHEN d.s0 > 0 THEN CAST(k."duration" AS DOUBLE) / d.s0 ELSE 0.0 END AS x0, CASE WHEN d.s1 > 0 THEN CAST(k."src_bytes" AS DOUBLE) / d.s1 ELSE 0.0 END AS x1, CASE WHEN d.s2 > 0 THEN CAST(k."dst_bytes" AS DOUBLE) / d.s2 ELSE 0.0 END AS x2, CASE WHEN d.s3 > 0 THEN CAST(k."count" AS DOUBLE) / d.s3 ELSE 0.0 END AS x3, CASE WHEN d.s4 > 0 THEN CAST(k."srv_count" AS DOUBLE) / d.s4 ELSE 0.0 END AS x4, CASE WHEN d.s5 > 0 THEN CAST(k."serror_rate" AS DOUBLE) / d.s5 ELSE 0.0 END AS x5, CASE WHEN d.s6 > 0 THEN CAST(k."rerror_rate" AS DOUBLE) / d.s6 ELSE 0.0 END AS x6, CASE WHEN d.s7 > 0 THEN CAST(k."same_srv_rate" AS DOUBLE) / d.s7 ELSE 0.0 END AS x7, CASE WHEN d.s8 > 0 THEN CAST(k."diff_srv_rate" AS DOUBLE) / d.s8 ELSE 0.0 END AS x8, CASE WHEN d.s9 > 0 THEN CAST(k."dst_host_count" AS DOUBLE) / d.s9 ELSE 0.0 END AS x9, CASE WHEN d.s10 > 0 THEN CAST(k."dst_host_srv_count" AS DOUBLE) / d.s10 ELSE 0.0 END AS x10, CASE WHEN d.s11 > 0 THEN CAST(k."dst_host_same_srv_rate" AS DOUBLE) / d.s11 ELSE 0.0 END AS x11 FROM kept k, deviation d),
firsts AS (SELECT conn_id, arg_min(rid, (received_at, rid)) AS rid FROM points GROUP BY conn_id),
ordered AS (
    SELECT CAST(row_number() OVER (ORDER BY md5(CAST(f.conn_id AS VARCHAR))) - 1 AS INTEGER) AS cid, p.x0, p.x1, p.x2, p.x3, p.x4, p.x5, p.x6, p.x7, p.x8, p.x9, p.x10, p.x11
    FROM firsts f JOIN points p ON p.rid = f.rid
    QUALIFY cid < 16
),
c0 AS MATERIALIZED (SELECT ks.k, o.* FROM (VALUES (2), (4), (8), (16)) ks(k) JOIN ordered o ON o.cid < ks.k),
a1 AS MATERIALIZED (
    SELECT c.k, p.rid, arg_min(c.cid, ((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2) + (p.x3 - c.x3) * (p.x3 - c.x3) + (p.x4 - c.x4) * (p.x4 - c.x4) + (p.x5 - c.x5) * (p.x5 - c.x5) + (p.x6 - c.x6) * (p.x6 - c.x6) + (p.x7 - c.x7) * (p.x7 - c.x7) + (p.x8 - c.x8) * (p.x8 - c.x8) + (p.x9 - c.x9) * (p.x9 - c.x9) + (p.x10 - c.x10) * (p.x10 - c.x10) + (p.x11 - c.x11) * (p.x11 - c.x11), c.cid)) AS cid, sqrt(min((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2) + (p.x3 - c.x3) * (p.x3 - c.x3) + (p.x4 - c.x4) * (p.x4 - c.x4) + (p.x5 - c.x5) * (p.x5 - c.x5) + (p.x6 - c.x6) * (p.x6 - c.x6) + (p.x7 - c.x7) * (p.x7 - c.x7) + (p.x8 - c.x8) * (p.x8 - c.x8) + (p.x9 - c.x9) * (p.x9 - c.x9) + (p.x10 - c.x10) * (p.x10 - c.x10) + (p.x11 - c.x11) * (p.x11 - c.x11))) AS dist
    FROM points p, c0 c
    GROUP BY c.k, p.rid
),
c1 AS MATERIALIZED (
    SELECT c.k, c.cid, coalesce(avg(p.x0), c.x0) AS x0, coalesce(avg(p.x1), c.x1) AS x1, coalesce(avg(p.x2), c.x2) AS x2, coalesce(avg(p.x3), c.x3) AS x3, coalesce(avg(p.x4), c.x4) AS x4, coalesce(avg(p.x5), c.x5) AS x5, coalesce(avg(p.x6), c.x6) AS x6, coalesce(avg(p.x7), c.x7) AS x7, coalesce(avg(p.x8), c.x8) AS x8, coalesce(avg(p.x9), c.x9) AS x9, coalesce(avg(p.x10), c.x10) AS x10, coalesce(avg(p.x11), c.x11) AS x11
    FROM c0 c
    LEFT JOIN a1 a ON a.k = c.k AND a.cid = c.cid
    LEFT JOIN points p ON p.rid = a.rid
    GROUP BY c.k, c.cid, c.x0, c.x1, c.x2, c.x3, c.x4, c.x5, c.x6, c.x7, c.x8, c.x9, c.x10, c.x11
),
a2 AS MATERIALIZED (
    SELECT c.k, p.rid, arg_min(c.cid, ((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2) + (p.x3 - c.x3) * (p.x3 - c.x3) + (p.x4 - c.x4) * (p.x4 - c.x4) + (p.x5 - c.x5) * (p.x5 - c.x5) + (p.x6 - c.x6) * (p.x6 - c.x6) + (p.x7 - c.x7) * (p.x7 - c.x7) + (p.x8 - c.x8) * (p.x8 - c.x8) + (p.x9 - c.x9) * (p.x9 - c.x9) + (p.x10 - c.x10) * (p.x10 - c.x10) + (p.x11 - c.x11) * (p.x11 - c.x11), c.cid)) AS cid, sqrt(min((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2) + (p.x3 - c.x3) * (p.x3 - c.x3) + (p.x4 - c.x4) * (p.x4 - c.x4) + (p.x5 - c.x5) * (p.x5 - c.x5) + (p.x6 - c.x6) * (p.x6 - c.x6) + (p.x7 - c.x7) * (p.x7 - c.x7) + (p.x8 - c.x8) * (p.x8 - c.x8) + (p.x9 - c.x9) * (p.x9 - c.x9) + (p.x10 - c.x10) * (p.x10 - c.x10) + (p.x11 - c.x11) * (p.x11 - c.x11))) AS dist
    FROM points p, c1 c
    GROUP BY c.k, p.rid
),
c2 AS MATERIALIZED (
    SELECT c.k, c.cid, coalesce(avg(p.x0), c.x0) AS x0, coalesce(avg(p.x1), c.x1) AS x1, coalesce(avg(p.x2), c.x2) AS x2, coalesce(avg(p.x3), c.x3) AS x3, coalesce(avg(p.x4), c.x4) AS x4, coalesce(avg(p.x5), c.x5) AS x5, coalesce(avg(p.x6), c.x6) AS x6, coalesce(avg(p.x7), c.x7) AS x7, coalesce(avg(p.x8), c.x8) AS x8, coalesce(avg(p.x9), c.x9) AS x9, coalesce(avg(p.x10), c.x10) AS x10, coalesce(avg(p.x11), c.x11) AS x11
    FROM c1 c
    LEFT JOIN a2 a ON a.k = c.k AND a.cid = c.cid
    LEFT JOIN points p ON p.rid = a.rid
    GROUP BY c.k, c.cid, c.x0, c.x1, c.x2, c.x3, c.x4, c.x5, c.x6, c.x7, c.x8, c.x9, c.x10, c.x11
),
a3 AS MATERIALIZED (
    SELECT c.k, p.rid, arg_min(c.cid, ((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2) + (p.x3 - c.x3) * (p.x3 - c.x3) + (p.x4 - c.x4) * (p.x4 - c.x4) + (p.x5 - c.x5) * (p.x5 - c.x5) + (p.x6 - c.x6) * (p.x6 - c.x6) + (p.x7 - c.x7) * (p.x7 - c.x7) + (p.x8 - c.x8) * (p.x8 - c.x8) + (p.x9 - c.x9) * (p.x9 - c.x9) + (p.x10 - c.x10) * (p.x10 - c.x10) + (p.x11 - c.x11) * (p.x11 - c.x11), c.cid)) AS cid, sqrt(min((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2) + (p.x3 - c.x3) * (p.x3 - c.x3) + (p.x4 - c.x4) * (p.x4 - c.x4) + (p.x5 - c.x5) * (p.x5 - c.x5) + (p.x6 - c.x6) * (p.x6 - c.x6) + (p.x7 - c.x7) * (p.x7 - c.x7) + (p.x8 - c.x8) * (p.x8 - c.x8) + (p.x9 - c.x9) * (p.x9 - c.x9) + (p.x10 - c.x10) * (p.x10 - c.x10) + (p.x11 - c.x11) * (p.x11 - c.x11))) AS dist
    FROM points p, c2 c
    GROUP BY c.k, p.rid
),
c3 AS MATERIALIZED (
    SELECT c.k, c.cid, coalesce(avg(p.x0), c.x0) AS x0, coalesce(avg(p.x1), c.x1) AS x1, coalesce(avg(p.x2), c.x2) AS x2, coalesce(avg(p.x3), c.x3) AS x3, coalesce(avg(p.x4), c.x4) AS x4, coalesce(avg(p.x5), c.x5) AS x5, coalesce(avg(p.x6), c.x6) AS x6, coalesce(avg(p.x7), c.x7) AS x7, coalesce(avg(p.x8), c.x8) AS x8, coalesce(avg(p.x9), c.x9) AS x9, coalesce(avg(p.x10), c.x10) AS x10, coalesce(avg(p.x11), c.x11) AS x11
    FROM c2 c
    LEFT JOIN a3 a ON a.k = c.k AND a.cid = c.cid
    LEFT JOIN points p ON p.rid = a.rid
    GROUP BY c.k, c.cid, c.x0, c.x1, c.x2, c.x3, c.x4, c.x5, c.x6, c.x7, c.x8, c.x9, c.x10, c.x11
),
a4 AS MATERIALIZED (
    SELECT c.k, p.rid, arg_min(c.cid, ((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2) + (p.x3 - c.x3) * (p.x3 - c.x3) + (p.x4 - c.x4) * (p.x4 - c.x4) + (p.x5 - c.x5) * (p.x5 - c.x5) + (p.x6 - c.x6) * (p.x6 - c.x6) + (p.x7 - c.x7) * (p.x7 - c.x7) + (p.x8 - c.x8) * (p.x8 - c.x8) + (p.x9 - c.x9) * (p.x9 - c.x9) + (p.x10 - c.x10) * (p.x10 - c.x10) + (p.x11 - c.x11) * (p.x11 - c.x11), c.cid)) AS cid, sqrt(min((p.x0 - c.x0) * (p.x0 - c.x0) + (p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2) + (p.x3 - c.x3) * (p.x3 - c.x3) + (p.x4 - c.x4) * (p.x4 - c.x4) + (p.x5 - c.x5) * (p.x5 - c.x5) + (p.x6 - c.x6) * (p.x6 - c.x6) + (p.x7 - c.x7) * (p.x7 - c.x7) + (p.x8 - c.x8) * (p.x8 - c.x8) + (p.x9 - c.x9) * (p.x9 - c.x9) + (p.x10 - c.x10) * (p.x10 - c.x10) + (p.x11 - c.x11) * (p.x11 - c.x11))) AS dist
    FROM points p, c3 c
    GROUP BY c.k, p.rid
),
per_cluster AS (
    SELECT c.k, c.cid, count(a.rid) AS rows, coalesce(avg(a.dist), 0.0) AS mean_dist, coalesce(sum(a.dist), 0.0) AS sum_dist
    FROM c3 c LEFT JOIN a4 a ON a.k = c.k AND a.cid = c.cid
    GROUP BY c.k, c.cid
)
SELECT CAST(k AS INTEGER) AS k, avg(mean_dist) AS score, sum(sum_dist) AS total_distance,
       CAST(count(*) FILTER (WHERE rows = 0) AS INTEGER) AS empty_clusters
FROM per_cluster GROUP BY k
