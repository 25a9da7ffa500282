"""Sliding-window features against brute force, from made-up events."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from farpoint.operators.sweeps import recent_sums
from farpoint.plans.traffic import derive_traffic_features, traffic_features


@pytest.fixture(autouse=True)
def many_small_tasks(spark):
    """Keep small partitions apart, so that keys go on from one task to the next."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def brute_force(events, window):
    out = {}
    for event in set(events):
        _, ts, host, service, _ = event
        seen = [e for e in set(events) if ts - window <= e[1] <= ts]
        h, s = [e for e in seen if e[2] == host], [e for e in seen if e[3] == service]
        both = sum(e[3] == service for e in h)
        share = lambda of, flags: sum(e[4] in flags for e in of) / len(of)
        unanswered = ("S0", "S1", "S2", "S3")
        out[event] = (
            len(h), len(s), share(h, unanswered), share(s, unanswered), share(h, ["REJ"]), share(s, ["REJ"]),
            both / len(h), (len(h) - both) / len(h), (len(s) - both) / len(s),
        )
    return out


def test_equals_brute_force_with_ties_nulls_and_a_busy_host(spark):
    r = random.Random(2)
    start = dt.datetime(2024, 3, 1)
    events = [
        (i, start + dt.timedelta(minutes=r.randrange(400)), r.choice(["busy"] * 8 + ["a", "b", "1:a"]), r.choice(["http", "dns", None, ""]), r.choice(["SF", "S0", "S3", "REJ", None]))
        for i in range(700)
    ]
    events += events[:50]
    table = spark.createDataFrame(events, "conn_id long, ts timestamp_ntz, dst_host string, service string, flag string")
    for minutes in (0, 60):
        window = dt.timedelta(minutes=minutes)
        rows = traffic_features(table, window).collect()
        expected = brute_force(events, window)
        assert len(rows) == len(expected)
        for row in rows:
            assert tuple(row[5:]) == pytest.approx(expected[tuple(row[:5])])


def test_one_key_spreads_over_tasks(spark):
    rows = spark.range(40_000).select(F.lit("k").alias("key"), F.col("id").alias("time"))
    found = recent_sums(rows, F.col("key"), F.col("time"), 99, {"n": F.lit(1), "total": F.col("time")})
    wrong = found.where("n != least(time + 1, 100) OR total != time * n - n * (n - 1) div 2")
    assert (found.count(), wrong.count()) == (40_000, 0)
    folder = next(f for f in found.inputFiles()).rsplit("/", 1)[0]
    per_task = spark.read.parquet(folder).where("kind = 0").groupBy("part").count().agg(F.max("count")).first()[0]
    assert per_task < 20_000


def test_stored_log(spark, small):
    rows = derive_traffic_features(spark, small)
    log = spark.read.parquet(f"{small}/conn_log.parquet")
    assert rows.count() == log.select("conn_id", "ts", "dst_host", "service", "flag").distinct().count()
    assert rows.where("count < 1 OR srv_count < 1 OR same_srv_rate + diff_srv_rate NOT BETWEEN 0.999999 AND 1.000001").count() == 0
    assert traffic_features(log.limit(0), dt.timedelta(hours=1)).count() == 0
