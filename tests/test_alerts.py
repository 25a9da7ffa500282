"""Incidents, explanations, lower thresholds and drift, against brute force."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from farpoint.operators import sweeps
from farpoint.operators.sweeps import quantiles
from farpoint.plans import features, saved_models


@pytest.fixture(autouse=True)
def many_small_tasks(spark):
    """Keep small partitions apart, so that keys go on from one task to the next."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def brute_force_incidents(rows, gap):
    by_host = defaultdict(list)
    for row in rows:
        by_host[row[0], row[2]].append(row)
    out = set()
    for (model, host), own in by_host.items():
        own.sort(key=lambda r: r[4])
        groups = [[own[0]]]
        for before, row in zip(own, own[1:]):
            if row[4] - before[4] > gap:
                groups.append([])
            groups[-1].append(row)
        for g in groups:
            out.add((model, host, g[0][4], g[-1][4], len({r[1] for r in g}), len({r[3] for r in g}), max(r[5] for r in g)))
    return out


def test_incidents_equal_brute_force(spark):
    r, start, gap = random.Random(4), dt.datetime(2024, 3, 1), dt.timedelta(minutes=10)
    # Whole minutes make gaps of exactly ten minutes common; the busy host's incidents span several tasks.
    rows = [
        (r.choice([1, 2]), r.randrange(500), r.choice(["busy"] * 9 + ["a", "b"]), r.choice("xyz"), start + dt.timedelta(minutes=r.randrange(4000)), r.random())
        for _ in range(900)
    ]
    rows += rows[:20]
    schema = "model_id long, conn_id long, src_host string, dst_host string, ts timestamp_ntz, excess double"
    found = saved_models.incidents(spark.createDataFrame(rows, schema), gap).collect()
    expected = brute_force_incidents(rows, gap)
    assert {tuple(f) for f in found} == expected and len(found) == len(expected)
    assert saved_models.incidents(spark.createDataFrame([], schema), gap).count() == 0


def test_incidents_of_stored_connections(spark, small):
    found = saved_models.alert_incidents(spark, small).collect()
    assert found and all(r["ended_at"] >= r["started_at"] and r["max_excess"] > 0 for r in found)


def test_quantiles_are_exact(spark):
    r = random.Random(1)
    rows = [(r.choice(["big"] * 20 + ["small"]), round(r.random(), 2)) for _ in range(3000)] + [("one", 7.0)]
    shares = [Fraction(1, 10), Fraction(9, 10), Fraction(999, 1000), Fraction(1)]
    found = {q["key"]: q["values"] for q in quantiles(spark.createDataFrame(rows, "k string, v double"), F.col("k"), F.col("v"), shares).collect()}
    for key in ("big", "small", "one"):
        ordered = sorted(v for k, v in rows if k == key)
        assert found[key] == [ordered[math.ceil(q * len(ordered)) - 1] for q in shares]


def test_quantiles_sort_only_values_near_them(spark, monkeypatch):
    r = random.Random(2)
    values = [r.gauss(0, 1) * 10 ** r.randint(-3, 3) for _ in range(5000)] + [0.0, math.inf, -math.inf]
    sorted_rows, running = [], sweeps.recent_sums
    monkeypatch.setattr(sweeps, "recent_sums", lambda rows, *args: sorted_rows.append(rows.count()) or running(rows, *args))
    shares = [Fraction(1, 1000), Fraction(1, 2), Fraction(9, 10), Fraction(1)]
    rows = spark.createDataFrame([("k", v) for v in values + [None] * 7], "k string, v double")
    (found,) = quantiles(rows, F.col("k"), F.col("v"), shares).collect()
    # A row without a value comes first.
    ordered = [None] * 7 + sorted(values)
    assert found["values"] == [ordered[math.ceil(q * len(ordered)) - 1] or min(values) for q in shares]
    assert sum(sorted_rows) < len(values) / 20


def test_threshold_tradeoff_equals_brute_force(spark, small):
    train = saved_models.distance_to_centroid(spark, small).toPandas()
    scored = saved_models.anomaly_flag(spark, small).toPandas()
    classes = pd.read_parquet(f"{small}/attack_classes.parquet").set_index("label").attack_class
    labels = pd.read_parquet(f"{small}/conn_holdout.parquet")[["conn_id", "label"]].value_counts(dropna=False)
    one_label = labels.reset_index().groupby("conn_id").label.agg(["size", "first"])
    for row in saved_models.threshold_tradeoff(spark, small).collect():
        own = train[train.model_id == row["model_id"]]
        limit = {c: sorted(d)[math.ceil(Fraction(str(row["q"])) * len(d)) - 1] for c, d in own.groupby("prediction").dist}
        held = scored[scored.model_id == row["model_id"]]
        flagged = held[held.dist > held.prediction.map(limit).fillna(0.0)]
        assert row["flagged"] == len(flagged)
        if (one_label["size"] == 1).all():
            kinds = Counter(flagged.conn_id.map(one_label["first"]).map(classes).dropna() != "benign")
            assert (row["attacks_flagged"], row["benign_flagged"]) == (kinds[True], kinds[False])
        assert row["attacks_flagged"] + row["benign_flagged"] <= row["flagged"]


def test_shares_explain_the_whole_distance(spark, small):
    rows = saved_models.explain_anomalies(spark, small).toPandas()
    flagged = saved_models.detect_heldout_anomalies(spark, small).toPandas()
    sizes = saved_models.centroid_table(spark, small).toPandas().groupby("model_id").feature.nunique()
    assert len(rows) == flagged.model_id.map(sizes).sum()
    assert rows.groupby("model_id").share.sum().to_dict() == pytest.approx(flagged.groupby("model_id").size().to_dict())
    raw = saved_models.centroid_table(spark, small).toPandas()
    assert set(rows.center_value.round(6)) <= set(raw.raw.round(6))


def test_drift_equals_brute_force(spark, small, scratch):
    log, held = (pd.read_parquet(f"{small}/{t}.parquet") for t in ("conn_log", "conn_holdout"))
    for row in features.numeric_feature_drift(spark, small).collect():
        a, b = np.sort(log[row["feature"]].dropna()), np.sort(held[row["feature"]].dropna())
        at = np.union1d(a, b)
        gap = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
        assert (row["train_n"], row["heldout_n"], row["outside"]) == (len(a), len(b), ((b < a[0]) | (b > a[-1])).sum())
        assert row["gap"] == pytest.approx(gap, abs=1e-12)
    stored = spark.read.parquet(f"{small}/conn_log.parquet")
    stored.withColumn("hot", F.lit(None).cast("int")).write.parquet(f"{scratch}/conn_log.parquet")
    stored.write.parquet(f"{scratch}/conn_holdout.parquet")
    rows = {r["feature"]: r for r in features.numeric_feature_drift(spark, scratch).collect()}
    assert (rows["hot"]["train_n"], rows["hot"]["gap"], rows["hot"]["outside"]) == (0, None, None)
    assert (rows["duration"]["gap"], rows["duration"]["outside"]) == (0.0, 0)
