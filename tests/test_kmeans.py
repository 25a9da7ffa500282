"""Reproducible k-means against a brute-force numpy replay, and the MLlib sweep's laws."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from farpoint.operators import kmeans
from farpoint.operators.kmeans import fit_deterministic, slot_table, spread_for_iterations


def brute_force_lloyd(ids, arrivals, points, k, rounds):
    order = {}
    for key, arrival, point in zip(ids, arrivals, points):
        if key not in order or arrival < order[key][0]:
            order[key] = (arrival, point)
    digests = sorted(order, key=lambda key: hashlib.md5(str(key).encode()).hexdigest())[:k]
    centres = np.array([order[key][1] for key in digests], dtype=float)
    sizes = None
    for _ in range(rounds):
        d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        nearest = d.argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))
        for c in range(len(centres)):
            if sizes[c]:
                centres[c] = points[nearest == c].mean(axis=0)
    return centres, sizes


@pytest.mark.parametrize("partitions", [1, 5])
def test_reproducible_fit_matches_brute_force(spark, partitions):
    rng = np.random.default_rng(7)
    points = np.vstack([rng.normal(loc, 0.3, size=(40, 2)) for loc in ((0, 0), (4, 4), (0, 5))])
    ids = list(range(len(points))) + [3, 3]  # a repeated id: its earlier arrival starts a centre
    arrivals = list(range(len(points))) + [-1, 500]
    points = np.vstack([points, [[9.0, 9.0], [8.0, 8.0]]])
    rows = [(int(i), int(a), float(x), float(y)) for i, a, (x, y) in zip(ids, arrivals, points)]
    df = spark.createDataFrame(rows, "conn_id long, received_at long, x double, y double").repartition(partitions)
    slots = slot_table(df, [F.col("x"), F.col("y")], keep=["conn_id", "received_at"])
    fit = fit_deterministic(slots, [3], rounds=3)[3]
    centres, sizes = brute_force_lloyd(ids, arrivals, points, 3, 3)
    assert np.allclose(np.array(fit.centres), centres, rtol=1e-12, atol=1e-12)
    assert fit.sizes == list(sizes)


def test_csv_records_train_save_load_and_detect_end_to_end(spark, tmp_path, scratch):
    from pyspark.ml import Pipeline
    from pyspark.ml import PipelineModel as Loaded

    from farpoint.operators.mllib_stages import kmeans_stage, preprocessing_stages
    from farpoint.schema import NUMERIC_COLUMNS, RECORD_FIELDS
    from farpoint.sources.files import read_records_csv

    # Connection records made up for the test: two tight groups and one constant column.
    rng = np.random.default_rng(3)
    lines = []
    for n in range(60):
        group = n % 2
        values = []
        for name, kind in RECORD_FIELDS:
            if name == "label":
                values.append("normal.")
            elif kind == "string":
                values.append(["tcp", "udp"][group] if name == "protocol_type" else "x")
            elif name == "num_outbound_cmds":
                values.append("0")
            elif kind == "int":
                values.append(str(int(rng.integers(0, 5)) + 100 * group))
            else:
                values.append(f"{rng.random():.2f}")
        lines.append(",".join(values))
    path = tmp_path / "records.csv"
    path.write_text("\n".join(lines) + "\n")
    records = read_records_csv(spark, str(path)).drop("label")
    model = Pipeline(stages=preprocessing_stages() + [kmeans_stage(2)]).fit(records)
    model.write().save(f"{scratch}/model")
    reloaded = Loaded.load(f"{scratch}/model")
    before = [r["prediction"] for r in model.transform(records).select("prediction").collect()]
    after = [r["prediction"] for r in reloaded.transform(records).select("prediction").collect()]
    assert before == after and len(set(before)) == 2
    assert len(NUMERIC_COLUMNS) == 38


def test_start_collects_no_more_than_k_digests(spark):
    from farpoint.operators.kmeans import digest, smallest_digests

    # One key fills nearly the whole table.
    keys = spark.range(50_000).selectExpr("if(id < 49900, 7, id) as conn_id")
    expected = sorted(r[0] for r in keys.distinct().select(digest()).collect())
    assert smallest_digests(keys, 5) == expected[:5]
    assert smallest_digests(keys, 500) == expected


def test_a_larger_table_gives_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "ROWS_PER_TASK", 100)
    rows = spread_for_iterations(spark.range(0, 2_050, 1, 8))
    assert rows.rdd.getNumPartitions() == 21
    assert max(rows.groupBy(F.spark_partition_id()).count().toPandas()["count"]) <= 110
