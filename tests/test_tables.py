"""Sinks, scans, sampling, de-duplication and run history."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from farpoint.plans import saved_models, tables
from farpoint.sources.files import read_delimited, write_delimited, write_table


def test_sink_modes_and_file_cap(spark, small, scratch):
    rows = tables.table_sink(spark, small, out=scratch, max_files=3)
    holdout = spark.read.parquet(f"{small}/conn_holdout.parquet")
    assert rows.count() == 2 * holdout.count()
    parquet_files = [f for f in spark.sparkContext.wholeTextFiles(scratch).keys().collect() if f.endswith(".parquet")]
    assert len(parquet_files) <= 6
    write_table(holdout, scratch, mode="overwrite", max_files=1)
    assert spark.read.parquet(scratch).count() == holdout.count()
    write_table(holdout, scratch, mode="ignore")
    assert spark.read.parquet(scratch).count() == holdout.count()
    with pytest.raises(Exception):
        write_table(holdout, scratch, mode="error")


def test_overwrite_never_replaces_a_folder_this_run_did_not_make(spark, small, tmp_path):
    holdout = spark.read.parquet(f"{small}/conn_holdout.parquet")
    target = str(tmp_path / "theirs")
    write_table(holdout, target)
    with pytest.raises(PermissionError):
        write_table(holdout, target, mode="overwrite")
    assert spark.read.parquet(target).count() == holdout.count()


def test_delimited_round_trip_quotes_and_trims(spark, scratch):
    df = spark.createDataFrame([(" a ", "", None, "x|y")], "a string, b string, c string, d string")
    write_delimited(df, scratch, max_files=1)
    text = "".join(spark.sparkContext.textFile(scratch).collect())
    assert text == 'a|""||"x|y"'
    (row,) = read_delimited(spark, scratch, df.schema).collect()
    # Spark's reader returns a quoted empty field as null, like an empty one.
    assert tuple(row) == ("a", None, None, "x|y")


def test_dedupe_keeps_latest_delivery(spark, small):
    rows = tables.dedupe_connections(spark, small).collect()
    log = spark.read.parquet(f"{small}/conn_log.parquet").collect()
    latest = {}
    for r in log:
        if r["conn_id"] not in latest or r["received_at"] > latest[r["conn_id"]]:
            latest[r["conn_id"]] = r["received_at"]
    assert len(rows) == len(latest)
    assert all(r["received_at"] == latest[r["conn_id"]] for r in rows)


def test_seeded_sample_stays_within_its_error_band(spark, medium):
    log = spark.read.parquet(f"{medium}/conn_log.parquet")
    n, p = log.count(), 0.1
    sample = tables.seeded_sample(spark, medium, fraction=p, seed=42)
    assert abs(sample.count() - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    assert sample.exceptAll(log).count() == 0
    assert tables.seeded_sample(spark, medium, fraction=1.0).count() == n
    assert tables.seeded_sample(spark, medium, fraction=0.0).count() == 0


def test_late_arrival_percentile_is_exact(spark, medium):
    profile = {r["day"]: r for r in tables.late_arrival_profile(spark, medium).collect()}
    log = spark.read.parquet(f"{medium}/conn_log.parquet").select(
        F.to_date("ts").alias("day"), F.expr("timestampdiff(MICROSECOND, ts, received_at) / 1e6").alias("d")
    ).collect()
    by_day = {}
    for r in log:
        by_day.setdefault(r["day"], []).append(r["d"])
    for day, delays in by_day.items():
        delays.sort()
        rank = math.ceil(0.99 * len(delays) - 1e-9)
        assert profile[day]["p99_delay_s"] == pytest.approx(delays[rank - 1])
        assert profile[day]["rows"] == len(delays)


def test_latest_run_per_k_prefers_latest_then_highest_id(spark):
    runs = spark.createDataFrame(
        [(1, "t", 20, 0.5, 1.0, "2024-01-01 00:00:00"), (2, "t", 20, 0.4, 1.0, "2024-01-01 00:00:00"),
         (3, "t", 20, None, None, "2024-01-02 00:00:00"), (4, "t", 30, 0.1, 2.0, "2024-01-01 00:00:00")],
        "run_id long, technique string, k int, score double, total_distance double, started_at string",
    ).withColumn("started_at", F.col("started_at").cast("timestamp_ntz"))
    folder = spark.conf.get("spark.checkpoint.dir") + "/runs-test"
    runs.write.mode("overwrite").parquet(f"{folder}/run_history.parquet")
    got = {(r["k"]): r["run_id"] for r in tables.latest_run_per_k(spark, folder).collect()}
    assert got == {20: 2, 30: 4}


def test_saved_detector_scores_identically_after_reload(spark, small, scratch):
    before = saved_models.anomaly_flag(spark, small).collect()
    after = saved_models.save_reload_detect(spark, small, out=scratch).collect()
    assert Counter(map(tuple, before)) == Counter(map(tuple, after))
    with pytest.raises(FileExistsError):
        saved_models.save_reload_detect(spark, small, out=scratch)


def test_run_metrics_are_appended(spark, small, scratch):
    first = saved_models.score_and_log_run(spark, small, metrics_path=scratch).collect()
    second = saved_models.score_and_log_run(spark, small, metrics_path=scratch).collect()
    assert len(first) == len(second) == spark.read.parquet(scratch).count() / 2
    assert first[0]["run_at"] != second[0]["run_at"]
    assert np.isclose(first[0]["total_distance"], second[0]["total_distance"])


def test_materialized_scores_equal_fresh_scores(spark, small):
    materialized = saved_models.materialize_scores(spark, small)
    fresh = saved_models.anomaly_flag(spark, small)
    cols = ["model_id", "conn_id", "prediction", "dist", "threshold", "anomaly"]
    assert Counter(map(tuple, materialized.select(*cols).collect())) == Counter(map(tuple, fresh.collect()))
    assert "Scan parquet" not in materialized._jdf.queryExecution().executedPlan().toString()
