"""Streams resume from their checkpoints without losing or repeating rows."""

from collections import Counter

from pyspark.sql import functions as F

from farpoint.operators.scoring import CentreModel, Scaling, fit_scaling, read_models, train_detector
from farpoint.session import matching_paths, work_folder
from farpoint.sources.landing import folder_day
from farpoint.sources.tables import read_table
from farpoint.streaming.detection import (
    read_batches,
    read_hourly_counts,
    read_running_thresholds,
    read_stream,
    start_flagging,
    start_hourly_counts,
    start_running_thresholds,
    write_batch_once,
)
from farpoint.streaming.landing import read_ingested, start_landing_ingest
from farpoint.plans.landing import ingest_connection_files


def two_waves(spark, table, cut, start):
    source = work_folder(spark, "source")
    table.where(cut).repartition(3).write.mode("append").parquet(source)
    start(source).awaitTermination()
    table.where(~cut).repartition(3).write.mode("append").parquet(source)
    start(source).awaitTermination()


def test_flagging_stream_matches_batch_across_restart(spark, small):
    models = read_models(read_table(spark, small, "model_centers"))[:1]
    detector = train_detector(spark, models, read_table(spark, small, "conn_log"))
    holdout = read_table(spark, small, "conn_holdout")
    sink, checkpoint = work_folder(spark, "sink"), work_folder(spark, "checkpoint")

    def start(source):
        return start_flagging(read_stream(spark, source, holdout.schema, 1), detector, sink, checkpoint)

    two_waves(spark, holdout, F.col("received_at") < F.lit("2024-04-01").cast("timestamp_ntz"), start)
    streamed = spark.read.parquet(sink).collect()
    batch = (
        detector.flag(holdout, ["conn_id", "received_at"])
        .where("anomaly = 1")
        .select("conn_id", "received_at", "prediction", "dist", "threshold")
        .collect()
    )
    assert Counter(map(tuple, streamed)) == Counter(map(tuple, batch))


def test_hourly_counts_and_running_thresholds_match_batch(spark, small):
    models = read_models(read_table(spark, small, "model_centers"))
    train = read_table(spark, small, "conn_log")
    detector = train_detector(spark, models[:1], train)
    holdout = read_table(spark, small, "conn_holdout")
    sink, checkpoint = work_folder(spark, "hourly"), work_folder(spark, "hourly-checkpoint")

    def hourly(source):
        return start_hourly_counts(read_stream(spark, source, holdout.schema, 1), detector, sink, checkpoint)

    two_waves(spark, holdout, F.col("received_at") < F.lit("2024-04-01").cast("timestamp_ntz"), hourly)
    streamed = {r["window_start"]: (r["scored"], r["flagged"]) for r in read_hourly_counts(spark, sink).collect()}
    batch = (
        detector.flag(holdout, ["ts"])
        .groupBy(F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("w"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("anomaly").alias("f"))
        .collect()
    )
    assert streamed == {r["w"]: (r["n"], r["f"]) for r in batch}

    scaling = fit_scaling(train, models)
    sink, checkpoint = work_folder(spark, "running"), work_folder(spark, "running-checkpoint")

    def running(source):
        return start_running_thresholds(read_stream(spark, source, train.schema, 1), models, scaling, sink, checkpoint)

    two_waves(spark, train, F.col("received_at") < F.lit("2024-03-15").cast("timestamp_ntz"), running)
    streamed = {(r["model_id"], r["cluster_id"]): (r["rows"], r["threshold"]) for r in read_running_thresholds(spark, sink, models).collect()}
    full = train_detector(spark, models, train)
    assert streamed == {
        (m.model_id, c): (full.sizes[m.model_id].get(c, 0), full.thresholds[m.model_id].get(c, 0.0))
        for m in models for c in m.cluster_ids
    }


def test_landing_stream_ingests_each_line_once(spark, small):
    lines = read_table(spark, small, "conn_lines")
    sink, checkpoint = work_folder(spark, "ingest"), work_folder(spark, "ingest-checkpoint")

    def start(source):
        return start_landing_ingest(read_stream(spark, source, lines.schema, 1), sink, checkpoint)

    two_waves(spark, lines, folder_day("file_name") < F.lit("2024-03-15").cast("date"), start)
    streamed = read_ingested(spark, sink)
    batch = ingest_connection_files(spark, small)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_a_replayed_batch_is_written_once(spark, scratch):
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    target = f"{scratch}/batch_id=7"
    assert read_batches(spark, scratch) is None
    # An attempt that stopped halfway: some of its files are there, its end mark is not.
    batch.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{target}/attempt=0")
    assert read_batches(spark, scratch) is None
    write_batch_once(batch, target)
    write_batch_once(batch, target)  # the same batch delivered again after a restart
    assert sorted(map(tuple, read_batches(spark, scratch).collect())) == [(1, "a", 7), (2, "b", 7)]


def test_running_thresholds_keep_their_state_in_few_partitions(spark, scratch):
    # Made-up log of one feature.
    log = spark.createDataFrame([(float(i % 7),) for i in range(40)], "x double")
    model = CentreModel(1, 2, ("x",), (0, 1), ((0.0,), (6.0,)))
    source, sink, checkpoint = (f"{scratch}/{part}" for part in ("source", "sink", "checkpoint"))
    log.write.parquet(source)
    name = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(name)
    spark.conf.set(name, "30")
    try:
        stream = read_stream(spark, source, log.schema)
        start_running_thresholds(stream, [model], Scaling({("x",): {"x": 1.0}}), sink, checkpoint).awaitTermination()
        assert spark.conf.get(name) == "30"
    finally:
        spark.conf.set(name, usual)
    assert 1 <= len(matching_paths(spark, f"{checkpoint}/state/0/[0-9]*")) <= 8
    found = read_running_thresholds(spark, sink, [model]).orderBy("cluster_id").collect()
    assert [(r["rows"], r["threshold"]) for r in found] == [(24, 3.0), (16, 2.0)]
