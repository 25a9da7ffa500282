"""Streaming detection: flag rows as files arrive, count per hour, keep running thresholds.

Sources are folders of Parquet files read with Structured Streaming; each
query keeps its progress (processed files, aggregation state) in a checkpoint
folder, so a stopped query resumes where it left off.

* Flagged rows go to Spark's file sink, whose commit log makes each batch's
  output visible exactly once, even when a batch is replayed after a failure.
* Aggregations run in update mode; each batch's changed rows are written to
  their own ``batch_id=N`` folder, count once even if the batch is replayed,
  and readers keep the newest version of each key.  The state is one row per key
  (hour window or cluster), bounded by time span and model size.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farpoint.operators.scoring import CentreModel, Detector, Scaling, cluster_catalog, score
from farpoint.session import matching_paths

FINISHED = "attempt=*/_SUCCESS"

# Partitions of a running aggregate's state.  Each batch opens and saves all of them, however few rows they hold.
STATE_PARTITIONS = 8


def read_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files that land in ``source``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _start_aggregate(counts: DataFrame, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Keep a grouped aggregate with few groups running and write each batch's changed rows to ``sink``.

    A query takes over the session's shuffle partitions when it starts, and a
    restarted one those of its checkpoint.
    """
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_upsert_batches(sink))
    conf, name = counts.sparkSession.conf, "spark.sql.shuffle.partitions"
    usual = conf.get(name)
    conf.set(name, min(int(usual), STATE_PARTITIONS))
    try:
        return _start(writer, available_now)
    finally:
        conf.set(name, usual)


def start_flagging(
    stream: DataFrame, detector: Detector, sink: str, checkpoint: str,
    columns=("conn_id", "received_at"), available_now: bool = True,
) -> StreamingQuery:
    """Append each arriving row a detector flags to a Parquet sink, exactly once."""
    flagged = (
        detector.flag(stream, list(columns))
        .where(F.col("anomaly") == 1)
        .select(*columns, "prediction", "dist", "threshold")
    )
    writer = flagged.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _start(writer.option("path", sink), available_now)


def write_batch_once(batch: DataFrame, path: str) -> None:
    """Write a micro-batch's rows under its own folder, to be read exactly once.

    Each attempt takes a new folder inside it.  A replayed batch with a
    finished attempt (``_SUCCESS``) is skipped; files of attempts that failed
    halfway stay where they are and ``read_batches`` passes them over.
    """
    if not matching_paths(batch.sparkSession, f"{path}/{FINISHED}"):
        batch.write.parquet(f"{path}/attempt={uuid.uuid4().hex}")


def read_batches(spark: SparkSession, sink: str) -> DataFrame | None:
    """The rows of all finished batches with their ``batch_id``; None before the first."""
    finished = [p.rsplit("/", 1)[0] for p in matching_paths(spark, f"{sink}/batch_id=*/{FINISHED}")]
    return spark.read.option("basePath", sink).parquet(*finished).drop("attempt") if finished else None


def _upsert_batches(sink: str):
    """A foreachBatch writer storing each batch's changed rows under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, f"{sink}/batch_id={batch_id}")

    return write


def read_latest(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """The newest version of each key across the batches of an upsert sink."""
    versions = read_batches(spark, sink)
    if versions is None:
        raise FileNotFoundError(f"{sink} has no finished batch yet")
    latest = versions.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return versions.join(latest, keys + ["batch_id"]).drop("batch_id")


def start_hourly_counts(
    stream: DataFrame, detector: Detector, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running scored and flagged counts per hour of event time.

    No watermark: a row counts in its hour however late it arrives, and the
    state holds one row per hour.
    """
    counts = (
        detector.flag(stream, ["ts"])
        .groupBy(F.window("ts", "1 hour").start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("scored"), F.sum("anomaly").cast("bigint").alias("flagged"))
    )
    return _start_aggregate(counts, sink, checkpoint, available_now)


def read_hourly_counts(spark: SparkSession, sink: str) -> DataFrame:
    return read_latest(spark, sink, ["window_start"]).select("window_start", "scored", "flagged")


def start_running_thresholds(
    stream: DataFrame, models: list[CentreModel], scaling: Scaling, sink: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Running row count and largest distance per (model, cluster) as training rows arrive."""
    running = (
        score(stream, models, scaling)
        .groupBy("model_id", F.col("prediction").alias("cluster_id"))
        .agg(F.count(F.lit(1)).alias("rows"), F.max("dist").alias("threshold"))
    )
    return _start_aggregate(running, sink, checkpoint, available_now)


def read_running_thresholds(spark: SparkSession, sink: str, models: list[CentreModel]) -> DataFrame:
    """Per (model, cluster), empty clusters included: rows seen and their largest distance."""
    catalog = cluster_catalog(spark, models)
    if read_batches(spark, sink) is not None:
        latest = read_latest(spark, sink, ["model_id", "cluster_id"])
    else:
        latest = spark.createDataFrame([], "model_id bigint, cluster_id int, rows bigint, threshold double")
    return catalog.join(latest, ["model_id", "cluster_id"], "left").select(
        "model_id",
        "cluster_id",
        F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
        F.coalesce("threshold", F.lit(0.0)).alias("threshold"),
    )
