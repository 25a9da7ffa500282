"""The run-metrics table: one row per scored model and run, only ever appended to."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_METRICS = (
    "model_id bigint, technique string, k int, rows_scored bigint, mean_of_means double, "
    "total_distance double, empty_clusters int, run_at timestamp_ntz, duration_s double"
)


def now() -> dt.datetime:
    """The current UTC time without a zone, as runs are logged."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def append_run(spark: SparkSession, path: str, run_at: dt.datetime, rows: Sequence[tuple]) -> DataFrame:
    """Append one run's rows and return them as read back from the table."""
    spark.createDataFrame(rows, RUN_METRICS).coalesce(1).write.mode("append").parquet(path)
    return spark.read.parquet(path).where(F.col("run_at") == F.lit(run_at).cast("timestamp_ntz"))
