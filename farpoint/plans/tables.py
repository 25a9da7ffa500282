"""Jobs over whole connection tables and the run-metrics log: scans, sinks,
sampling, de-duplication, lateness profiles and run history."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators.sweeps import quantiles
from farpoint.session import work_folder
from farpoint.sources.files import read_path, read_paths, write_table
from farpoint.sources.tables import read_table, table_path


def multi_path_scan(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """The training and held-out logs read as one table through one multi-path scan."""
    return read_paths(spark, [table_path(folder, "conn_log"), table_path(folder, "conn_holdout")], fmt)


def single_path_scan(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """The held-out log read from its path in a named format."""
    return read_path(spark, table_path(folder, "conn_holdout"), fmt)


def table_sink(
    spark: SparkSession, folder: str, out: str | None = None, max_files: int = 200, fmt: str = "parquet"
) -> DataFrame:
    """Write the held-out log with overwrite, then again with append; read the folder back.

    A folder given by the caller must not hold data yet (see ``session.save_mode``).
    """
    out = out or work_folder(spark, "sink")
    holdout = read_table(spark, folder, "conn_holdout")
    write_table(holdout, out, mode="overwrite", max_files=max_files, fmt=fmt)
    write_table(holdout, out, mode="append", max_files=max_files, fmt=fmt)
    return spark.read.format(fmt).load(out)


def seeded_sample(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Bernoulli sample of the training log without replacement."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return read_table(spark, folder, "conn_log").sample(withReplacement=False, fraction=fraction, seed=seed)


def dataset_counts(spark: SparkSession, folder: str, fraction: float = 1.0, seed: int = 42) -> DataFrame:
    """Rows of each connection table before and after the seeded sample.

    Each table's rows and sampled rows are tagged and summed in one aggregate.
    """
    parts = []
    for name in ("conn_log", "conn_holdout"):
        table = read_table(spark, folder, name)
        sampled = table.sample(withReplacement=False, fraction=fraction, seed=seed)
        tagged = table.select(F.lit(1).alias("_total"), F.lit(0).alias("_sampled")).unionByName(
            sampled.select(F.lit(0).alias("_total"), F.lit(1).alias("_sampled"))
        )
        parts.append(
            tagged.agg(
                F.coalesce(F.sum("_total"), F.lit(0)).cast("bigint").alias("total_rows"),
                F.coalesce(F.sum("_sampled"), F.lit(0)).cast("bigint").alias("sampled_rows"),
            ).select(F.lit(name).alias("table_name"), "total_rows", "sampled_rows")
        )
    return parts[0].unionByName(parts[1])


def dedupe_connections(spark: SparkSession, folder: str) -> DataFrame:
    """One row per connection id: its most recently received version.

    A grouped max over a struct led by received_at picks the latest copy; the
    aggregate combines per task first, so a connection id repeated across a
    third of the table still reduces locally before the shuffle.
    """
    log = read_table(spark, folder, "conn_log")
    others = [c for c in log.columns if c not in ("conn_id", "received_at")]
    latest = log.groupBy("conn_id").agg(F.max(F.struct("received_at", *others)).alias("_latest"))
    return latest.select("conn_id", "_latest.*").select(*log.columns)


def late_arrival_profile(
    spark: SparkSession, folder: str, late_after_s: float = 3600.0, quantile: float = 0.99
) -> DataFrame:
    """Per event day: rows, late rows, the largest delay and the exact 99th percentile delay.

    The percentile is the smallest delay d with at least that share of the
    day's delays at most d.  Only delays near it are sorted, and a day with
    many different ones spreads over many tasks.
    """
    log = read_table(spark, folder, "conn_log").where(F.col("ts").isNotNull() & F.col("received_at").isNotNull())
    delays = log.select(
        F.to_date("ts").alias("day"),
        (F.expr("timestampdiff(MICROSECOND, ts, received_at)") / F.lit(1_000_000.0)).alias("delay"),
    )
    summary = delays.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("delay") > late_after_s, 1)).alias("late_rows"),
        F.max("delay").alias("max_delay_s"),
    )
    reached = quantiles(delays, F.col("day").cast("string"), F.col("delay"), [Fraction(str(quantile))])
    exact = reached.select(F.col("key").cast("date").alias("day"), F.col("values")[0].alias("p99_delay_s"))
    return summary.join(exact, "day")


def run_history_compact(spark: SparkSession, folder: str) -> DataFrame:
    """One row per logged run; rows logged twice collapse, runs in the same minute stay apart."""
    return read_table(spark, folder, "run_history").dropDuplicates(["run_id"])


def latest_run_per_k(spark: SparkSession, folder: str) -> DataFrame:
    """For each technique and k, the latest successful run (ties to the highest run id)."""
    runs = read_table(spark, folder, "run_history").where(F.col("score").isNotNull())
    latest = runs.groupBy("technique", "k").agg(
        F.max(F.struct("started_at", "run_id", "score", "total_distance")).alias("_latest")
    )
    return latest.select(
        "technique", "k", "_latest.run_id", "_latest.score", "_latest.total_distance", "_latest.started_at"
    )
