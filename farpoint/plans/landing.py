"""Jobs over the raw landing lines (``conn_lines``): ingest, audit, day windows."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farpoint.operators.scoring import read_models, train_detector
from farpoint.schema import RECORD_COLUMNS
from farpoint.session import work_folder
from farpoint.sources.landing import clean_line, folder_day, lines_in_window, parse_lines
from farpoint.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass
class Ingested:
    """Where an ingest wrote its typed rows and quarantined lines, with counts."""

    typed_path: str
    quarantine_path: str
    parsed_lines: int
    quarantined_lines: int


def ingest_lines(spark: SparkSession, lines: DataFrame, out: str) -> Ingested:
    """Parse landing lines into a typed Parquet table and quarantine malformed ones.

    Every non-empty line gives a typed row (bad fields null); malformed lines
    are also written untouched, with line_id and file_name, to a quarantine
    table.  Both tables are written once, from one parse.
    """
    parsed = parse_lines(lines.select("line_id", "file_name", "line"), keep=("line_id", "file_name", "line"))
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    typed_path, quarantine_path = f"{out}/typed", f"{out}/quarantine"
    try:
        parsed.select("line_id", "file_name", *RECORD_COLUMNS).write.mode("errorifexists").parquet(typed_path)
        (
            parsed.where("malformed")
            .select("line_id", "file_name", "line")
            .write.mode("errorifexists")
            .parquet(quarantine_path)
        )
    finally:
        parsed.unpersist()
    return Ingested(
        typed_path,
        quarantine_path,
        spark.read.parquet(typed_path).count(),
        spark.read.parquet(quarantine_path).count(),
    )


def ingest_connection_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed connection rows parsed from the landing lines, read back from the written table."""
    result = ingest_lines(spark, read_table(spark, folder, "conn_lines"), out or work_folder(spark, "ingest"))
    log.info(
        "ingested %d lines into %s; quarantined %d malformed lines in %s",
        result.parsed_lines, result.typed_path, result.quarantined_lines, result.quarantine_path,
    )
    return spark.read.parquet(result.typed_path)


def audit_files(lines: DataFrame) -> DataFrame:
    """Per landing file: day, line counts by kind, and the file it duplicates.

    Identical content is found without gathering any file in one task: each
    file gets a fingerprint (line count and two order-aware hash folds), files
    sharing one are paired with the smallest other name, and the pairing is
    confirmed line by line with a join on (file, line_no).
    """
    text = clean_line("line")
    parsed = parse_lines(lines, keep=("file_name", "line_no"))
    per_file = (
        lines.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(text == "", 1)).alias("empty_lines"),
            F.bit_xor(F.xxhash64("line_no", "line")).alias("_h1"),
            F.bit_xor(F.xxhash64("line", "line_no", F.lit("content"))).alias("_h2"),
        )
    )
    malformed = parsed.where("malformed").groupBy("file_name").agg(F.count(F.lit(1)).alias("malformed_lines"))
    fingerprint = Window.partitionBy("lines", "_h1", "_h2").orderBy("file_name")
    ranked = per_file.withColumn("_first", F.first("file_name").over(fingerprint.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    ranked = ranked.withColumn("_second", F.nth_value("file_name", 2).over(fingerprint.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    ranked = ranked.withColumn(
        "_candidate",
        F.when(F.col("file_name") == F.col("_first"), F.col("_second")).otherwise(F.col("_first")),
    )
    pairs = ranked.where(F.col("_candidate").isNotNull()).select("file_name", "_candidate")
    # Only files with a fingerprint twin take part in the line-by-line check.
    involved = pairs.select("file_name").union(pairs.select(F.col("_candidate").alias("file_name"))).distinct()
    candidate_lines = lines.join(involved, "file_name", "left_semi")
    mine = candidate_lines.select("file_name", "line_no", F.col("line").alias("_mine"))
    theirs = candidate_lines.select(F.col("file_name").alias("_candidate"), "line_no", F.col("line").alias("_theirs"))
    mismatches = (
        pairs.join(mine, "file_name")
        .join(theirs, ["_candidate", "line_no"], "left")
        .groupBy("file_name")
        .agg(F.count(F.when(~F.col("_mine").eqNullSafe(F.col("_theirs")), 1)).alias("_mismatches"))
    )
    return (
        ranked.join(malformed, "file_name", "left")
        .join(mismatches, "file_name", "left")
        .select(
            "file_name",
            folder_day("file_name").alias("day"),
            "lines",
            "empty_lines",
            F.coalesce("malformed_lines", F.lit(0).cast("bigint")).alias("malformed_lines"),
            F.when(F.col("_mismatches") == 0, F.col("_candidate")).alias("duplicate_of"),
        )
        .withColumn("good_lines", F.col("lines") - F.col("empty_lines") - F.col("malformed_lines"))
        .select("file_name", "day", "lines", "empty_lines", "malformed_lines", "good_lines", "duplicate_of")
    )


def missing_days(audit: DataFrame) -> DataFrame:
    """Calendar days between the first and last file day that have no file."""
    span = audit.agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    calendar = span.select(F.explode(F.sequence("_first", "_last")).alias("day"))
    return calendar.join(audit.select("day").distinct(), "day", "left_anti")


def landing_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts, malformed lines and duplicated content of each landing file."""
    return audit_files(read_table(spark, folder, "conn_lines"))


def landing_missing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days without any landing file between the first and last day that have one."""
    gaps = missing_days(landing_file_audit(spark, folder))
    log.info("landing days without a file: %s", [str(r["day"]) for r in gaps.collect()])
    return gaps


def trailing_days_scan(
    spark: SparkSession,
    folder: str,
    base_date: dt.date = dt.date(2024, 3, 10),
    days: int = 3,
    lenient: bool = False,
) -> DataFrame:
    """Landing lines of the N day folders before a base date, excluding it."""
    lines = read_table(spark, folder, "conn_lines")
    return lines_in_window(lines, base_date, days, lenient).select("line_id", "file_name", "line")


def daily_window_detect(
    spark: SparkSession,
    folder: str,
    base_date: dt.date = dt.date(2024, 3, 10),
    days: int = 3,
    model_id: int | None = None,
    lenient: bool = False,
) -> DataFrame:
    """Parse the window's landing lines and return those a stored model flags.

    The model (default: smallest id) is scaled and thresholded on the
    training log; lines lacking any of its features are not scored.
    """
    models = read_models(read_table(spark, folder, "model_centers"))
    model = models[0] if model_id is None else next(m for m in models if m.model_id == model_id)
    detector = train_detector(spark, [model], read_table(spark, folder, "conn_log"))
    window = lines_in_window(read_table(spark, folder, "conn_lines"), base_date, days, lenient)
    parsed = parse_lines(window)
    return (
        detector.flag(parsed, ["line_id", "file_name"])
        .where(F.col("anomaly") == 1)
        .select("line_id", "file_name", "prediction", "dist", "threshold")
    )
