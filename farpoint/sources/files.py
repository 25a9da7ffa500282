"""File scans and sinks: declared-schema CSV, multi-path reads, day folders, capped writes.

Writers cap the number of output files with ``coalesce``, which merges
partitions without a shuffle; it is an upper bound, never a target, since
it cannot add partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farpoint.schema import record_schema
from farpoint.session import matching_paths, move, save_mode, work_folder
from farpoint.sources.landing import day_window

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


def read_records_csv(spark: SparkSession, path: str | Sequence[str], schema: StructType | None = None) -> DataFrame:
    """Headerless comma-separated records against a declared schema (never inferred).

    Permissive: a field that does not parse is null, short rows are padded
    with nulls and extra fields are ignored.
    """
    return spark.read.schema(schema or record_schema()).csv(
        path if isinstance(path, str) else list(path), header=False, mode="PERMISSIVE"
    )


def read_paths(spark: SparkSession, paths: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """Several paths of one schema read as one table; every row is kept."""
    if not paths:
        raise ValueError("at least one path is needed")
    return spark.read.format(fmt).load(list(paths))


def read_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """One path in a named format, types as stored."""
    return read_paths(spark, [path], fmt)


def day_folders(base: str, base_date: dt.date, days: int) -> list[str]:
    """Globs ``base/yyyy/MM/dd/*`` for the days before ``base_date``, newest first."""
    return [f"{base.rstrip('/')}/{d:%Y/%m/%d}/*" for d in day_window(base_date, days)]


def read_day_folders(
    spark: SparkSession,
    base: str,
    base_date: dt.date,
    days: int,
    fmt: str = "parquet",
    lenient: bool = False,
) -> DataFrame:
    """Read the daily folders before ``base_date``, excluding it, as one table.

    Strict mode fails when a day folder is missing.  Lenient mode reads the
    days through one brace glob, which skips missing days.
    """
    folders = day_folders(base, base_date, days)
    if not lenient:
        return read_paths(spark, folders, fmt)
    days_glob = ",".join(f"{d:%Y/%m/%d}" for d in day_window(base_date, days))
    return spark.read.format(fmt).load(f"{base.rstrip('/')}/{{{days_glob}}}/*")


def write_day_folders(rows: DataFrame, base: str, day: Column) -> None:
    """Write each day's rows to its own folder ``base/yyyy/MM/dd``; rows without a day are left out.

    All days are written in one pass, without a shuffle, so a busy day costs
    more files and no slower task.  A day folder that
    exists already is an error.
    """
    spark = rows.sparkSession
    staging = work_folder(spark, "day-folders")
    rows.withColumn("_day", F.date_format(day, "yyyy-MM-dd")).where("_day IS NOT NULL").write.partitionBy("_day").parquet(staging)
    for folder in matching_paths(spark, f"{staging}/_day=*"):
        name = folder.rstrip("/").rsplit("_day=", 1)[1]
        move(spark, f"{staging}/_day={name}", f"{base.rstrip('/')}/{name.replace('-', '/')}")


def write_table(
    df: DataFrame, path: str, mode: str = "errorifexists", max_files: int = 200, fmt: str = "parquet"
) -> None:
    """Write a table in at most ``max_files`` files, in any format and save mode.

    ``overwrite`` replaces data only where this run wrote it (see ``save_mode``).
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    if max_files < 1:
        raise ValueError("max_files must be at least 1")
    df.coalesce(max_files).write.format(fmt).mode(save_mode(df.sparkSession, path, mode)).save(path)


def write_delimited(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    max_files: int = 200,
    delimiter: str = "|",
    header: bool = False,
) -> None:
    """Write delimited text, pipe-separated and headerless by default.

    A field holding the delimiter or a quote is quoted, a null is written
    empty, and leading and trailing spaces are trimmed.
    """
    if max_files < 1:
        raise ValueError("max_files must be at least 1")
    df.coalesce(max_files).write.mode(save_mode(df.sparkSession, path, mode)).csv(path, sep=delimiter, header=header)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str, delimiter: str = "|", header: bool = False
) -> DataFrame:
    """Read delimited text written by ``write_delimited`` against a declared schema."""
    return spark.read.schema(schema).csv(path, sep=delimiter, header=header)
