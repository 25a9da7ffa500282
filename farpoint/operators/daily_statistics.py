"""Feature statistics kept by day, which add up to the scaling over all days so far.

A day's statistics are its rows and, for each feature, their mean, summed
squared deviations and extremes.  Each update is a version of its own under
the store's folder.  The newest complete version of a day counts, so a day can
be processed again, and an update that fails half way changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farpoint.operators.detector_store import save_tables, versions

STATISTICS = "day date, feature string, rows bigint, mean double, squares double, least double, most double"


def finite(features: Sequence[str]) -> Column:
    """True when all given columns hold finite numbers."""
    within = (F.abs(F.col(c).cast("double")) < float("inf") for c in features)
    return F.coalesce(reduce(Column.__and__, within), F.lit(False))


def day_statistics(rows: DataFrame, day: Column, features: Sequence[str]) -> DataFrame:
    """One row per day and feature, in one scan."""
    count = F.count(F.lit(1))

    def measured(feature: str) -> Column:
        value = F.col(feature).cast("double")
        return F.struct(
            F.lit(feature).alias("feature"),
            count.alias("rows"),
            F.avg(value).alias("mean"),
            (F.var_pop(value) * count).alias("squares"),
            F.min(value).alias("least"),
            F.max(value).alias("most"),
        )

    grouped = rows.groupBy(day.alias("day")).agg(F.array(*map(measured, features)).alias("_all"))
    return grouped.select("day", F.inline("_all"))


def on_days(time: str, rows: DataFrame, days: Sequence[dt.date]) -> Column:
    """Rows of the given days, as ranges of ``time`` that a scan can skip files by."""
    edge = lambda d: F.lit(d.isoformat()).cast(rows.schema[time].dataType)
    ranges = ((F.col(time) >= edge(d)) & (F.col(time) < edge(d + dt.timedelta(days=1))) for d in days)
    return reduce(Column.__or__, ranges, F.lit(False))


def update_days(
    rows: DataFrame, time: str, features: Sequence[str], path: str, days: Sequence[dt.date] | None = None
) -> None:
    """Store the statistics of ``days`` under ``path``, in place of older ones; by default of every day that ``rows`` has.

    Only rows whose features are all finite count.
    A named day without rows loses the statistics it had.
    """
    spark = rows.sparkSession
    if days is not None:
        rows = rows.where(on_days(time, rows, days))
    found = day_statistics(rows.where(finite(features)), F.to_date(time), features)
    if days is not None:
        named = spark.createDataFrame([(d, f) for d in days for f in features], "day date, feature string")
        found = named.distinct().join(found, ["day", "feature"], "left").fillna(0, ["rows"])
    save_tables(spark, {"statistics": found.coalesce(1)}, path, overwrite=True)


def stored_days(spark: SparkSession, path: str) -> DataFrame:
    """The statistics of every stored day, from the newest version that has it."""
    folders = [f"{v}/statistics" for v in versions(spark, path)]
    if not folders:
        return spark.createDataFrame([], STATISTICS)
    version = F.regexp_extract("_metadata.file_path", r"/version=([^/]+)/statistics/[^/]+$", 1)
    all_versions = spark.read.schema(STATISTICS).parquet(*folders).withColumn("_version", version)
    newest = F.max("_version").over(Window.partitionBy("day"))
    return all_versions.withColumn("_newest", newest).where("_version = _newest AND rows > 0").drop("_version", "_newest")


def scaling_by_day(spark: SparkSession, path: str) -> DataFrame:
    """For each stored day and feature: mean and sample deviation over the rows of that day and all before it.

    Only stored statistics are read.  Sums are taken around the first day's
    mean, so a large mean costs no precision.
    """
    so_far = Window.partitionBy("feature").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shift = F.col("mean") - F.col("_centre")
    summed = stored_days(spark, path).withColumn("_centre", F.first("mean").over(so_far)).select(
        "day",
        "feature",
        F.col("rows").alias("day_rows"),
        F.sum("rows").over(so_far).alias("total_rows"),
        "_centre",
        F.sum(F.col("rows") * shift).over(so_far).alias("_shift"),
        F.sum(F.col("squares") + F.col("rows") * shift * shift).over(so_far).alias("_squares"),
        F.min("least").over(so_far).alias("_least"),
        F.max("most").over(so_far).alias("_most"),
    )
    total, constant = F.col("total_rows"), F.col("_least") == F.col("_most")
    variance = (F.col("_squares") - F.col("_shift") * F.col("_shift") / total) / F.nullif(total - 1, F.lit(0))
    return summed.select(
        "day",
        "feature",
        "day_rows",
        "total_rows",
        F.when(constant, F.col("_least")).otherwise(F.col("_centre") + F.col("_shift") / total).alias("mean"),
        F.when(total > 1, F.when(constant, 0.0).otherwise(F.sqrt(F.greatest(variance, F.lit(0.0))))).alias("deviation"),
    )
