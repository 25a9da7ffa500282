"""Reading the stored tables a job works on.

Tables live as ``<folder>/<name>.parquet``.  Reads are lazy, so later
projections and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the stored table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))
