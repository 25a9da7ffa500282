"""Cutting a plan's lineage by writing it to the shared folder, and bit maps of bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.session import work_folder


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, read from a new table in the shared folder.

    Lost executors don't lose it, and the planner knows its size.
    """
    folder = work_folder(df.sparkSession, purpose)
    df.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def map_bits(rows: int) -> int:
    """The size, as a power of two, at which ``rows`` values fill at most a sixteenth of a bit map.

    It is never over 128 MB.  Beyond 67 million values a map fills up and rules out less.
    """
    return min(max(24, (16 * rows - 1).bit_length()), 30)


def bit_map(values: DataFrame, column: str | Column) -> np.ndarray:
    """Which low bits of 64-bit values occur, as packed bits; a power of two that follows the number of rows.

    ``values`` are counted first, so they should be saved.  Words are combined
    on the executors and only words with bits set reach the driver.
    """
    bits = map_bits(values.count())
    value = F.col(column) if isinstance(column, str) else column
    slot = value.bitwiseAND((1 << bits) - 1)
    words = (
        values.select(F.shiftright(slot, 6).alias("word"), F.expr("1L").alias("one"), slot.bitwiseAND(63).cast("int").alias("bit"))
        .select("word", F.expr("shiftleft(one, bit)").alias("mask"))
        .groupBy("word")
        .agg(F.bit_or("mask").alias("mask"))
    ).toArrow()
    packed = np.zeros(1 << (bits - 6), dtype=np.uint64)
    packed[words["word"].to_numpy()] = words["mask"].to_numpy().view(np.uint64)
    return packed


def in_bit_map(packed: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value's slot is set; never false for a value that was put in."""
    slots = values.astype(np.uint64) & np.uint64(len(packed) * 64 - 1)
    return (packed[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1
