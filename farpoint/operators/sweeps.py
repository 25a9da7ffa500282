"""Running counts, sliding windows, sessions and exact quantiles for keys of any size.

Rows are range-partitioned by key and time (or another number to order by), so
a key with many rows spreads over many tasks, each holding one slice of it.  A task sweeps its slice
in order and notes what it hands over at its two ends.  These notes, at most
two for each task, are summed up and joined back to the slices.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.session import stored


def micros(time: Column | str) -> Column:
    """A wall-clock timestamp as microseconds since 1970."""
    time = F.col(time) if isinstance(time, str) else time
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), time)


def key_of(*columns: str) -> Column:
    """One string for several text columns, different for different values; null is a value of its own."""
    parts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in columns]
    return F.concat(*parts)


def running_sums(batches: Iterator[pa.RecordBatch], sums: int) -> Iterator[pa.RecordBatch]:
    """Sums per key up to each entry, of batches with key, time, kind and ``sums`` columns in this order.

    Entries (kind 0) come back with the sums of their key so far in this task,
    and the first and last key once more with their totals (kind 2).
    """
    part, names = TaskContext.get().partitionId(), ["key", "time", "kind", *(f"s{i}" for i in range(sums)), "part"]
    first = last = None
    carried, first_total = np.zeros(sums, dtype=np.int64), None

    def as_batch(keys, times, kind, values):
        columns = [keys, times, pa.array(np.full(len(keys), kind, dtype=np.int32)), *map(pa.array, values)]
        return pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(keys), part, dtype=np.int32))], names)

    for batch in batches:
        keys, rows = batch.column(0), len(batch)
        if not rows:
            continue
        starts = np.ones(rows, dtype=bool)
        starts[0] = keys[0].as_py() != last
        if rows > 1:
            starts[1:] = pc.not_equal(keys.slice(1), keys.slice(0, rows - 1)).to_numpy(zero_copy_only=False)
        values = np.stack([batch.column(3 + i).to_numpy() for i in range(sums)])
        total = np.cumsum(values, axis=1)
        # What the sum was before the key began; a key that goes on from the last batch began with less.
        begins = np.flatnonzero(starts)
        before = np.zeros((sums, len(begins) + 1), dtype=np.int64)
        before[:, 0] = -carried
        before[:, 1:] = total[:, begins] - values[:, begins]
        total -= before[:, np.cumsum(starts)]
        if first is None:
            first = keys[0].as_py()
        elif first_total is None and starts.any():
            first_total = carried if starts[0] else total[:, begins[0] - 1]
        if first_total is None and starts[1:].any():
            first_total = total[:, begins[begins > 0][0] - 1]
        last, carried = keys[rows - 1].as_py(), total[:, -1].copy()
        entries, times = batch.column(2).to_numpy() == 0, batch.column(1)
        yield as_batch(keys.filter(pa.array(entries)), times.filter(pa.array(entries)), 0, total[:, entries])
    if first is not None:
        ends = [(last, carried)] if first_total is None else [(first, first_total), (last, carried)]
        yield as_batch(pa.array([k for k, _ in ends]), pa.nulls(len(ends), times.type), 2, np.stack([v for _, v in ends], axis=1))


def recent_sums(rows: DataFrame, key: Column, time: Column, span: int | None, sums: dict[str, Column]) -> DataFrame:
    """For each ``key`` and ``time`` that occurs: sums over the key's rows from ``time - span`` to ``time``, both included.

    The summed values are whole numbers, and so are times, such as
    microseconds.  Rows enter the sum at their time and leave it after
    ``span``; the sweep adds up both.  Without a ``span`` they never leave, and
    ``time`` may be any number to order by.
    """
    columns = [f"s{i}" for i in range(len(sums))]
    entering = rows.groupBy(key.alias("key"), time.alias("time")).agg(
        *(F.sum(value).cast("long").alias(c) for c, value in zip(columns, sums.values(), strict=True))
    )
    events = entering.withColumn("kind", F.lit(0))
    if span is not None:
        left = [(-F.col(c)).alias(c) for c in columns]
        events = events.unionByName(entering.select("key", (F.col("time") + span).alias("time"), *left, F.lit(1).alias("kind")))
    events = events.select("key", "time", "kind", *columns)
    # Of events at the same time, rows enter before others leave, as both ends of the window count.
    order, count = ["key", "time", "kind"], len(columns)
    swept = stored(
        events.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
            lambda batches: running_sums(batches, count),
            f"key string, time {events.schema['time'].dataType.simpleString()}, kind int, " + "".join(f"{c} long, " for c in columns) + "part int",
        ),
        "swept-events",
    )
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = swept.where("kind = 2").select("key", "part", *(F.sum(c).over(earlier).alias(f"_{c}") for c in columns))
    found = swept.where("kind = 0").join(F.broadcast(carried), ["key", "part"], "left")
    return found.select("key", "time", *((F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(n) for c, n in zip(columns, sums, strict=True)))


def session_numbers(rows: DataFrame, key: Column, time: Column, gap: int) -> DataFrame:
    """``key``, ``time`` and ``session``: a key's times stay in one session while each comes at most ``gap`` after the one before."""
    times = rows.select(key.alias("key"), time.alias("time")).distinct()
    near = recent_sums(times, F.col("key"), F.col("time"), gap, {"near": F.lit(1)})
    starts = (F.col("near") == 1).cast("int")
    return recent_sums(near, F.col("key"), F.col("time"), None, {"session": starts})


# Ranges of values between a number and its double.
RANGES = 256


def value_range(value: Column) -> Column:
    """Number of the range that a double lies in: larger for larger values, null for null."""
    size = F.floor(F.least(F.log2(F.abs(value)), F.lit(1100.0)) * RANGES) + 1075 * RANGES
    return F.when(value < 0, -size).when(value == 0, 0).when(value.isNotNull(), size)


def quantiles(rows: DataFrame, key: Column, value: Column, shares: Sequence[Fraction]) -> DataFrame:
    """Per ``key``: ``values``, for each share the smallest value that at least this share of the key's rows don't exceed.

    Rows are first counted by narrow ranges of values.  Only values in the
    ranges where a share is reached are sorted, so ``rows`` is read twice and
    little of it is shuffled.
    """
    # rows / total >= share, in whole numbers
    enough = lambda count, s: F.col(count).cast("decimal(38,0)") * s.denominator >= F.col("_total").cast("decimal(38,0)") * s.numerator
    valued = rows.select(key.alias("key"), value.cast("double").alias("value")).withColumn("range", value_range(F.col("value")))
    of_key = Window.partitionBy("key")
    counted = valued.groupBy("key", "range").agg(F.count("*").alias("_rows")).select(
        "*", F.sum("_rows").over(of_key.orderBy("range")).alias("_upto"), F.sum("_rows").over(of_key).alias("_total")
    ).where("range IS NOT NULL")
    reached = [F.min(F.when(enough("_upto", s), F.col("range"))).over(of_key) == F.col("range") for s in shares]
    chosen = counted.withColumn("_chosen", reduce(or_, reached)).where("_chosen").select(
        F.col("key").alias("_key"), F.col("range").alias("_range"), (F.col("_upto") - F.col("_rows")).alias("_below"), "_total"
    )
    chosen = stored(chosen.withColumn("key", F.concat_ws("/", "_range", "_key")), "quantile-ranges")
    inside = valued.join(chosen, (F.col("_key") == valued["key"]) & (F.col("_range") == F.col("range"))).select(chosen["key"], "value")
    placed = recent_sums(inside, F.col("key"), F.col("value"), None, {"rows": F.lit(1)}).join(chosen, "key")
    placed = placed.withColumn("_upto", F.col("_below") + F.col("rows")).groupBy(F.col("_key").alias("key"))
    return placed.agg(F.array(*(F.min(F.when(enough("_upto", s), F.col("time"))) for s in shares)).alias("values"))
