"""Feature encoding for connection records: vocabularies, one-hot slots, scaling.

A feature row is the numeric record columns followed by one indicator slot
per training value of each categorical column.  Vocabularies list values by
descending training count, ties by ascending value in binary (UTF-8 byte)
order, so index 0 is the most frequent value.  Every slot, indicators
included, is divided by its sample standard deviation over the training rows,
without centring; a slot whose deviation is 0 or undefined becomes 0.

A vocabulary is a table, numbered where it is sorted, and rows find the index
of their value by joining it.  It may have any number of values: Spark sends a
small one to every task and shuffles a large one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.functions.vectors import scaled
from farpoint.operators.scoring import OneHotBlock, complete
from farpoint.schema import CATEGORICAL_COLUMNS, FEATURE_INPUT_COLUMNS, NUMERIC_COLUMNS
from farpoint.session import stored


def kept_rows(df: DataFrame, columns: Sequence[str] = FEATURE_INPUT_COLUMNS) -> DataFrame:
    """Rows with a value in every feature input column (the label may be null)."""
    return df.where(complete(columns))


def category_values(columns: Sequence[str] = CATEGORICAL_COLUMNS) -> Column:
    """One (column_name, value) entry per categorical column of a row."""
    return F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))


def category_counts(df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Row count of each (column_name, value) over several columns, in one shuffle.

    The grouped count combines per task, so a dominant value costs one partial
    count per task.
    """
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, value string, n bigint")
    return df.select(category_values(columns).alias("_p")).groupBy("_p.column_name", "_p.value").agg(F.count(F.lit(1)).alias("n"))


def index_categories(counts: DataFrame) -> DataFrame:
    """Add ``idx``: position by descending count, ties by ascending binary value.

    The values are range-partitioned by that order.  Each part numbers its own,
    and the parts' sizes, one row for each, say where a part starts.
    """
    order = ["column_name", F.desc("n"), F.col("value").cast("binary")]
    placed = stored(counts.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()), "vocabulary-order")
    part = F.shiftright("_id", 33)
    parts = placed.groupBy("column_name", part.alias("_part")).agg(F.min("_id").alias("_first"), F.count("*").alias("_size"))
    earlier = Window.partitionBy("column_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("column_name", "_part", (F.coalesce(F.sum("_size").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    numbered = placed.withColumn("_part", part).join(F.broadcast(parts), ["column_name", "_part"])
    return numbered.select(*counts.columns, (F.col("_id") + F.col("_shift")).cast("int").alias("idx"))


def indicator_deviation(count: Column, rows: int) -> Column:
    """Sample standard deviation of a 0/1 slot that is 1 on ``count`` of ``rows`` rows; null below two rows."""
    n = count.cast("double")
    return F.sqrt(n * (rows - n) / (float(rows) * (rows - 1))) if rows > 1 else F.lit(None).cast("double")


@dataclass(frozen=True)
class Encoding:
    """A fitted one-hot encoding with scaling statistics.

    ``vocabulary`` has ``column_name``, ``value``, ``n``, ``idx``, ``deviation``
    and ``on_value``, what the value's slot holds after scaling.
    """

    numeric: tuple[str, ...]
    deviations: tuple[float | None, ...]
    rows: int
    sizes: dict[str, int]
    vocabulary: DataFrame

    @property
    def categorical(self) -> tuple[str, ...]:
        return tuple(self.sizes)

    def input_columns(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    def indexed(self, df: DataFrame) -> DataFrame:
        """Add each categorical value's index and scaled value; both are null for a value unseen in training."""
        for column in self.sizes:
            values = self.vocabulary.where(F.col("column_name") == column).select(
                F.col("value").alias(f"_value_{column}"),
                F.col("idx").alias(index_column(column)),
                F.col("on_value").alias(f"_on_{column}"),
            )
            df = df.join(values, F.col(column) == F.col(f"_value_{column}"), "left").drop(f"_value_{column}")
        return df

    def known(self) -> Column:
        """True when every categorical value of an indexed row occurs in training."""
        return complete(index_column(c) for c in self.sizes)

    def indicators(self, column: str, on: Column | None = None) -> Column:
        """An indexed row's slots of one categorical column: ``on`` (1.0 unless given) at its value's index, else 0."""
        index, size, zero = F.col(index_column(column)), self.sizes[column], F.lit(0.0)
        one = F.array(F.lit(1.0) if on is None else on)
        marked = F.concat(F.array_repeat(zero, index), one, F.array_repeat(zero, size - index - 1))
        return F.when(index.isNull(), F.array_repeat(zero, size)).otherwise(marked)

    def raw_slots(self) -> Column:
        """All slots of an indexed row as one array."""
        return F.concat(F.array(*[F.col(c).cast("double") for c in self.numeric]), *[self.indicators(c) for c in self.sizes])

    def scaled_numeric(self) -> list[Column]:
        return [scaled(F.col(c), s) for c, s in zip(self.numeric, self.deviations)]

    def scaled_slots(self) -> Column:
        """All slots of an indexed row, divided by their deviations, as one array."""
        return F.concat(F.array(*self.scaled_numeric()), *[self.indicators(c, F.col(f"_on_{c}")) for c in self.sizes])

    def one_hot_blocks(self) -> list[OneHotBlock]:
        """The indicator slots of each categorical column, as a model's centres list them."""
        table = self.vocabulary.select("column_name", "idx", "on_value").toArrow()
        names, index, on = (table[c].to_numpy() for c in table.column_names)
        blocks = []
        for column, size in self.sizes.items():
            values = np.zeros(size)
            values[index[names == column]] = on[names == column]
            blocks.append(OneHotBlock(index_column(column), tuple(values.tolist())))
        return blocks

    def profile(self) -> DataFrame:
        """``slot``, ``feature`` and ``stddev`` of every slot in order."""
        rows = [(i, name, s) for i, (name, s) in enumerate(zip(self.numeric, self.deviations))]
        profile = self.vocabulary.sparkSession.createDataFrame(rows, "slot int, feature string, stddev double")
        start = len(self.numeric)
        for column, size in self.sizes.items():
            profile = profile.unionByName(
                self.vocabulary.where(F.col("column_name") == column).select(
                    (F.col("idx") + start).alias("slot"),
                    F.concat(F.lit(f"{column}="), "value").alias("feature"),
                    F.col("deviation").alias("stddev"),
                )
            )
            start += size
        return profile


def index_column(column: str) -> str:
    """Name of the column that holds a categorical column's value index."""
    return f"_index_{column}"


def fit_encoding(
    train: DataFrame,
    numeric: Sequence[str] = NUMERIC_COLUMNS,
    categorical: Sequence[str] = CATEGORICAL_COLUMNS,
) -> Encoding:
    """Fit vocabularies and slot deviations on the training rows with no null input."""
    kept = train.where(complete([*numeric, *categorical]))
    totals = kept.agg(F.count("*").alias("_rows"), *[F.stddev_samp(F.col(c).cast("double")).alias(c) for c in numeric]).first()
    rows = totals["_rows"]
    indexed = index_categories(category_counts(kept, categorical)).withColumn("deviation", indicator_deviation(F.col("n"), rows))
    on_value = F.when(F.col("deviation") > 0, 1 / F.col("deviation")).otherwise(0.0)
    vocabulary = stored(indexed.withColumn("on_value", on_value), "vocabulary")
    sizes = {r["column_name"]: r["count"] for r in vocabulary.groupBy("column_name").count().collect()}
    return Encoding(tuple(numeric), tuple(totals[c] for c in numeric), rows, {c: sizes.get(c, 0) for c in categorical}, vocabulary)
