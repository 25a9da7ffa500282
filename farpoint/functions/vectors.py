"""Vector arithmetic as Spark column expressions.

Two forms are offered.  For two array columns of unknown length the distance
uses higher-order functions.  For the distance to one fixed point the point is
a literal, so it unrolls into plain arithmetic inside generated code.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def euclidean_distance(a: Column | str, b: Column | str) -> Column:
    """L2 distance (not squared) between two array<double> columns.

    Arrays of unequal length raise an error instead of being truncated; a
    null array gives a null distance.
    """
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    total = F.aggregate(squares, F.lit(0.0).cast("double"), lambda acc, v: acc + v)
    checked = F.when(
        F.size(a) != F.size(b),
        F.raise_error(F.lit("vectors of unequal length cannot be compared")),
    ).otherwise(total)
    return F.sqrt(checked)


def squared_distance_to_point(values: Sequence[Column], point: Sequence[float]) -> Column:
    """Unrolled sum of squared differences between columns and a fixed point."""
    if len(values) != len(point):
        raise ValueError(
            f"point has {len(point)} coordinates but {len(values)} columns were given"
        )
    if not values:
        return F.lit(0.0)
    total = None
    for value, coordinate in zip(values, point):
        diff = value - F.lit(float(coordinate))
        term = diff * diff
        total = term if total is None else total + term
    return total


def scaled(value: Column, deviation: float | None) -> Column:
    """Divide a slot by its deviation; 0 when the deviation is 0 or unknown."""
    if not deviation or not math.isfinite(deviation):
        return F.lit(0.0)
    if deviation == 1.0:
        return value.cast("double")
    return value.cast("double") / F.lit(float(deviation))
