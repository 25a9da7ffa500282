"""Whitening embeddings: uncorrelated components of unit variance.

Means come from one pass over the vectors.  A second one subtracts them and
adds up products of dimensions, so large common offsets cost no digits.  Only
these sums, of a size that the number of dimensions sets, reach the driver,
which finds the leading eigenvectors.  They are broadcast, and every vector is
projected where it is read.

Vectors that are null, empty or hold null or non-finite entries take no part,
nor do those whose length is not the most frequent one.  Repeated rows count each
time.  Directions without variance give no component, so vectors that are all
equal give none, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.llm.eigen import leading_eigenvectors


@dataclass(frozen=True)
class Whitening:
    """Fitted means, and components as rows with the variance of each."""

    rows: int
    means: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has entries, all of them finite numbers."""
    # NaN equals itself in Spark, but no difference from it is 0.
    finite = F.forall(column, lambda x: F.coalesce(x.cast("double") - x.cast("double") == 0, F.lit(False)))
    return vectors.filter((F.size(column) > 0) & finite)


def matrix_of(batch: pa.RecordBatch, column: int) -> np.ndarray:
    """A batch's vectors, all of one length, as rows."""
    lists = batch.column(column)
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def fit_means(vectors: DataFrame, column: str) -> tuple[int, np.ndarray]:
    """(rows, mean of each dimension) of the vectors of the most frequent length."""
    sizes = vectors.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    if not sizes:
        return 0, np.zeros(0)
    size, rows = sizes[0]
    entries = vectors.filter(F.size(column) == size).select(F.posexplode(column).alias("place", "x"))
    means = entries.groupBy("place").agg(F.sum("x").alias("total")).orderBy("place").collect()
    return rows, np.array([float(m["total"]) / rows for m in means])


def covariance(vectors: DataFrame, column: str, rows: int, means: np.ndarray) -> np.ndarray:
    """Covariance of the dimensions, with divisor ``rows``.

    A task returns one row of sums for each dimension.
    """
    size = len(means)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = matrix_of(batch, 0) - means
            total += centred.T @ centred
        places = np.arange(size * size, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.ravel())], ["place", "total"])

    sums = (
        vectors.filter(F.size(column) == size)
        .select(column)
        .mapInArrow(products, "place long, total double")
        .groupBy("place")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    matrix = np.zeros(size * size)
    matrix[sums["place"].to_numpy()] = sums["total"].to_numpy()
    matrix = matrix.reshape(size, size) / max(rows, 1)
    return (matrix + matrix.T) / 2


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 8) -> Whitening:
    """Means, and the ``components`` directions of largest variance."""
    kept = usable(vectors, column)
    rows, means = fit_means(kept, column)
    matrix = covariance(kept, column, rows, means) if rows else np.zeros((0, 0))
    variances, directions = leading_eigenvectors(matrix, components)
    # What rounding leaves of a direction without variance.
    real = variances > 1e-12 * variances.max(initial=0.0)
    return Whitening(rows, means, directions[real], variances[real], float(np.trace(matrix)))


def whiten(vectors: DataFrame, fit: Whitening, column: str = "embedding", name: str = "whitened") -> DataFrame:
    """The usable rows with their whitened vector as array ``name``, which replaces a column of that name."""
    weights = vectors.sparkSession.sparkContext.broadcast((fit.components / np.sqrt(fit.variances)[:, None]).T)
    kept = usable(vectors, column).filter(F.size(column) == len(fit.means))
    if name != column:
        kept = kept.drop(name)
    others = [c for c in kept.columns if c != name]
    place, copied, means = kept.columns.index(column), [kept.columns.index(c) for c in others], fit.means

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (matrix_of(batch, place) - means) @ weights.value
            ends = pa.array(np.arange(len(batch) + 1) * values.shape[1], pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in copied), lists], [*others, name])

    schema = kept.select(*others, F.array(F.lit(0.0)).alias(name)).schema
    return kept.mapInArrow(project, schema)


def identity_error(whitened: DataFrame, fit: Whitening, column: str = "whitened") -> float:
    """Largest difference between the whitened vectors' covariance and the identity matrix."""
    size = len(fit.variances)
    rows, means = fit_means(whitened, column) if size else (0, np.zeros(0))
    return float(np.abs(covariance(whitened, column, rows, means) - np.eye(size)).max()) if rows else 0.0
