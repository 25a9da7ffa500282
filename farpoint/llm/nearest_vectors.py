"""Exact nearest neighbours by inner product, as a blocked matrix join on int8 vectors.

Each Arrow batch of vectors becomes one block row: ids, the original values
and their rounding to int8 with one scale for each vector.  Query and
candidate blocks meet in a grid of groups, so every pair of blocks meets in
one task.  There the int8 product tile gives all inner products together with
a bound on the rounding error.  Candidates whose best possible score is below
the k-th best certain one are out; the rest are computed again in double
precision from the original values.  Tasks keep a heap for each query over all
blocks they see, and the heaps are merged at the end.

The result is exact: the bound never drops a true neighbour.  Vectors that are
null, zero, or hold null or non-finite values take no part; vectors of another
length than the query's aren't its candidates.  Equal scores are ordered by
id.  Exactly repeated rows count once.  An empty table gives no rows.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = "dims int, ids binary, original binary, small binary, scales binary, residues binary"
TILE_QUERIES = 256
# Rows in a work unit at most, on average: a task keeps heaps for all its queries, candidates pass through.
GROUP_QUERIES = 1 << 16
GROUP_CANDIDATES = 1 << 20


def distinct_rows(ids: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Positions of the first of each group of equal rows."""
    if len(np.unique(ids)) == len(ids):
        return np.arange(len(ids))
    return np.array(list({(i, row.tobytes()): n for n, (i, row) in reversed([*enumerate(zip(ids, x, strict=True))])}.values()))


def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each batch and vector length, with what a product tile needs."""
    for batch in batches:
        ids, vectors = batch.column(0), batch.column(1)
        lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy()
        for dims in np.unique(lengths[lengths > 0]):
            here = pa.array(lengths == dims)
            x = vectors.filter(here).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
            usable = np.isfinite(x).all(axis=1) & x.any(axis=1)
            x, names = x[usable], ids.filter(here).to_numpy()[usable].astype("int64")
            if not len(x):
                continue
            first = distinct_rows(names, x)
            names, exact = names[first], x[first].astype("float64")
            scales = np.abs(exact).max(axis=1) / 127
            small = np.rint(exact / scales[:, None]).astype("int8")
            residues = np.linalg.norm(exact - small * scales[:, None], axis=1)
            parts = [a.tobytes() for a in (names, exact, small, scales, residues)]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("dims", "ids", "original", "small", "scales", "residues"), [int(dims), *parts], strict=True))],
                schema=pa.schema([("dims", pa.int32()), *((n, pa.binary()) for n in ("ids", "original", "small", "scales", "residues"))]),
            )


class Block:
    """A block row's arrays."""

    def __init__(self, row: dict, prefix: str):
        read = lambda name, kind: np.frombuffer(row[prefix + name], dtype=kind)
        self.ids, dims = read("ids", "int64"), row["dims"]
        self.original = read("original", "float64").reshape(-1, dims)
        self.small = read("small", "int8").reshape(-1, dims)
        self.scales, self.residues = read("scales", "float64"), read("residues", "float64")
        self.norms = np.linalg.norm(self.original, axis=1)


def tile_neighbours(queries: Block, candidates: Block, k: int) -> Iterator[tuple[int, list[tuple[float, int]]]]:
    """Each query's k best candidates of a block, as (score, -id) pairs."""
    # Sums of int8 products stay exact in single precision up to 1,040 dimensions.
    kind = "float32" if queries.small.shape[1] <= 1040 else "float64"
    right = candidates.small.astype(kind).T
    for a in range(0, len(queries.ids), TILE_QUERIES):
        s = slice(a, a + TILE_QUERIES)
        about = (queries.small[s].astype(kind) @ right) * queries.scales[s, None] * candidates.scales
        # |<x,y> - <x',y'>| <= |x - x'| |y| + |x'| |y - y'|, and |x'| <= |x| + |x - x'|.
        bound = queries.residues[s, None] * candidates.norms
        bound += (queries.norms[s] + queries.residues[s])[:, None] * candidates.residues
        bound += 1e-9 * (queries.norms[s, None] * candidates.norms)
        for i, (score, error) in enumerate(zip(about, bound, strict=True), start=a):
            other = candidates.ids != queries.ids[i]
            score, error, place = score[other], error[other], np.flatnonzero(other)
            if len(place) > k:
                certain = np.partition(score - error, len(place) - k)[len(place) - k]
                place = place[score + error >= certain]
            exact = (candidates.original[place] * queries.original[i]).sum(axis=1)
            best = np.lexsort((candidates.ids[place], -exact))[:k]
            yield int(queries.ids[i]), [(float(exact[j]), -int(candidates.ids[place[j]])) for j in best]


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    grid: tuple[int, int] | None = None,
) -> DataFrame:
    """The k nearest other rows of every query row: query_id, rank, vec_id, score.

    ``grid`` is the number of query groups and candidate groups; each pair of
    groups is a unit of work, and each block is copied once for each group of
    the other side.  By default it follows from the number of rows.
    """
    if grid is None:
        n, asked = vectors.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
        grid = max(2, math.ceil(asked / GROUP_QUERIES)), max(6, math.ceil(n / GROUP_CANDIDATES))
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asked"),
    ).filter("id is not null and vector is not null")
    group = lambda n: F.pmod(F.xxhash64("ids"), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    named = lambda df, prefix: df.withColumnsRenamed(
        {c: prefix + c for c in ("ids", "original", "small", "scales", "residues")}
    )
    asked = rows.filter("asked").mapInArrow(to_blocks, BLOCK)
    left = asked.withColumn("q", group(grid[0])).withColumn("c", each(grid[1]))
    right = rows.mapInArrow(to_blocks, BLOCK).withColumn("c", group(grid[1])).withColumn("q", each(grid[0]))
    tiles = named(left, "q_").join(named(right, "c_"), ["dims", "q", "c"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = defaultdict(list)
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                for query, found in tile_neighbours(Block(row, "q_"), Block(row, "c_"), k):
                    heaps[query] = heapq.nlargest(k, {*heaps[query], *found})
        flat = [(q, -v, s) for q, heap in heaps.items() for s, v in heap]
        if flat:
            columns = [pa.array(x) for x in zip(*flat, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    def merge(heaps: pd.DataFrame) -> pd.DataFrame:
        best = heapq.nlargest(k, {*zip(heaps["score"], -heaps["vec_id"], strict=True)})
        return pd.DataFrame({
            "query_id": heaps["query_id"].iloc[0],
            "rank": range(1, len(best) + 1),
            "vec_id": [-v for _, v in best],
            "score": [s for s, _ in best],
        })

    found = tiles.mapInArrow(search, "query_id long, vec_id long, score double")
    return found.groupBy("query_id").applyInPandas(merge, "query_id long, rank int, vec_id long, score double")
