"""Blocked nearest-neighbour search against scoring every pair."""

import numpy as np
from pyspark.sql import functions as F

from farpoint.llm import jobs
from farpoint.llm.nearest_vectors import nearest_neighbours


def brute_force(rows, asked, k):
    usable = {i: np.array(v, dtype=float) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    out = {}
    for q in filter(asked, usable):
        scored = [(-(usable[q] * v).sum(), i) for i, v in usable.items() if i != q and len(v) == len(usable[q])]
        if scored:
            out[q] = [i for _, i in sorted(scored)[:k]]
    return out


def collected(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(out[r.query_id])
    return out


def test_stored_vectors(spark, small):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()]
    assert collected(jobs.nearest_embeddings(spark, small)) == brute_force(rows, lambda i: i % 20 == 0, 20)


def test_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-3, 4, 4).astype(float).tolist()) for i in range(60)] + [(100 + i, [1.0, 2.0, 0.0, 0.0]) for i in range(30)]
    rows += [(200, None), (201, []), (202, [0.0] * 4), (203, [1.0, None, 0.0, 0.0]), (204, [float("inf"), 1.0, 0.0, 0.0]), (205, [1.0, 2.0]), (206, [5e-8, 1e9, 1.0, 0.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, score string").repartition(5)
    for k in (1, 7, 500):
        assert collected(nearest_neighbours(df, F.col("vec_id") % 5 == 0, k=k)) == brute_force(rows, lambda i: i % 5 == 0, k)
    assert nearest_neighbours(df.limit(0), F.lit(True)).count() == 0
    assert collected(nearest_neighbours(df.union(df), F.col("vec_id") == 5, k=9)) == brute_force(rows, lambda i: i == 5, 9)


def test_rows_repeated_inside_a_block(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(80)]
    df = spark.createDataFrame(rows + rows, "vec_id long, embedding array<double>").coalesce(1)
    assert collected(nearest_neighbours(df, F.col("vec_id") % 8 == 0, k=20)) == brute_force(rows, lambda i: i % 8 == 0, 20)
