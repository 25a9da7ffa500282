"""The pipeline's stages on stored documents."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

import corpus_pipeline
from farpoint.llm.saving import saved


def test_stages_keep_columns_and_take_effect(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{medium}/labels.parquet").collect()}
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = saved(stage(spark, docs, medium), "stage")
        assert after.columns == docs.columns, name
        assert after.select("doc_id").exceptAll(docs.select("doc_id")).count() == 0
        docs = after
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[1] < counts[0] and counts[2] < counts[1] and counts[4] < counts[3]
    assert all(labels.get(r.doc_id, 1) == 1 for r in docs.collect())
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, medium)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_stages_accept_an_empty_table(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small).count() == 0


def test_stages_accept_odd_rows_and_clashing_names(spark, small):
    stored = spark.read.parquet(f"{small}/documents.parquet")
    # Columns that carry the names of what stages compute, a dot, and values that must come through unchanged.
    names = ["n_words", "n_tokens", "epoch", "kept", "component_id", "_words", "n.x"]
    docs = stored.select("*", *((F.col("doc_id") + i).alias(n) for i, n in enumerate(names)))
    empty = docs.limit(3).withColumns({"doc_id": F.col("doc_id") - 10**9, "text": F.lit(None).cast("string")})
    odd = docs.withColumns({"lang": F.when(F.col("doc_id") % 3 > 0, F.col("lang")), "source": F.when(F.col("doc_id") % 5 > 0, F.col("source"))})
    docs = saved(odd.union(odd.limit(40)).union(odd).union(empty), "odd-documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, saved(stage(spark, docs, small), "stage")
        assert docs.columns == before.columns and docs.count() > 0, name
        wrong = [F.col(f"`{n}`") != F.col("doc_id") + i for i, n in enumerate(names)]
        assert docs.filter(reduce(Column.__or__, wrong)).count() == 0, name
        if name == "near duplicates":
            assert docs.count() == docs.select("doc_id").distinct().count() < before.select("doc_id").distinct().count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, small).select("doc_id").distinct().count() == docs.count()


def test_null_texts_and_repeated_ids_reach_every_stage(spark, small):
    rows = [(1, None, "en", "a"), (1, "b " * 80, "en", "a"), (1, "b " * 80, "en", "a"), (2, "", None, None), (3, "x y z", "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    left = {name: sorted(r.doc_id for r in stage(spark, docs, small).collect()) for name, stage in corpus_pipeline.STAGES[:-1]}
    assert left["quality rules"] == [] and left["near duplicates"] == [1, 2, 3]
    assert left["repeated passages"] == [1, 1, 1, 2, 3] and set(left["source mix"]) <= {1, 3}
