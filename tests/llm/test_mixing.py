"""Budgets against hand-computed trees, and what the leaves then read."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farpoint.llm import jobs
from farpoint.llm.encoding import TextEncoder
from farpoint.llm.mixing import leaf_budgets, mix_sources


def budgets(spark, leaves, weights, budget):
    df = spark.createDataFrame(leaves, "domain string, lang string, source string, capacity double")
    return {(r.domain, r.lang, r.source): round(r.budget, 6) for r in leaf_budgets(df, ["domain", "lang", "source"], weights, budget).collect()}


def test_shortages_go_to_siblings_before_ancestors(spark):
    leaves = [("a", "x", "1", 10.0), ("a", "x", "2", 1000.0), ("a", None, "3", 5.0), ("b", "x", "1", 1000.0)]
    # a and b get 100 each; a/x and a/null 50 each; the 45 that source 3 lacks stay inside a.
    assert budgets(spark, leaves, {}, 200) == {("a", "x", "1"): 10, ("a", "x", "2"): 85, ("a", None, "3"): 5, ("b", "x", "1"): 100}
    # a can hold only 15 + 100 tokens, so what it lacks of its share goes to b.
    short = [(*x[:3], min(x[3], 100.0)) if x[0] == "a" else x for x in leaves]
    assert sum(v for k, v in budgets(spark, short, {"a": 3.0}, 400).items() if k[0] == "a") == 115
    assert budgets(spark, short, {"a": 3.0}, 400)["b", "x", "1"] == 285
    assert sum(budgets(spark, leaves, {}, 1e9).values()) == 2015


@pytest.mark.parametrize("share,epochs", [(0.5, 1), (1.0, 3), (5.0, 2)])
def test_leaves_read_a_prefix_of_seeded_epochs(spark, share, epochs):
    rows = [(i, "t" * (i % 9), "hot" if i % 3 else f"s{i % 4}", 1) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, epoch int").drop("epoch")
    mixed = mix_sources(docs, F.length("text"), ["source"], {"hot": 2.0}, budget_share=share, max_epochs=epochs)
    read = mixed.select("doc_id", "epoch", "source", "n_tokens").collect()
    again = mixed.select("doc_id", "epoch", "source", "n_tokens").collect()
    assert Counter(read) == Counter(again) and max(Counter((r.doc_id, r.epoch) for r in read).values()) == 1
    have = Counter()
    for _, text, source, _ in rows:
        have[source] += len(text)
    leaves = spark.createDataFrame([(s, float(n * epochs)) for s, n in have.items()], "source string, capacity double")
    want = {r.source: r.budget for r in leaf_budgets(leaves, ["source"], {"hot": 2.0}, sum(have.values()) * share).collect()}
    got = Counter()
    for r in read:
        got[r.source] += r.n_tokens
        assert r.epoch <= want[r.source] / have[r.source]
    assert all(0 <= got[s] - want[s] + 1e-6 < 9 for s in have)


def test_job_counts_tokens(spark, small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    with open(jobs.tokenizer_file(), encoding="utf-8") as file:
        lengths, _ = TextEncoder(file.read()).encode(pa.array(texts.values(), pa.string()))
    expected = dict(zip(texts, lengths.tolist(), strict=True))
    mixed = jobs.mix_documents(spark, small).collect()
    assert mixed and all(r.n_tokens == expected[r.doc_id] for r in mixed)


def test_job_and_empty_table(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    mixed = jobs.mix_documents(spark, small).collect()
    assert {r.doc_id for r in mixed} <= {r.doc_id for r in docs.select("doc_id").collect()} and len(mixed) > 100
    assert mix_sources(docs.limit(0), F.length("text"), ["lang", "source"]).count() == 0
