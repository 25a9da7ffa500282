"""Toxicity learned from document labels, checked on held-out labels and planted sentences."""

import numpy as np
import pyarrow as pa

from farpoint.llm import jobs
from farpoint.llm.toxicity import fit, score_documents, train


def test_held_out_labels(spark, data_root):
    medium = f"{data_root}/sf0.1"
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{medium}/labels.parquet").collect()}
    scored = jobs.score_toxicity(spark, medium).collect()
    assert len(scored) == spark.read.parquet(f"{medium}/documents.parquet").count()
    held = [(r.score, labels[r.doc_id]) for r in scored if r.held_out and labels.get(r.doc_id) is not None]
    bad, good = ([s for s, y in held if y == k] for k in (1, 0))
    ranked = np.mean([(b > g) + 0.5 * (b == g) for b in bad for g in good])
    assert ranked > 0.95, ranked
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scored)


def test_offending_sentences_are_located(spark):
    # Made-up texts in which one word makes a document toxic.
    rng = np.random.default_rng(3)
    word = lambda: "".join(rng.choice(list("abcde"), 3))
    texts, toxic = [], []
    for i in range(600):
        sentences = [" ".join(word() for _ in range(8)) for _ in range(6)]
        if i % 5 == 0:
            sentences[i % 6] += " zzzvile" + word()
        texts.append(". ".join(sentences))
        toxic.append(int(i % 5 == 0))
    model = fit(pa.array(texts), np.array(toxic))
    rows = [(i, t, "x") for i, t in enumerate([*texts, None, "", " . "])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    for r in score_documents(docs, model).collect():
        if r.doc_id < 600:
            assert [s.position for s in r.sentences] == ([r.doc_id % 6] if r.doc_id % 5 == 0 else [])
        else:
            assert r.score == 0 and r.sentences == []


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (2, 1)], "doc_id long, toxic int")
    model = train(docs, labels)
    assert score_documents(docs, model).first().score < 1e-9
    assert score_documents(docs.limit(0), model).count() == 0
