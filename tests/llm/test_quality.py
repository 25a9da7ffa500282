"""Quality counts against a plain recount of each text."""

import re
from collections import Counter

from farpoint.llm import jobs
from farpoint.llm.quality import Rule, add_quality_metrics, apply_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def recount(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_counts_of_odd_texts(spark):
    # Texts made up for the test.
    texts = [None, "", " \n\t", "a", "a b", "a a a a", "a b c a b c a", "x\n \nx\nx \n ", "# <b> $5 日本 é", "a b c d " * 3000 + "z", "one two three\n" * 2 + "end"]
    rows = [(i, t, 5, "mine") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int, other string")
    found = add_quality_metrics(docs).orderBy("doc_id").select("doc_id", "other", *COUNTS).collect()
    assert [tuple(r)[2:] for r in found] == [recount(t) for t in texts]
    assert {r.other for r in found} == {"mine"}
    assert add_quality_metrics(docs.limit(0)).count() == 0


def test_stored_documents(spark, small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{small}/labels.parquet").collect()}
    judged = jobs.judge_quality(spark, small).collect()
    assert len(judged) == len(texts)
    for r in judged:
        n, chars, symbols, lines, repeated = recount(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, chars, symbols, lines, repeated)
        assert r.base_failed == (n < 50 or 100 * repeated > 50 * n)
        assert not (r.base_failed and r.kept)
        if not r.base_failed and r.doc_id in labels:
            assert r.kept == (labels[r.doc_id] == 1)


def test_rules_name_what_failed(spark):
    rows = spark.createDataFrame([(1, 0.5), (2, 2.0), (3, None)], "doc_id long, x double")
    judged = apply_rules(rows, (Rule("low", "x", lowest=1), Rule("high", "x", highest=1))).collect()
    assert [(r.failed_rules, r.kept) for r in judged] == [(["low"], False), (["high"], False), ([], True)]


def test_filters_stay_above_the_counts(spark, small):
    judged = apply_rules(add_quality_metrics(spark.read.parquet(f"{small}/documents.parquet")))
    plan = judged.filter("kept").select("doc_id", "text")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("xxhash64") == 2


def test_plan_has_no_python_and_no_shuffle(spark, small):
    plan = jobs.judge_quality(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
