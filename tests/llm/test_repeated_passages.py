"""Repeated passages against plantings and a plain search for stretches."""

import random

import numpy as np
import pytest

from farpoint.llm import jobs
from farpoint.llm.repeated_passages import remove_repeats, repeated_passages, stretches, without_words


@pytest.mark.parametrize("seed", range(5))
def test_stretches(seed):
    rng = np.random.default_rng(seed)
    starts, shared = np.array([0, 41, 120]), rng.random(300) < np.repeat(rng.random(30), 10)
    shared[[40, 119, 299]] = False
    reached = [
        (a, b)
        for start, end in ((0, 40), (41, 119), (120, 299))
        for a in range(start, end)
        for b in range(a + 6, end)
        if shared[a] and shared[b] and shared[a : b + 1].mean() >= 0.8
    ]
    longest = {(a, b) for a, b in reached if not any((c, d) != (a, b) and c <= a and b <= d for c, d in reached)}
    assert longest and set(zip(*(x.tolist() for x in stretches(shared, starts, 7, 80)), strict=True)) == longest


# Made-up texts: random words with planted passages.
rng = random.Random(7)
words = lambda n: [f"{rng.randrange(10**6)}" for _ in range(n)]
LONG, SHORT = words(60), words(45)
EDITED = [w if i % 30 else "new" for i, w in enumerate(LONG, 1)]


def planted():
    texts = [words(200) for _ in range(40)]
    texts[3][50:50] = LONG
    texts[7][0:0] = [w.upper() for w in LONG]
    texts[9] += EDITED
    texts[11][20:20] = SHORT
    texts[12][20:20] = SHORT
    texts[13] = LONG
    texts[14] = texts[15] = words(300)
    twice = words(80)
    texts[16] += twice + twice
    return [(i, "  ".join(t)) for i, t in enumerate(texts)] + [(90, None), (91, ""), (92, "a b")]


def test_planted_passages(spark):
    rows = planted()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, pos int").repartition(4)
    found = {r.doc_id: r for r in repeated_passages(docs).collect()}
    assert set(found) == {3, 7, 9, 13, 14, 15}
    spans = {i: (r.start_word, r.n_words, r.first_doc_id, r.is_first) for i, r in found.items()}
    assert spans[3] == (50, 60, 3, True) and spans[7] == (0, 60, 3, False) and spans[13] == (0, 60, 3, False)
    assert spans[14] == (0, 300, 14, True) and spans[15] == (0, 300, 14, False)
    assert spans[9][0] == 200 and spans[9][1] >= 50 and spans[9][2:] == (3, False)
    left = {r.doc_id: r.text for r in remove_repeats(docs, repeated_passages(docs)).collect()}
    before = dict(rows)
    assert set(before) - set(left) == {13, 15}
    assert {i for i, t in left.items() if t != before[i]} == {7, 9}
    assert left[7].split() == before[7].split()[60:]
    assert repeated_passages(docs.limit(0)).count() == 0


def found_in(spark, texts):
    """The passages of made-up texts, by document."""
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    found = {}
    for r in repeated_passages(docs).orderBy("doc_id", "start_word").collect():
        found.setdefault(r.doc_id, []).append((r.start_word, r.n_words, r.first_doc_id, r.is_first))
    return found


def edited(passage, places):
    return [f"new{rng.randrange(10**6)}" if i in places else w for i, w in enumerate(passage)]


def test_every_edited_copy_is_found(spark):
    texts = []
    for i in range(300):
        passage = words(55 if i % 2 else 60)
        places = [rng.randrange(5, 50)] if i % 2 else [rng.randrange(5, 25), rng.randrange(30, 55)]
        texts += [words(30) + passage + words(30), words(40) + edited(passage, places) + words(20)]
    assert set(found_in(spark, texts)) == set(range(600))


def test_neighbouring_edits_do_not_part_a_passage(spark):
    passage = words(90)
    copies = [edited(passage, places) for places in ([44, 45], [42, 46], [40, 44, 48])]
    found = found_in(spark, [words(20) + p + words(20) for p in (passage, *copies)])
    assert found == {0: [(20, 90, 0, True)], **{i: [(20, 90, 0, False)] for i in (1, 2, 3)}}


def test_verbatim_passage_before_partly_alike_text(spark):
    texts = []
    for i in range(40):
        passage = words(202)
        texts += [passage, edited(passage, range(52 + i % 8, 202, 8))]
    found = found_in(spark, texts)
    assert set(found) == set(range(80))
    assert all(start == 0 and n >= 52 for (start, n, *_), *_ in found.values())


def test_words_that_others_have_far_apart(spark):
    passage = words(60)
    spread = [w for i in range(0, 60, 15) for w in passage[i : i + 15] + words(20)]
    assert found_in(spark, [words(50), passage, spread]) == {}
    spread = [w for i in range(0, 56, 14) for w in passage[i : i + 18] + words(20)]
    assert found_in(spark, [words(50), passage, spread]) == {1: [(0, 60, 1, True)]}


def test_documents_that_quote_overlapping_parts(spark):
    text = words(200)
    quotes = [words(10), text[:100], text[:100], text[70:130], text[70:130], text[:170], text[120:170]]
    found = found_in(spark, quotes)
    assert found[1] == [(0, 100, 1, True)] and found[2] == [(0, 100, 1, False)]
    assert found[3] == [(0, 60, 3, True)] and found[4] == [(0, 60, 1, False)]
    # Documents 1 and 3 have the first 130 words of document 5; the rest is new there, and document 6 has it.
    assert found[5] == [(0, 130, 1, False), (120, 50, 5, True)] and found[6] == [(0, 50, 3, False)]


def test_cutting_words():
    spans = [{"start_word": 3, "n_words": 9}, {"start_word": 0, "n_words": 1}]
    assert without_words(" a  b\nc d e", spans) == " b\nc "


def test_stored_documents(spark, small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    for r in jobs.find_repeated_passages(spark, small).collect():
        passage = " ".join(texts[r.doc_id].lower().split()[r.start_word :][:5])
        others = sum(passage in " ".join((t or "").lower().split()) for t in texts.values())
        assert others > 1 and r.n_words >= 50
