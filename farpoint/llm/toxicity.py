"""Toxic documents and the sentences that make them so, learned from document labels.

A label says only that something in a document is toxic.  Each sentence gets a
probability from its words, and a document is toxic unless none of its
sentences is: the noisy-or of the sentences' probabilities.  Training fits the
word weights to the document labels through that noisy-or, so sentence scores
come out without a labelled sentence.  Words count by themselves and by their
first letters, which carries over to inflected and unseen forms.

The model is fitted on a bounded sample of labelled documents; every document
is scored, whole.  Null, empty and blank texts have no sentences and score 0.
Repeated rows score alike.  Without labels of both kinds every score is 0.
Other columns are ignored.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.llm.ragged import offsets_of
from farpoint.llm.words import split_words

SENTENCE_END = r"[.!?\n]+"
STEM = 4


def read_sentences(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray, pa.DictionaryArray]:
    """(sentences in each text, sentences, words in each sentence, words in lower case)."""
    lists = pc.split_pattern_regex(pc.fill_null(texts, ""), SENTENCE_END)
    sentences = lists.flatten()
    counts, words = split_words(pc.utf8_lower(sentences))
    words = pc.utf8_trim(words, characters=",;:'\"()[]")
    return pc.list_value_length(lists).to_numpy(), sentences, counts, words.dictionary_encode()


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each list's values, the lists being stored end to end."""
    total = np.concatenate(([0.0], np.cumsum(values)))
    return np.diff(total[offsets_of(counts)])


def features(word: str) -> tuple[str, str]:
    """The word itself and its first letters."""
    return word, word[:STEM] + "-"


@dataclass
class ToxicityModel:
    """Weights of words and word beginnings, and the log-odds of a sentence without any."""

    weights: dict[str, float]
    bias: float

    def sentence_scores(self, counts: np.ndarray, words: pa.DictionaryArray) -> np.ndarray:
        found = self.weights.get
        known = [sum(found(f, 0.0) for f in features(w)) for w in words.dictionary.to_pylist()]
        odds = self.bias + sums(np.array(known, dtype=float)[words.indices.to_numpy()], counts)
        return np.where(counts > 0, 1 / (1 + np.exp(-np.clip(odds, -30, 30))), 0.0)


def fit(texts: pa.Array, toxic: np.ndarray, rounds: int = 300, least_documents: int = 4, least_excess: float = 5.0) -> ToxicityModel:
    """Fit word weights to document labels through the noisy-or, by gradient steps over all texts.

    Only features of ``least_documents`` toxic texts take part, and only if
    that is ``least_excess`` standard deviations above what chance would give.
    """
    if len(np.unique(toxic)) < 2:
        return ToxicityModel({}, -30.0)
    per_text, _, counts, words = read_sentences(texts)
    codes = words.indices.to_numpy()
    sentence = np.repeat(np.arange(len(counts)), counts)
    text = np.repeat(np.arange(len(per_text)), per_text)
    names: dict[str, int] = {}
    ids = np.array([[names.setdefault(f, len(names)) for f in features(w)] for w in words.dictionary.to_pylist()])
    held = np.unique(np.concatenate([text[sentence] * np.int64(len(names)) + c[codes] for c in ids.T]))
    owner, feature = np.divmod(held, len(names))
    documents = np.bincount(feature, minlength=len(names))
    bad = np.bincount(feature, weights=toxic[owner], minlength=len(names))
    chance = documents * toxic.mean()
    telling = (bad >= least_documents) & (bad - chance >= least_excess * np.sqrt(chance))

    # From here on only occurrences of telling features matter.
    flat = [(sentence[t], c[codes][t]) for c in ids.T for t in [telling[c[codes]]]]
    place, feature = (np.concatenate(x) for x in zip(*flat, strict=True))
    weights, bias, speed = np.zeros(len(names)), -5.0, np.full(len(names) + 1, 1e-8)
    for _ in range(rounds):
        odds = np.clip(bias + np.bincount(place, weights=weights[feature], minlength=len(counts)), -30, 30)
        p = np.where(counts > 0, 1 / (1 + np.exp(-odds)), 0.0)
        none = np.exp(np.clip(sums(np.log1p(-np.minimum(p, 1 - 1e-12)), per_text), -50, -1e-9))
        pull = np.where(toxic == 1, none / (1 - none), -1.0)[text] * p
        step = np.append(np.bincount(feature, weights=pull[place], minlength=len(names)) - 0.1 * weights, pull.sum())
        speed += step**2
        step *= 0.5 / np.sqrt(speed)
        weights, bias = weights + step[:-1], bias + step[-1]
    return ToxicityModel({f: float(weights[i]) for f, i in names.items() if telling[i]}, float(bias))


def train(docs: DataFrame, labels: DataFrame, most_documents: int = 5000) -> ToxicityModel:
    """Fit a model on at most ``most_documents`` of the rows of ``labels`` (doc_id, toxic).

    They are the first in the order of their ids' hashes, the same in every run.
    """
    chosen = labels.filter("toxic is not null").select("doc_id", "toxic").distinct()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "toxic").limit(most_documents).toArrow()
    few = docs.sparkSession.createDataFrame(chosen)  # its size is known, so documents aren't shuffled
    rows = docs.select("doc_id", "text").join(F.broadcast(few), "doc_id").select("text", "toxic").toArrow()
    texts = rows["text"].combine_chunks() if len(rows) else pa.array([], pa.string())
    return fit(texts, rows["toxic"].to_numpy())


SCHEMA = "doc_id long, score double, sentences array<struct<position:int,score:double,text:string>>"


def score_documents(docs: DataFrame, model: ToxicityModel, offending: float = 0.3) -> DataFrame:
    """Each document's score, with the sentences that score ``offending`` or more by themselves."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            per_text, sentences, counts, words = read_sentences(batch.column(1))
            p = shared.value.sentence_scores(counts, words)
            documents = 1 - np.exp(sums(np.log1p(-np.minimum(p, 1 - 1e-12)), per_text))
            bad = p >= offending
            starts = offsets_of(per_text)
            position = np.arange(len(p)) - np.repeat(starts[:-1], per_text)
            found = pa.StructArray.from_arrays(
                [pa.array(position[bad], pa.int32()), pa.array(p[bad]), sentences.filter(pa.array(bad))],
                ["position", "score", "text"],
            )
            lists = pa.ListArray.from_arrays(pa.array(offsets_of(bad)[starts], pa.int32()), found)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.clip(documents, 0, 1)), lists], ["doc_id", "score", "sentences"])

    return docs.select("doc_id", "text").mapInArrow(score, SCHEMA)
