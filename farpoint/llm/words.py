"""Words and five-word shingles of text columns as 64-bit hashes, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from farpoint.llm.ragged import gather, offsets_of

SHINGLE = 5


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, to bound the arrays a task holds for their words.

    Free memory goes back to the system in the end, as the worker may wait long for its next task.
    """
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """(words in each text, all words): runs of characters other than ASCII white space."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    real = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    bounds = offsets_of(real)[offsets_of(pc.list_value_length(lists).to_numpy())]
    return np.diff(bounds), words.filter(pa.array(real))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(words in each text, hash of each word with A-Z in lower case)."""
    counts, words = split_words(pc.ascii_lower(texts))
    distinct = words.dictionary_encode()
    hashes = [xxh3_64_intdigest(w) for w in distinct.dictionary.to_pylist()]
    return counts, np.array(hashes, dtype=np.uint64)[distinct.indices.to_numpy()]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(counts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(shingles in each text, hash of each shingle in text order).  Shorter texts have none."""
    kept = np.maximum(counts - SHINGLE + 1, 0)
    if not kept.any():
        return kept, np.zeros(0, dtype=np.uint64)
    windows = len(words) - SHINGLE + 1
    rolled = np.zeros(windows, dtype=np.uint64)
    for i in range(SHINGLE):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + words[i : i + windows]
    return kept, mixed(gather(rolled, offsets_of(counts)[:-1], kept))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct shingles, ascending.

    A text with fewer than five words has its whole word sequence as its one
    shingle; a text without words has an empty set.
    """
    counts, words = word_hashes(texts)
    kept, shingles = shingle_hashes(counts, words)
    ends, starts = np.cumsum(kept), offsets_of(counts)
    sets = []
    for i, (n, end) in enumerate(zip(kept, ends, strict=True)):
        if n:
            sets.append(np.unique(shingles[end - n : end]))
        elif counts[i]:
            sequence = words[starts[i] : starts[i + 1]].tobytes()
            sets.append(np.array([xxh3_64_intdigest(sequence, seed=1)], dtype=np.uint64))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets
