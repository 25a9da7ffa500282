"""Passages that several documents repeat, edited copies included.

A document is read as its sequence of five-word shingles.  A passage is a
stretch of shingles, long enough, of which other documents have a large enough
share.  Stretches are as long as that share allows, so it alone decides how
many words may be edited and how close together.

Which shingles several documents have is first noted in a bit map of fixed
size.  It may name too many but never misses one, so the stretches that
reach the share by it hold every passage.  They are cut into pieces at places
that their text decides, so copies have equal pieces, and the shingles of each
distinct piece are compared exactly.

Null, empty and short texts have no passages.  A passage repeated only inside
one document doesn't count, nor do rows with the same doc_id repeat each
other.  Other columns are ignored.  An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farpoint.llm.ragged import offsets_of
from farpoint.llm.saving import in_bit_map, saved
from farpoint.llm.words import SHINGLE, few_rows, mixed, shingle_hashes, word_hashes

PIECE = 16  # shingles in a piece of a candidate passage, on average
LONGEST = 64
GROUPS = 12  # leading bits of a shingle that name its group
REST = 24  # bits after them that tell shingles of a group apart
HELD = 4 << 20  # shingles a task gathers before it passes them on
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def stretches(shared: np.ndarray, starts: np.ndarray, width: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(first, last) of the longest stretches of ``width`` places or more with ``percent`` of them shared.

    They start and end at shared places, and none lies inside another, though
    two may overlap.  ``starts`` are the texts' first places; an unshared place
    parts each text from the next.
    """
    edges = np.flatnonzero(np.diff(shared, prepend=False, append=False))
    first, end = edges[::2], edges[1::2]
    if not len(first):
        return first, end
    # A stretch has the share if the surplus isn't lower at its end than at its start.
    # Between texts it falls by more than all shared places can make up.
    before = offsets_of(end - first)
    fall = (100 * before[-1] + 1) * np.searchsorted(starts, first, side="right")
    low, high = 100 * before[:-1] - percent * first - fall, 100 * before[1:] - percent * end - fall
    later = np.maximum.accumulate(high[::-1])[::-1]
    farthest = np.searchsorted(-later, -low, side="right") - 1
    kept = np.diff(np.maximum.accumulate(farthest), prepend=-1) > 0
    first, last = first[kept], end[farthest[kept]] - 1
    long = last - first + 1 >= width
    return first[long], last[long]


def read_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, lengths, hashes) of the texts' shingle sequences, each followed by a 0."""
    kept, shingles = shingle_hashes(*word_hashes(texts))
    ends = np.cumsum(kept)
    return ends - kept + np.arange(len(kept)), kept, np.insert(shingles | np.uint64(1), ends, 0)


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """How many of the given stretches each of n places lies in."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(change)[:n]


def at_most_twice(values: np.ndarray) -> np.ndarray:
    """Sorted values without further repeats of those that occur twice."""
    return values[np.concatenate((np.ones(min(2, len(values)), dtype=bool), values[2:] != values[:-2]))]


def shared_shingles(docs: DataFrame, bits: int) -> np.ndarray:
    """A bit map, by their leading ``bits``, of the shingles in two documents or more.

    Shingles move in sorted groups of three bytes each, listed twice if a task
    saw them in several documents.
    """

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in few_rows(batches):
            kept, shingles = shingle_hashes(*word_hashes(batch.column(1)))
            # The low bits tell the texts of a batch apart, so each text lists a shingle once.
            low = np.uint64(12)
            owned = np.unique(shingles >> low << low | np.repeat(np.arange(len(kept), dtype=np.uint64), kept))
            held.append(at_most_twice(owned >> np.uint64(64 - GROUPS - REST)))
            size += len(held[-1])
            if size >= HELD:
                yield packed(held)
                held, size = [], 0
        if size:
            yield packed(held)

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        values = at_most_twice(np.sort(np.concatenate(held)))
        groups, first = np.unique(values >> np.uint64(REST), return_index=True)
        raw = values.astype("<u4").view(np.uint8).reshape(-1, 4)[:, : REST // 8].tobytes()
        bounds = REST // 8 * np.append(first, len(values))
        lists = pa.Array.from_buffers(pa.binary(), len(groups), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(raw)])
        return pa.RecordBatch.from_arrays([pa.array(groups.astype(np.int32)), lists], ["part", "shingles"])

    def mapped(table: pa.Table) -> pa.Table:
        raw = np.frombuffer(b"".join(table["shingles"].to_pylist()), dtype=np.uint8).reshape(-1, REST // 8)
        values = np.zeros((len(raw), 4), dtype=np.uint8)
        values[:, : REST // 8] = raw
        values = np.sort(values.view("<u4").ravel())
        found = np.zeros(1 << (bits - GROUPS), dtype=bool)
        found[values[1:][values[1:] == values[:-1]] >> np.uint32(GROUPS + REST - bits)] = True
        return pa.table({"part": table["part"][:1], "found": [np.packbits(found, bitorder="little").tobytes()]})

    maps = docs.mapInArrow(grouped, "part int, shingles binary").groupBy("part").applyInArrow(mapped, "part int, found binary").toArrow()
    shared = np.zeros((1 << GROUPS, 1 << (bits - GROUPS - 6)), dtype=np.uint64)
    for part, found in zip(maps["part"].to_pylist(), maps["found"].to_pylist(), strict=True):
        shared[part] = np.frombuffer(found, dtype="<u8")
    return shared.ravel()


def cut_pieces(places: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Where pieces of the given places start.

    A piece ends at a gap, before about one shingle in ``PIECE``, chosen by its
    hash so that equal passages are cut alike, and after ``LONGEST`` shingles.
    """
    new = np.ones(len(places), dtype=bool)
    new[1:] = (np.diff(places) > 1) | ((shingles[1:] >> np.uint64(32)) % np.uint64(PIECE) == 0)
    return np.flatnonzero(places_since(np.flatnonzero(new), len(places)) % LONGEST == 0)


def places_since(starts: np.ndarray, n: int) -> np.ndarray:
    """For each of n places, how far behind the last start it lies."""
    return np.arange(n) - np.repeat(starts, np.diff(starts, append=n))


def candidate_pieces(docs: DataFrame, width: int, percent: int, bits: int) -> DataFrame:
    """Pieces of all stretches that may be passages: doc_id, pos, piece (a hash) and shingles.

    Equal pieces of one batch list their shingles only once.  Shingles that a
    document may share outside such stretches count for other documents'
    passages; they are one row without pos and piece.
    """
    shared = docs.sparkSession.sparkContext.broadcast(shared_shingles(docs, bits))
    names = ["doc_id", "pos", "piece", "shingles"]

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            starts, _, shingles = read_shingles(batch.column(1))
            known = in_bit_map(shared.value, shingles >> np.uint64(64 - bits)) & (shingles != 0)
            first, last = stretches(known, starts, width, percent)
            inside = covered(first, last + 1, len(shingles)) > 0
            places, outside = np.flatnonzero(known & inside), np.flatnonzero(known & ~inside)
            counts = np.bincount(np.searchsorted(starts, outside, side="right") - 1, minlength=len(starts))
            lists = pa.ListArray.from_arrays(pa.array(offsets_of(counts), pa.int32()), pa.array(shingles[outside].view(np.int64)))
            none = pa.nulls(len(starts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), none, none, lists], names).filter(pa.array(counts > 0))
            if not len(places):
                continue
            found = shingles[places]
            cuts = cut_pieces(places, found)
            pieces = np.add.reduceat(mixed(found + mixed(places_since(cuts, len(places)).astype(np.uint64) + np.uint64(1))), cuts)
            listed = np.zeros(len(cuts), dtype=bool)
            listed[np.unique(pieces, return_index=True)[1]] = True
            lengths = np.diff(cuts, append=len(places))
            lists = pa.ListArray.from_arrays(
                pa.array(offsets_of(lengths * listed), pa.int32()),
                pa.array(found[np.repeat(listed, lengths)].view(np.int64)),
                mask=pa.array(~listed),
            )
            owner = np.searchsorted(starts, places[cuts], side="right") - 1
            columns = [batch.column(0).take(pa.array(owner)), pa.array(places[cuts] - starts[owner]), pa.array(pieces.view(np.int64)), lists]
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(candidates, "doc_id long, pos long, piece long, shingles array<long>")


def shared_stretches(pieces: DataFrame) -> DataFrame:
    """The parts of each distinct piece that several documents have: piece, start, n, first_doc_id.

    Shingles are compared once for each distinct piece, however many documents
    hold it.  ``first_doc_id`` is the smallest document with these shingles.
    """
    distinct = pieces.filter("piece is not null").groupBy("piece").agg(
        F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.first("shingles", ignorenulls=True).alias("shingles")
    )
    entries = saved(distinct, "distinct-pieces").select("piece", "least", "most", F.posexplode("shingles").alias("start", "shingle"))
    single = pieces.filter("piece is null").select(F.col("doc_id").alias("least"), F.col("doc_id").alias("most"), F.explode("shingles").alias("shingle"))
    holders = entries.select(single.columns).unionByName(single).groupBy("shingle").agg(F.min("least").alias("first_doc_id"), F.max("most").alias("last"))
    shared = entries.join(holders.filter("first_doc_id < last"), "shingle").select("piece", "start", "first_doc_id")
    order = Window.partitionBy("piece", "first_doc_id").orderBy("start")
    return (
        shared.withColumn("stretch", F.col("start") - F.row_number().over(order))
        .groupBy("piece", "first_doc_id", "stretch")
        .agg(F.min("start").alias("start"), F.count("*").alias("n"))
        .drop("stretch")
    )


def occurrences(ids: np.ndarray, counts: np.ndarray, runs: pa.StructArray, width: int, percent: int) -> pa.RecordBatch:
    """The passages of some documents, from the runs of shingles that several documents have.

    ``counts`` is the number of runs of each document, one at least.
    """
    first, last, holder = (runs.field(name).to_numpy() for name in ("first", "last", "first_doc_id"))
    sizes = np.maximum.reduceat(last, offsets_of(counts)[:-1]) + 2
    starts, n = offsets_of(sizes)[:-1], int(sizes.sum())
    first, last = first + np.repeat(starts, counts), last + np.repeat(starts, counts)
    shared = covered(first, last + 1, n) > 0
    known = holder < np.repeat(ids, counts)
    order = np.flatnonzero(known)[np.argsort(first[known], kind="stable")]
    begins, holders = first[order], np.append(holder[order], np.iinfo(np.int64).max)
    later = stretches(covered(begins, last[order] + 1, n) > 0, starts, width, percent)
    bounds = np.column_stack((np.searchsorted(begins, later[0]), np.searchsorted(begins, later[1], side="right"))).ravel()
    sources = np.minimum.reduceat(holders, bounds)[::2] if len(bounds) else holders[:0]

    repeated = covered(later[0], later[1] + 1, n) > 0
    new, parts = offsets_of(shared & ~repeated), offsets_of(repeated)
    own = []
    for a, b in zip(*(x.tolist() for x in stretches(shared, starts, width, percent)), strict=True):
        if parts[a] == parts[b + 1]:
            own.append((a, b))
        elif new[a] < new[b + 1]:
            places = a + np.flatnonzero(np.diff(new[a : b + 2]))
            cuts = np.flatnonzero(np.diff(parts[places])) + 1
            for rest in np.split(places, cuts):
                start = max(a, min(int(rest[0]), int(rest[-1]) - width + 1))
                own.append((start, max(int(rest[-1]), start + width - 1)))
    own = np.unique(np.array(own, dtype=np.int64).reshape(-1, 2), axis=0)
    begin, end = np.append(later[0], own[:, 0]), np.append(later[1], own[:, 1])
    owner = np.searchsorted(starts, begin, side="right") - 1
    is_first = np.arange(len(begin)) >= len(sources)
    columns = [ids[owner], begin - starts[owner], end - begin + SHINGLE, np.append(sources, ids[owner[len(sources) :]]), is_first]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["doc_id", "start_word", "n_words", "first_doc_id", "is_first"])


def repeated_passages(docs: DataFrame, least_words: int = 50, percent: int = 80, bits: int = 28) -> DataFrame:
    """Passages of at least ``least_words`` words of which other documents have ``percent`` or more.

    One row for each occurrence: doc_id, the first word's position, the number
    of words, ``first_doc_id`` (the smallest document that has a part of it)
    and ``is_first``, true where this document is the first to have it.  If
    earlier documents have only a part that is a passage itself, that part and
    the rest are separate rows; a rest of fewer words is given with words next
    to it.  ``bits`` (18 to 36) sets the size of the filter for
    shared shingles; a fuller filter lets through more candidates, never fewer.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).filter("doc_id is not null")
    width = least_words - SHINGLE + 1
    pieces = saved(candidate_pieces(docs, width, percent, bits), "candidate-pieces")
    shared = pieces.drop("shingles").join(saved(shared_stretches(pieces), "shared-stretches"), "piece")
    first = F.col("pos") + F.col("start")
    run = F.struct(first.alias("first"), (first + F.col("n") - 1).alias("last"), "first_doc_id")
    runs = shared.groupBy("doc_id").agg(F.collect_list(run).alias("runs"))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            lists = batch.column(1)
            counts = pc.list_value_length(lists).to_numpy()
            if len(counts):
                yield occurrences(batch.column(0).to_numpy(), counts, lists.flatten(), width, percent)

    return runs.mapInArrow(found, "doc_id long, start_word long, n_words long, first_doc_id long, is_first boolean")


def without_words(text: str | None, spans: list[dict] | None) -> str | None:
    """A text without the given word spans and the white space after them."""
    if not spans:
        return text
    starts = [m.start() for m in WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for span in sorted(spans, key=lambda s: s["start_word"]):
        kept.append(text[at : max(at, starts[span["start_word"]])])
        at = max(at, starts[min(span["start_word"] + span["n_words"], len(starts) - 1)])
    return "".join(kept) + text[at:]


def remove_repeats(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Cut every passage but its first occurrence out of ``text``; texts left blank go.

    Documents without such passages stay as they are, null texts included.
    """
    later = saved(passages.filter("not is_first"), "later-passages")
    spans = later.groupBy("doc_id").agg(F.collect_list(F.struct("start_word", "n_words")).alias("_spans"))

    place = docs.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, found = batch.columns
            texts = map(without_words, columns[place].to_pylist(), found.to_pylist())
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, docs_columns)

    docs_columns = docs.columns
    cut_docs = docs.join(spans, "doc_id", "left").select(*docs_columns, "_spans").filter("_spans is not null")
    shorter = cut_docs.mapInArrow(cut, docs.schema).filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return docs.join(spans, "doc_id", "left_anti").select(docs_columns).unionByName(shorter)
