"""Packing documents into fixed-length training sequences of balanced cost.

A sequence's cost is a linear term for its tokens plus a quadratic one for
attention inside each document piece.  Documents longer than a sequence give
full sequences of their own first.  What is left is assigned in descending
length, each piece to the cheapest sequence that still has room for it; a
piece that fits nowhere whole is cut where the most room is.  The number of
sequences is the smallest that holds the tokens, so a block of documents
wastes less than one sequence.

Documents are packed where they are read, in blocks of a task's rows, so
nothing is shuffled and no source or document can overload a task.

Null and empty texts still have their end id.  Repeated rows are packed as
separate documents.  An empty table gives no rows.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.llm.encoding import append_end, encoder_for, tokenizer_definition
from farpoint.llm.ragged import gather, offsets_of
from farpoint.llm.words import few_rows

SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "tokens array<int>"
)


def balance(lengths: np.ndarray, capacity: int, attention: float) -> np.ndarray:
    """Pieces as columns (document, start, length, sequence, offset in the sequence)."""
    full, rest = np.divmod(lengths, capacity)
    owner = np.repeat(np.arange(len(lengths)), full)
    number = np.arange(len(owner))
    first = np.repeat(np.cumsum(full) - full, full)
    pieces = [np.column_stack((owner, (number - first) * capacity, np.full_like(owner, capacity), number, 0 * owner))]
    n = -(-int(rest.sum()) // capacity)
    room, cost, mixed = np.full(n, capacity), np.zeros(n), []
    for doc in np.argsort(-rest, kind="stable"):
        left = int(rest[doc])
        while left:
            fits = room >= left
            best = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
            taken = min(left, int(room[best]))
            mixed.append((doc, lengths[doc] - left, taken, len(owner) + best, capacity - room[best]))
            room[best] -= taken
            cost[best] += taken + attention * taken**2
            left -= taken
    return np.concatenate((*pieces, np.array(mixed, dtype=np.int64).reshape(-1, 5)))


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 1,
    capacity: int = 2048,
    attention: float = 1 / 4096,
    block_tokens: int = 4 << 20,
) -> DataFrame:
    """One row for each piece of a document: where it lies in the document and in its sequence.

    ``attention`` is the cost of one attended pair of tokens relative to one
    token's linear cost.  A task packs a block as soon as the Arrow batches it
    has read hold ``block_tokens``.
    """
    definition = tokenizer_definition(docs.sparkSession, tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence = encoder_for(definition), TaskContext.get().partitionId() << 40
        for names, lengths, ids in blocks(batches, encoder):
            pieces = balance(lengths, capacity, attention)
            doc, start, length, number, offset = pieces[np.lexsort((pieces[:, 4], pieces[:, 3]))].T
            for a in range(0, len(doc), 2000):
                s = slice(a, a + 2000)
                tokens = gather(ids, offsets_of(lengths)[doc[s]] + start[s], length[s])
                lists = pa.ListArray.from_arrays(
                    pa.array(offsets_of(length[s]), pa.int32()), pa.array(tokens.view("int32"))
                )
                numbers = [start[s], length[s], lengths[doc[s]], number[s] + sequence, offset[s]]
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(doc[s])), *map(pa.array, numbers), lists],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"],
                )
            sequence += int(number.max(initial=-1)) + 1

    def blocks(batches, encoder):
        held, size = [], 0
        for batch in few_rows(batches):
            held.append((batch.column(0), *append_end(*encoder.encode(batch.column(1)), end_id)))
            size += len(held[-1][2])
            if size >= block_tokens:
                yield joined(held)
                held, size = [], 0
        if held:
            yield joined(held)

    def joined(held):
        names, lengths, ids = zip(*held, strict=True)
        return pa.concat_arrays(names), np.concatenate(lengths), np.concatenate(ids)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(pack, SCHEMA)
