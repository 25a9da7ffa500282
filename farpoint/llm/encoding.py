"""Encoding text columns with a tokenizer file, one Arrow batch at a time.

Byte-level BPE splits a text into short pieces and merges bytes inside each
piece only, so equal pieces always give equal ids.  The encoder cuts a batch
at boundaries where such a tokenizer always splits, encodes every distinct
piece once and gathers the ids, which is several times faster than encoding
the texts one by one and gives the same ids.  Texts in which those
boundaries are not certain, and all texts of other kinds of tokenizers, are
encoded whole.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farpoint.llm.ragged import gather, offsets_of
from farpoint.llm.words import few_rows

CUT = "\x00"
# A full stop or comma ends a piece only after a letter or digit, and a space or
# line feed starts one only after something that is not white space.
UNCERTAIN = r"[^\pL\pN][.,]|[\s\x0b\x{85}\pZ][ \n]|\x00"
CACHED_PIECES = 300_000


def byte_symbols() -> dict[int, str]:
    """Byte-level BPE's printable character for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class TextEncoder:
    """Token ids of text columns.  Special tokens' strings inside a text are ordinary text."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        self.splits = (
            parts.get("normalizer") is None
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space", True)
            and parts["model"].get("type") == "BPE"
        )
        self.symbols = byte_symbols()
        self.cache: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(number of ids of each text, all ids end to end); a null text has none."""
        texts = pc.fill_null(texts, "")
        if not self.splits:
            return self._encode_whole(texts)
        whole = pc.match_substring_regex(texts, UNCERTAIN)
        if not pc.any(whole).as_py():
            return self._encode_pieces(texts)
        uncertain = whole.to_numpy(zero_copy_only=False)
        lengths = np.zeros(len(texts), dtype=np.int64)
        lengths[uncertain], some = self._encode_whole(texts.filter(whole))
        lengths[~uncertain], others = self._encode_pieces(texts.filter(pc.invert(whole)))
        starts = np.zeros(len(texts), dtype=np.int64)
        starts[uncertain] = offsets_of(lengths[uncertain])[:-1]
        starts[~uncertain] = offsets_of(lengths[~uncertain])[:-1] + len(some)
        return lengths, gather(np.concatenate((some, others)), starts, lengths)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self.tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        return lengths, np.fromiter((i for x in ids for i in x), dtype=np.uint32, count=lengths.sum())

    def _encode_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        for start in (" ", ".", ",", "\n"):
            texts = pc.replace_substring(texts, start, CUT + start)
        lists = pc.split_pattern(texts, CUT)
        pieces = lists.flatten().dictionary_encode()
        encoded = [self._piece(p) for p in pieces.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded)) // 4
        ids = np.frombuffer(b"".join(encoded), dtype=np.uint32)
        codes = pieces.indices.to_numpy()
        per_piece = sizes[codes]
        flat = gather(ids, offsets_of(sizes)[:-1][codes], per_piece)
        bounds = offsets_of(per_piece)[offsets_of(pc.list_value_length(lists).to_numpy())]
        return np.diff(bounds), flat

    def _piece(self, piece: str) -> bytes:
        found = self.cache.get(piece)
        if found is None:
            if (piece[1:] if piece[:1] == " " else piece).isalpha():
                symbols = piece.encode().decode("latin-1").translate(self.symbols)
                ids = [t.id for t in self.model.tokenize(symbols)]
            else:
                ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
            found = np.array(ids, dtype=np.uint32).tobytes()
            if len(self.cache) < CACHED_PIECES:
                self.cache[piece] = found
        return found


def tokenizer_definition(spark: SparkSession, path: str):
    """The tokenizer file's text as a broadcast value (a file of a few megabytes)."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


_ENCODERS: dict[int, TextEncoder] = {}


def encoder_for(definition) -> TextEncoder:
    """This worker's encoder for a broadcast definition, kept between tasks with its cache."""
    key = hash(definition.value)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TextEncoder(definition.value)
    return _ENCODERS[key]


def append_end(lengths: np.ndarray, ids: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same lists, each with ``end_id`` after its last id."""
    ends = np.cumsum(lengths)
    return lengths + 1, np.insert(ids, ends, end_id)


def count_tokens(docs: DataFrame, tokenizer: str, kept: Sequence[str]) -> DataFrame:
    """The ``kept`` columns of every row and ``n_tokens``, the number of ids of its ``text``."""
    definition = tokenizer_definition(docs.sparkSession, tokenizer)
    read = docs.select(*dict.fromkeys((*kept, "text")))
    place = read.columns.index("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(definition)
        for batch in few_rows(batches):
            lengths, _ = encoder.encode(batch.column(place))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(lengths, pa.int64())], [*kept, "n_tokens"])

    return read.mapInArrow(count, read.select(*kept, F.lit(0).cast("long").alias("n_tokens")).schema)


def add_checksums(tokens: DataFrame, column: str = "tokens", name: str = "ids_crc32") -> DataFrame:
    """Replace a token list by the CRC-32 of its ids as little-endian unsigned 32-bit integers."""
    kept = [c for c in tokens.columns if c != column]

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index(column))
            raw = memoryview(lists.flatten().to_numpy().astype("<u4").tobytes())
            bounds = 4 * offsets_of(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
            sums = [zlib.crc32(raw[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sums, pa.int64())], [*kept, name]
            )

    schema = tokens.select(*kept, F.lit(0).cast("long").alias(name)).schema
    return tokens.select(*kept, column).mapInArrow(checksums, schema)
