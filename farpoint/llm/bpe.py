"""Byte-level BPE as a finite-state transducer, and decoding of token streams.

The beginning of a piece of text has one encoding, so it has one last token,
and a token may follow another one if merging both leaves them as they are.
A state therefore holds the places where the next token may have begun, each
with the token before it.  States and their steps are worked out when a text
first needs them.  A step emits the tokens on which all these places agree, a
few bytes after they were read.

Texts are first cut by a split pattern, and each cut piece is encoded by itself.
"""

from __future__ import annotations

import base64
import gc
import struct
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.llm.words import few_rows

# How byte-level BPE vocabularies of this kind cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_STATES = 100_000
MOST_PIECES = 130_000
LONGEST_KEPT = 40


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token ids by their bytes, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class Edges(dict):
    """What stands at a token's first or last byte while merging builds it, from that byte to the token.

    Merging always joins the adjacent pair of lowest rank, the first of equal
    ones.  Each entry has the rank at which the next one replaces it.  A token
    that merging doesn't build has no entries.
    """

    def __init__(self, ranks: dict[bytes, int], last: bool):
        self.ranks = ranks
        self.place = -1 if last else 0

    def __missing__(self, token: bytes) -> list[tuple[bytes, float]]:
        parts, found = [token[i : i + 1] for i in range(len(token))], []
        while len(parts) > 1:
            edge, pairs = parts[self.place], [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            lowest = min(pairs)
            if lowest == len(self.ranks):
                break
            best = pairs.index(lowest)
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
            if parts[self.place] != edge:
                found.append((edge, lowest))
        self[token] = found = [*found, (token, float("inf"))] if len(parts) == 1 else []
        return found


class State(dict):
    """Steps by byte value: the next state and the ids that the step emits."""

    __slots__ = ("machine", "places", "rest")

    def __init__(self, machine: Transducer, places: tuple):
        self.machine = machine
        self.places = places
        self.rest = pack(places[-1][0])  # what is left to emit when the piece ends here

    def __missing__(self, byte: int) -> tuple[State, bytes]:
        self[byte] = step = self.machine.step(self.places, bytes((byte,)))
        return step


def pack(ids: tuple[int, ...]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Transducer(dict):
    """Encodes pieces; as a dictionary it holds the packed ids of the pieces met most recently."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.begun: dict[bytes, int] = {}  # lowest rank of the tokens that go on from these bytes
        for token, rank in sorted(ranks.items(), key=lambda r: -r[1]):
            self.begun.update(dict.fromkeys((token[:i] for i in range(1, len(token))), rank))
        self.firsts, self.lasts = Edges(ranks, last=False), Edges(ranks, last=True)
        self.states: dict[tuple, State] = {}
        self.forget()

    def forget(self) -> None:
        """Start again without any states, when they take too much memory."""
        for state in self.states.values():
            state.clear()  # they refer to each other
        self.states.clear()
        self.arcs: dict[tuple[bytes, bytes], tuple] = {}
        # A place: ids not emitted yet, the last token, and the bytes read since.
        self.start = State(self, (((), b"", b""),))

    def follows(self, last: bytes, token: bytes) -> bool:
        """Whether merging leaves the two tokens as they are when they stand side by side."""
        right = self.firsts[token]
        if not last or not right:
            return bool(right)
        left, i, j = self.lasts[last], 0, 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            across = self.ranks.get(a + b)
            # Of pairs of equal rank the first is merged first.
            if across is not None and across < a_ends and across <= b_ends:
                return False
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1
            if i == len(left) or j == len(right):
                return True

    def matters(self, last: bytes, read: bytes) -> bool:
        """Whether the token before can rule out any token that begins with the bytes read since."""
        for edge, ends in self.lasts[last]:
            across = edge + read
            if self.begun.get(across, ends) < ends or any(self.ranks.get(across[:i], ends) < ends for i in range(len(edge) + 1, len(across) + 1)):
                return True
        return False

    def advance(self, arc: tuple[bytes, bytes]) -> tuple[tuple[bytes, bytes] | None, int | None]:
        """For a last token and the bytes after it: the place where a longer token may go on, and the id if they are a token."""
        last, read = arc
        place = (last if last and self.matters(last, read) else b"", read) if read in self.begun else None
        token = self.ranks[read] if read in self.ranks and self.follows(last, read) else None
        self.arcs[arc] = found = (place, token)
        return found

    def step(self, places: tuple, byte: bytes) -> tuple[State, bytes]:
        following, ended, arcs = [], None, self.arcs
        for waiting, last, read in places:
            arc = (last, read + byte)
            place, token = arcs.get(arc) or self.advance(arc)
            if place:
                following.append((waiting, *place))
            if token is not None:
                ended = ((*waiting, token), arc[1], b"")
        if ended is None:
            raise ValueError(f"the vocabulary has no token for byte {byte!r}")
        following.append(ended)
        emitted, agreed = ended[0], 0
        while agreed < len(emitted) and all(w[agreed : agreed + 1] == emitted[agreed : agreed + 1] for w, _, _ in following):
            agreed += 1
        key = tuple([(w[agreed:], last, read) for w, last, read in following]) if agreed else tuple(following)
        state = self.states.get(key)
        if state is None:
            state = self.states[key] = State(self, key)
        return state, pack(emitted[:agreed]) if agreed else b""

    def __missing__(self, piece: str) -> bytes:
        """Ids of one piece as little-endian unsigned 32-bit integers."""
        text, state, out = piece.encode(), self.start, []
        for byte in text:
            state, ids = state[byte]
            if ids:
                out.append(ids)
        found = b"".join((*out, state.rest))
        if len(found) > 4 and text in self.ranks:  # a token that merging can't build stands for itself alone
            found = pack((self.ranks[text],))
        if len(self.states) > MOST_STATES:
            self.forget()
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= MOST_PIECES:
                self.clear()
            self[piece] = found
        return found


class StreamDecoder:
    """Text from tokens' bytes as they come; a character waits until its last byte is there.

    Bytes that are no UTF-8 become replacement characters.
    """

    def __init__(self):
        self.waiting = b""

    def feed(self, new: bytes) -> str:
        read = self.waiting + new
        end = len(read) - self.unfinished(read[-3:])
        self.waiting = read[end:]
        return read[:end].decode(errors="replace")

    def finish(self) -> str:
        rest, self.waiting = self.waiting, b""
        return rest.decode(errors="replace")

    @staticmethod
    def unfinished(tail: bytes) -> int:
        """How many of the last bytes belong to a character that needs more of them."""
        held = missing = 0
        for byte in tail:
            if 0x80 <= byte < 0xC0 and missing:
                held, missing = held + 1, missing - 1
            else:
                missing = (0xC2 <= byte < 0xF5) + (0xE0 <= byte < 0xF5) + (0xF0 <= byte < 0xF5)
                held = 1
        return held if missing else 0


_MACHINES: dict[int, Transducer] = {}


def machine_for(lines) -> Transducer:
    """This worker's transducer for a broadcast rank file, kept between tasks with its states."""
    key = hash(lines.value)
    if key not in _MACHINES:
        _MACHINES.clear()
        _MACHINES[key] = Transducer(read_ranks(lines.value))
    return _MACHINES[key]


def broadcast_ranks(df: DataFrame, path: str):
    """The rank file (a few megabytes) as a broadcast value."""
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, ranks: str, split: str = SPLIT, text: str = "text", name: str = "ids") -> DataFrame:
    """Replace ``text`` by ``name``: its token ids as little-endian unsigned 32-bit integers.

    A null text counts as empty and has no ids.  All rows and other columns
    stay as they are.
    """
    lines = broadcast_ranks(docs, ranks)
    others = [c for c in docs.columns if c not in (text, name)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, pieces = machine_for(lines), regex.compile(split).findall
        # States are many and none is garbage, so looking for garbage among them takes half of the time.
        gc.disable()
        try:
            for batch in few_rows(batches):
                texts = batch.column(len(others)).to_pylist()
                ids = [b"".join(map(machine.__getitem__, pieces(t))) if t else b"" for t in texts]
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(others)], pa.array(ids, pa.binary())], [*others, name])
        finally:
            gc.enable()

    return docs.select(*others, text).mapInArrow(encode, docs.select(*others, F.lit(b"").alias(name)).schema)


def decode_ids(tokens: DataFrame, ranks: str, ids: str = "ids", name: str = "text", step: int = 1 << 14) -> DataFrame:
    """Add ``name``, the text of the packed ``ids``, decoded ``step`` tokens at a time."""
    lines = broadcast_ranks(tokens, ranks)
    others = [c for c in tokens.columns if c != name]
    place = others.index(ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {i: t for t, i in read_ranks(lines.value).items()}.__getitem__
        for batch in few_rows(batches):
            texts = []
            for packed in batch.column(place).to_pylist():
                numbers, stream = memoryview(packed or b"").cast("I"), StreamDecoder()
                parts = [stream.feed(b"".join(map(token, numbers[i : i + step]))) for i in range(0, len(numbers), step)]
                texts.append("".join((*parts, stream.finish())))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*others, name])

    return tokens.select(others).mapInArrow(decode, tokens.select(*others, F.lit("").alias(name)).schema)
