"""Byte-level BPE against the tiktoken library, and decoding in pieces."""

import os
import random

import pytest
import regex
import tiktoken

from farpoint.llm import bpe, jobs


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def vocabulary(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    with open(path, "rb") as file:
        ranks = bpe.read_ranks(file.read())
    return path, ranks, tiktoken.Encoding("reference", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def encode(machine, text):
    pieces = regex.findall(bpe.SPLIT, text)
    return list(memoryview(b"".join(map(machine.__getitem__, pieces))).cast("I"))


def made_up_texts(ranks, n=1500):
    r, tokens = random.Random(7), list(ranks)
    alphabet = [*range(32, 127), *range(160, 0x500), *range(0x4E00, 0x5000), *range(0x1F300, 0x1F400)]
    for i in range(n):
        if i % 3 == 0:
            yield "".join(chr(r.choice(alphabet)) for _ in range(30))
        elif i % 3 == 1:
            yield r.choice(["a", " ", "-", "ab", "\n", "0", "é", "aab", "\xa0", "ing"]) * r.randrange(1, 300)
        else:
            yield b"".join(r.choice(tokens) for _ in range(12)).decode(errors="ignore")


def test_ids_equal_the_library(vocabulary):
    _, ranks, reference = vocabulary
    machine = bpe.Transducer(ranks)
    for text in made_up_texts(ranks):
        assert encode(machine, text) == reference.encode_ordinary(text), text


def test_states_can_be_forgotten_at_any_time(vocabulary, monkeypatch):
    _, ranks, reference = vocabulary
    monkeypatch.setattr(bpe, "MOST_STATES", 20)
    monkeypatch.setattr(bpe, "MOST_PIECES", 20)
    machine = bpe.Transducer(ranks)
    for text in made_up_texts(ranks, 200):
        assert encode(machine, text) == reference.encode_ordinary(text)
        assert len(machine) <= 20


def test_a_token_that_merging_cannot_build_stands_for_itself():
    letters = {bytes([b]): b for b in range(256)}
    machine = bpe.Transducer(letters | {b"abc": 300})
    assert encode(machine, "abc") == [300]
    assert encode(machine, "abcd") == [97, 98, 99, 100]


def test_streamed_text_equals_the_whole(vocabulary):
    r = random.Random(3)
    bytes_of_interest = [0x41, 0x80, 0xBF, 0xC2, 0xC1, 0xE0, 0xA0, 0xED, 0xF0, 0x90, 0xF4, 0x8F, 0xF5, 0xE4]
    for _ in range(500):
        for source in ("aé漢😀x".encode() * 3, bytes(r.choice(bytes_of_interest) for _ in range(12))):
            stream, out, i = bpe.StreamDecoder(), "", 0
            while i < len(source):
                step = r.randrange(1, 4)
                out += stream.feed(source[i : i + step])
                i += step
            assert out + stream.finish() == source.decode(errors="replace")


def test_tables_of_texts(spark, vocabulary):
    path, _, reference = vocabulary
    long = "Much ado about nothing, e.g. 漢字 😀.\n" * 20_000
    rows = [(1, None, "x"), (2, "", "x"), (3, long, "x"), (3, long, "x"), (4, "a\x00<|endoftext|>b", None), (5, "z" * 30_000, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = bpe.encode_texts(docs, path)
    assert encoded.columns == ["doc_id", "ids"]
    decoded = bpe.decode_ids(encoded, path, step=1000).collect()
    assert len(decoded) == len(rows)
    for row, (doc, text, _) in zip(sorted(decoded, key=lambda r: r["doc_id"]), rows, strict=True):
        assert row["text"] == (text or "") and row["doc_id"] == doc
        assert list(memoryview(bytes(row["ids"])).cast("I")) == reference.encode_ordinary(text or "")
    assert bpe.decode_ids(bpe.encode_texts(docs.limit(0), path), path).count() == 0


def test_stored_documents(spark, small):
    from hashlib import sha256

    with open(jobs.rank_file(), "rb") as file:
        reference = tiktoken.Encoding("reference", pat_str=bpe.SPLIT, mergeable_ranks=bpe.read_ranks(file.read()), special_tokens={})
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = jobs.encode_and_decode(spark, small).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = b"".join(i.to_bytes(4, "little") for i in reference.encode_ordinary(texts[row["doc_id"]]))
        assert (row["n_tokens"], row["ids_sha256"]) == (len(ids) // 4, sha256(ids).hexdigest())
        assert row["decoded_sha256"] == sha256(texts[row["doc_id"]].encode()).hexdigest()
