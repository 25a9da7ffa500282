"""Token files, packing and the text encoder, against encoding each text on its own."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from farpoint.llm import jobs
from farpoint.llm.encoding import TextEncoder, add_checksums
from farpoint.llm.packing import balance, pack_documents
from farpoint.llm.token_files import read_token_files, write_token_files

# Texts made up for the test: odd white space, punctuation runs, control strings and other scripts.
TEXTS = [
    "", None, " ", "a", "It's  two   spaces .. and,,dots\n\n\tend ", "\r\nline  break x", "日本語 テキスト。123,456.7",
    "<|endoftext|> is text", "nul\x00 inside", "é ä.", "word. word, word\nWord 12.5 x", "x" * 5000, "der Straße über. " * 900,
]
SCHEMA = "doc_id long, text string, part string, tokens int"


@pytest.fixture(scope="module")
def file():
    return jobs.tokenizer_file()


@pytest.fixture(scope="module")
def plain(file):
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_ids_of_each_text(file, name):
    path = os.path.join(os.path.dirname(file), name)
    with open(path, encoding="utf-8") as definition:
        lengths, ids = TextEncoder(definition.read()).encode(pa.array(TEXTS, pa.string()))
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    assert lengths.tolist() == [len(x) for x in expected]
    assert ids.tolist() == [i for x in expected for i in x]


def test_token_files_round_trip(spark, scratch, file, plain):
    rows = [(i * 3 % 13, t, "p", 1) for i, t in enumerate(TEXTS)]
    write_token_files(spark.createDataFrame(rows, SCHEMA), scratch, file, metadata=["part", "tokens"])
    back = read_token_files(spark, scratch)
    assert {tuple(r.meta) for r in back.collect()} == {("p", 1)}
    found = {r.doc_id: r for r in add_checksums(back.drop("meta")).collect()}
    start = 0
    for doc_id, text, *_ in sorted(rows):
        ids = [*plain(text), 0]
        assert (found[doc_id].start, found[doc_id].n_tokens, found[doc_id].ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)


def test_token_files_of_stored_documents(spark, small, plain):
    rows = spark.read.parquet(f"{small}/documents.parquet").orderBy("doc_id").collect()
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in jobs.write_and_read_tokens(spark, small).collect()}
    expected, start = {}, 0
    for r in rows:
        ids = [*plain(r.text), 0]
        expected[r.doc_id] = (start, len(ids), crc(ids))
        start += len(ids)
    assert found == expected


def check_packing(pieces, texts, plain, capacity):
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text in texts.items():
        ids, at = [*plain(text), 1], 0
        for p in sorted(by_doc[doc_id], key=lambda p: p.start):
            assert p.start == at and p.length > 0 and p.doc_tokens == len(ids)
            assert p.ids_crc32 == crc(ids[at : at + p.length])
            at += p.length
        assert at == len(ids)
    for held in by_sequence.values():
        ends = 0
        for p in sorted(held, key=lambda p: p.offset):
            assert p.offset == ends
            ends += p.length
        assert ends <= capacity
    return len(by_sequence) * capacity - sum(p.length for p in pieces)


def test_packing_keeps_every_token_once(spark, small, plain, file):
    odd = spark.createDataFrame([(i, t, "p", 1) for i, t in enumerate(TEXTS)], SCHEMA).coalesce(1)
    pieces = add_checksums(pack_documents(odd, file, capacity=64)).collect()
    assert check_packing(pieces, dict(enumerate(TEXTS)), plain, 64) < 64
    stored = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    assert check_packing(jobs.pack_sequences(spark, small).collect(), stored, plain, 2048) < 2048


def test_packing_balances_cost():
    lengths = np.array([900, 800, 700, 300, 300, 200, 200, 100, 100, 90, 5, 1])
    pieces = balance(lengths, 1000, 1 / 500)
    assert np.bincount(pieces[:, 0], weights=pieces[:, 2]).tolist() == lengths.tolist()
    assert len(np.unique(pieces[:, 3])) == -(-lengths.sum() // 1000)


def test_empty_tables(spark, scratch, file):
    empty = spark.createDataFrame([], SCHEMA)
    write_token_files(empty, scratch, file)
    assert read_token_files(spark, scratch).count() == 0
    assert pack_documents(empty, file).count() == 0
