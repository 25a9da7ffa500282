"""The jobs over stored tables: each takes a session and a folder of ``<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm import (
    bpe,
    encoding,
    mixing,
    nearest_vectors,
    ngram_join,
    packing,
    quality,
    repeated_passages,
    token_files,
    toxicity,
    warc,
)
from farpoint.llm.saving import saved
from farpoint.session import work_folder
from farpoint.sources.tables import read_table


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level tokenizer in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def rank_file(folder: str | None = None) -> str:
    """The same vocabulary as a list of ranked tokens."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_and_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents by ranked merges, decode the ids again, and report digests of both."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    decoded = bpe.decode_ids(bpe.encode_texts(docs, rank_file()), rank_file())
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def write_and_read_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents to token files and report each document's place and checksum from them."""
    folder = work_folder(spark, "tokens")
    token_files.write_token_files(read_table(spark, sf_dir, "documents"), folder, tokenizer_file())
    return encoding.add_checksums(token_files.read_token_files(spark, folder))


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts, broken rules and verdict of every document."""
    judged = quality.apply_rules(quality.add_quality_metrics(read_table(spark, sf_dir, "documents")))
    base = F.array_contains("failed_rules", "length") | F.array_contains("failed_rules", "repetition")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, base.alias("base_failed"), "kept", "failed_rules")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every twentieth embedding."""
    return nearest_vectors.nearest_neighbours(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def pack_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens: where each piece lies, and its checksum."""
    return encoding.add_checksums(packing.pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file()))


def text_form(text: str = "text") -> Column:
    """``long`` for texts of 2,000 characters and more, else ``short``: the domains of the mix."""
    return F.when(F.length(text) >= 2000, "long").otherwise("short")


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents mixed by form, language and source, small sources read up to four times."""
    docs = read_table(spark, sf_dir, "documents").withColumn("domain", text_form())
    levels = ["domain", "lang", "source"]
    counted = saved(encoding.count_tokens(docs, tokenizer_file(), ["doc_id", *levels]), "token-counts")
    mixed = mixing.mix_sources(
        counted,
        F.col("n_tokens"),
        levels,
        weights={"long": 3.0, "short": 1.0, "long/en": 2.0, "short/en": 2.0},
        max_epochs=4,
    )
    return mixed.select("doc_id", "epoch", "n_tokens", "domain", "lang", "source")


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to archives and list the records read back from them."""
    folder = work_folder(spark, "archives")
    warc.write_archives(read_table(spark, sf_dir, "pages"), folder)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return warc.read_archives(spark, folder).select(columns)


def link_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the smallest document it is connected to by similar shingle sets."""
    return ngram_join.link_documents(read_table(spark, sf_dir, "documents"))


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels, by a checksum of the id, is held out."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels").filter(~held_out))
    scored = toxicity.score_documents(docs, model)
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted, "sentences")


def find_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every occurrence of a passage of 50 words and more that several documents have."""
    return repeated_passages.repeated_passages(read_table(spark, sf_dir, "documents"))
