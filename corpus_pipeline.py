"""From raw documents to packed training sequences, in five stages.

Every stage takes all documents that the one before it kept, and its output is
written before the next one starts, so a run can be resumed at any stage and
lost executors cost little.  All stages but the last keep the columns of the
input table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm import encoding, jobs, mixing, ngram_join, packing, quality, repeated_passages
from farpoint.llm.saving import saved
from farpoint.sources.tables import read_table


READ = ("doc_id", "text", "lang", "source")


def set_aside(docs: DataFrame) -> DataFrame:
    """The same rows, with neutral names for columns that no stage reads, so that they can't clash with a result's."""
    return docs.toDF(*(c if c in READ else f"other_{i}" for i, c in enumerate(docs.columns)))


def restore(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows that come from ``set_aside(docs)``, with the columns of ``docs`` again."""
    return kept.select(set_aside(docs).columns).toDF(*docs.columns)


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """Of rows with the same doc_id, the one whose text comes first; rows without an id all stay."""
    repeated = docs.filter("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1").select("doc_id")
    repeated = saved(repeated, "repeated-ids")
    if repeated.isEmpty():
        return docs
    order = F.struct(F.coalesce("text", F.lit("")), "lang", "source")
    first = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min_by(F.struct(*docs.columns), order).alias("_row"))
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(saved(first.select("_row.*"), "repeated-rows"))


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break no quality rule.  Null and empty texts break one; repeated rows are judged alike."""
    judged = quality.apply_rules(quality.add_quality_metrics(set_aside(docs)))
    return restore(judged.filter("kept"), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id, and one row for each id.

    Documents without text are nobody's duplicates.
    """
    single = one_row_per_id(set_aside(docs))
    linked = ngram_join.link_documents(single)
    copies = saved(linked.filter("doc_id != component_id").select("doc_id"), "copies")
    return restore(single.join(copies, "doc_id", "left_anti"), docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long passages that an earlier document already has.

    Null and empty texts stay as they are.  A column ``n_chars`` follows the text.
    """
    known = set_aside(docs)
    shorter = restore(repeated_passages.remove_repeats(known, repeated_passages.repeated_passages(known)), docs)
    return shorter.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else shorter


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Nine tenths of the tokens, taken evenly from all sources of each language.

    Small sources stay whole, so what goes comes from the largest ones.  No
    document is read twice.  Null languages and sources count as values of
    their own; documents without text go.
    """
    known = set_aside(docs)
    counted = saved(encoding.count_tokens(known, jobs.tokenizer_file(), known.columns), "token-counts")
    mixed = mixing.mix_sources(counted, F.col("n_tokens"), ["lang", "source"], {"en": 3.0}, budget_share=0.9)
    return restore(mixed, docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 2,048 tokens: where each document's pieces lie, with checksums of their ids.

    Repeated rows are packed as separate documents, null texts as empty ones.
    """
    return encoding.add_checksums(packing.pack_documents(docs, jobs.tokenizer_file()))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("source mix", balance_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
