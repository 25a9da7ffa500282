"""Token ids of a text collection as Parquet files made for selective reads.

One row holds one document: its id, its position in the whole token stream,
its length, its token ids as a list column and any metadata columns.  Files
follow document order.  Ids are dictionary-encoded (delta-encoded where a
page's dictionary grows too large), row groups and pages are kept small, and
Parquet's page indexes let a reader fetch a few documents, or only lengths
and metadata, without reading the other pages.

Null and empty texts give a row with just the end id.  Rows with the same
document id are all kept, ordered by text.  An empty table gives no rows.
Input columns that are not asked for are ignored, so their names can't clash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farpoint.llm.encoding import append_end, encoder_for, tokenizer_definition
from farpoint.llm.ragged import offsets_of
from farpoint.llm.saving import saved

FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
}
SCHEMA = "doc_id long, part int, part_start long, n_tokens long, tokens array<int>"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int = 0,
    metadata: Sequence[str] = (),
    row_group_bytes: int = 32 << 20,
    page_rows: int = 200,
) -> None:
    """Encode ``text`` of every row and write the files to ``folder``, which must be new.

    Texts are range-partitioned by ``doc_id`` before they are encoded, so
    each is encoded once and files hold consecutive ids.  A task numbers the
    tokens of its own part; ``read_token_files`` adds the parts before it.
    """
    definition = tokenizer_definition(docs.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, total = encoder_for(definition), TaskContext.get().partitionId(), 0
        for batch in batches:
            lengths, ids = append_end(*encoder.encode(batch.column(1)), end_id)
            bounds = offsets_of(lengths)
            tokens = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.view("int32")))
            columns = [
                batch.column(0),
                pa.array([part] * len(batch), pa.int32()),
                pa.array(bounds[:-1] + total),
                pa.array(lengths),
                tokens,
                *batch.columns[2:],
            ]
            total += int(bounds[-1])
            names = ["doc_id", "part", "part_start", "n_tokens", "tokens", "meta"]
            yield pa.RecordBatch.from_arrays(columns, names[: len(columns)])

    meta = [F.struct(*metadata).alias("meta")] if metadata else []
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *meta)
    schema = SCHEMA + "".join(f", {f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[2:])
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    sizes = {"parquet.block.size": row_group_bytes, "parquet.page.row.count.limit": page_rows}
    ordered.mapInArrow(encode, schema).write.options(**FILE_OPTIONS, **sizes).parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files' rows with ``start``, the number of ids in all documents before each one.

    Filters on ``doc_id`` and column selections reach the Parquet scan.  The
    sizes of the parts come from a scan of two number columns and are summed
    in one task, one row for each written file.
    """
    rows = spark.read.parquet(folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        rows.groupBy("part")
        .agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("size"))
        .select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_base"))
    )
    start = (F.col("part_base") + F.col("part_start")).alias("start")
    kept = [c for c in rows.columns if c not in ("doc_id", "part", "part_start")]
    return rows.join(saved(parts, "token-parts"), "part").select("doc_id", start, *kept)
