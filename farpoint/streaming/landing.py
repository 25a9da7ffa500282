"""Streaming ingest of landing lines into the typed connection table.

Each micro-batch of newly arrived line files is parsed like a batch ingest;
typed rows and malformed lines go to their own tables.  The file source's
checkpoint records which files were processed, and each batch writes under
its own ``batch_id=N`` folder: a batch replayed after a failure finds its
finished output and skips it, and readers pass over unfinished output, so no
line is ingested twice across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farpoint.schema import RECORD_COLUMNS
from farpoint.sources.landing import parse_lines
from farpoint.streaming.detection import read_batches, write_batch_once


def start_landing_ingest(
    lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Parse a stream of landing lines (line_id, file_name, line) into typed and quarantine tables."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch, keep=("line_id", "file_name", "line")).persist()
        try:
            write_batch_once(
                parsed.select("line_id", "file_name", *RECORD_COLUMNS), f"{sink}/typed/batch_id={batch_id}"
            )
            write_batch_once(
                parsed.where("malformed").select("line_id", "file_name", "line"),
                f"{sink}/quarantine/batch_id={batch_id}",
            )
        finally:
            parsed.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(ingest)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ingested(spark: SparkSession, sink: str) -> DataFrame:
    """The typed rows ingested so far."""
    return read_batches(spark, f"{sink}/typed").select("line_id", "file_name", *RECORD_COLUMNS)


def read_quarantined(spark: SparkSession, sink: str) -> DataFrame:
    """The malformed lines quarantined so far."""
    return read_batches(spark, f"{sink}/quarantine").select("line_id", "file_name", "line")
