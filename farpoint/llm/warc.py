"""Writing pages to WARC archives and reading archives back.

An archive is a text file of records, so Spark's text writer and reader do the
work.  The reader splits files at the version line that starts each record.
Payloads can hold that line too, so every occurrence is only a candidate: a
task notes where it starts and where its declared length says the next record
must start.  Following those links from the start of the file by pointer
jumping leaves exactly the true records; the other candidates are pieces of
the payload before them and are joined to it again.

Pages with equal payloads are stored once: the page with the largest id keeps
the payload, the others are revisit records that refer to it.

Null pages have an empty payload; null and empty payloads are always stored.
Line breaks in a URL are percent-encoded.  Repeated page ids give repeated
records.  An empty table gives no records.  Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm.saving import saved
from farpoint.session import work_folder

VERSION = "WARC/1.1\r\n"
BLANK = "\r\n\r\n"
RECORD_NAME = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    folder: str,
    least_shared_bytes: int = 1000,
    date: str = "1970-01-01T00:00:00Z",
    records_per_file: int = 50_000,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` of every row to uncompressed archives in a new folder.

    Payloads of at least ``least_shared_bytes`` are shared between equal
    pages.  ``records_per_file`` bounds the offsets that one task links later.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "bytes": F.octet_length("payload")})
    # Written first, so that the planner knows the size of this mostly tiny side of the join.
    shared = work_folder(pages.sparkSession, "shared-payloads")
    (
        rows.filter(F.col("bytes") >= least_shared_bytes)
        .groupBy("digest", "bytes")
        .agg(F.max("page_id").alias("kept_by"), F.count("*").alias("n"))
        .filter("n > 1")
        .select("digest", "bytes", "kept_by")
        .write.parquet(shared)
    )
    told = rows.join(pages.sparkSession.read.parquet(shared), ["digest", "bytes"], "left")
    revisit = F.coalesce(F.col("kept_by") != F.col("page_id"), F.lit(False))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes", F.lit(BLANK)
    )
    content = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit(VERSION + "WARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Record-ID: <{RECORD_NAME}"),
        "page_id",
        F.lit(">\r\nWARC-Target-URI: "),
        url,
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        "digest",
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {SAME_PAYLOAD}\r\nWARC-Refers-To: <{RECORD_NAME}"), "kept_by", F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(content),
        F.lit(BLANK),
        content,
        F.lit(BLANK[:-1]),  # the writer adds the last line feed
    )
    told.select(record.alias("value")).write.options(maxRecordsPerFile=records_per_file).text(folder)


def header(head: Column, name: str) -> Column:
    """A header field's value, or null."""
    return F.nullif(F.regexp_extract(head, rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def record_id(value: Column) -> Column:
    return F.regexp_extract(value, rf"<{RECORD_NAME}(-?\d+)>", 1).try_cast("long")


def link_records(candidates: pd.DataFrame) -> pd.DataFrame:
    """One file's candidates that are no whole record: the record each is a piece of, or -1 for none.

    The first row is what stands before the first version line, normally nothing.
    """
    c = candidates.sort_values(["block", "row"], ignore_index=True)
    step = len(VERSION)
    starts = np.cumsum(c["bytes"].to_numpy()) + step * np.arange(len(c))  # where the next candidate starts
    begins, end = starts[:-1], starts[-1]
    n = len(begins)
    after = begins + step + c["length"].to_numpy()[1:]
    following = np.searchsorted(begins, after)
    linked = (following < n) & (begins[np.minimum(following, n - 1)] == after) if n else np.zeros(0, bool)
    jump = np.append(np.where(linked, following, n), n)
    reached = np.zeros(n + 1, dtype=bool)
    reached[0] = n > 0 and begins[0] == 0
    for _ in range(int(n).bit_length() + 1):
        reached[jump[reached]] = True
        jump = jump[jump]
    true = reached[:n] & (linked | (after == end))
    record = np.append(-1, np.cumsum(true) - 1)
    pieces = np.bincount(record + 1)[record + 1]
    apart = np.where(record < 0, c["bytes"] > 0, pieces > 1)
    return c.assign(record=record).loc[apart, ["file", "block", "row", "record"]]


def parse_records(rows: DataFrame) -> DataFrame:
    """Header fields and payload of whole records in ``value`` (without the version line)."""
    head, heads = (F.substring_index("value", BLANK, i) for i in (1, 2))
    size = F.octet_length(head) + 4 + header(head, "Content-Length").cast("int") - F.octet_length(heads) - 4
    payload = F.substring(F.col("value").cast("binary"), F.octet_length(heads) + 5, size)
    revisit = F.col("record_type") == "revisit"
    return rows.withColumns({
        "record_type": header(head, "WARC-Type"),
        "page_id": record_id(header(head, "WARC-Record-ID")),
        "refers_to": record_id(header(head, "WARC-Refers-To")),
        "url": header(head, "WARC-Target-URI"),
        "payload": payload,
    }).withColumns({
        "payload_bytes": F.when(revisit, header(F.substring_index(heads, BLANK, -1), "Content-Length").cast("long")).otherwise(F.octet_length("payload")),
        "payload_digest": F.when(revisit, F.substring_index(header(head, "WARC-Payload-Digest"), ":", -1)).otherwise(F.sha1("payload")),
    }).drop("value")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record: type, page_id, refers_to, url, payload and the payload's size and SHA-1.

    A revisit has no payload of its own; its size and digest are those its
    headers state.  Columns that aren't used are never moved between tasks.
    """
    place = ["file", "block", "row"]
    candidates = spark.read.text(folder, lineSep=VERSION).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    head = F.substring_index("value", BLANK, 1)
    length = F.octet_length(head) + 8 + F.coalesce(header(head, "Content-Length").try_cast("long"), F.lit(0))
    # Few candidates are anything but whole records.  Saved, their number is known, and the texts of
    # all others stay where they are read.
    apart = saved(
        candidates.select(*place, F.octet_length("value").cast("long").alias("bytes"), length.alias("length"))
        .groupBy("file")
        .applyInPandas(link_records, "file string, block long, row long, record long"),
        "record-pieces",
    )
    whole = parse_records(candidates.filter("value != ''").join(apart, place, "left_anti"))
    split = (
        candidates.join(apart.filter("record >= 0"), place)
        .groupBy("file", "record")
        .agg(F.sort_array(F.collect_list(F.struct("block", "row", "value"))).alias("parts"))
        .select(F.array_join(F.transform("parts", lambda p: p["value"]), VERSION).alias("value"))
    )
    columns = ["record_type", "page_id", "refers_to", "url", "payload", "payload_bytes", "payload_digest"]
    return whole.select(columns).unionByName(parse_records(split).select(columns))
