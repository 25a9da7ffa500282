"""Archives written and read back, with payloads that hold record headers themselves."""

import hashlib

from farpoint.llm import jobs
from farpoint.llm.warc import VERSION, read_archives, write_archives

# A made-up payload that looks like records of its own.
FAKE = f"a{VERSION}Content-Length: 3\r\n\r\nabc\r\n\r\n{VERSION}WARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n{VERSION}"


def expected(pages, least=1000):
    latest = {}
    for i, html in pages:
        if len((html or "").encode()) >= least:
            latest[html] = max(latest.get(html, i), i)
    out = set()
    for i, html in pages:
        raw = (html or "").encode()
        kept = latest.get(html, i)
        out.add((i, len(raw), hashlib.sha1(raw).hexdigest(), "response" if kept == i else "revisit", None if kept == i else kept))
    return out


COLUMNS = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]


def test_magic_inside_payloads(spark, scratch):
    bodies = [None, "", "x", FAKE, FAKE * 40, "é" * 600, "é" * 600, "é" * 600, "plain\r\n\r\n", VERSION, VERSION * 3, "a" * 999, "a" * 999, "\r\n\r\n" + FAKE]
    pages = list(enumerate(bodies))
    rows = [(i, "http://x/\r\nWARC-Type: fake" if i % 2 else None, b, "extra") for i, b in pages]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, payload string").coalesce(2)
    write_archives(df, scratch)
    for split in ("128m", "300b"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            back = read_archives(spark, scratch)
            assert {tuple(r) for r in back.select(COLUMNS).collect()} == expected(pages)
            stored = {r.page_id: bytes(r.payload).decode() for r in back.collect() if r.record_type == "response"}
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert all(text == (bodies[i] or "") for i, text in stored.items())


def test_stored_pages(spark, small):
    pages = [(r.page_id, r.html) for r in spark.read.parquet(f"{small}/pages.parquet").collect()]
    found = jobs.archive_pages(spark, small).collect()
    assert len(found) == len(pages) and {tuple(r) for r in found} == expected(pages)


def test_no_pages(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch)
    assert read_archives(spark, scratch).count() == 0
