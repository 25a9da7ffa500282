"""Raw landing lines: parsing, quarantine, file audits and day windows.

Landing files hold headerless comma-separated connection records, one per
line, under ``.../yyyy/MM/dd/<name>.csv`` by arrival day.  Lines are parsed
against the declared 42-column schema, never an inferred one: fields map by
position, a double-quoted field may hold commas, missing trailing fields are
null, fields past the 42nd are ignored, and a field that does not parse as its
column's type (including integers beyond 32 bits) is null.  A line is
malformed when it has other than 42 fields or a non-empty field fails to parse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.schema import RECORD_COLUMNS, RECORD_FIELDS

# The parser fills the last column only for a line with other than 42 fields.
WRONG_COUNT = "_wrong_count"
RAW_SCHEMA = ", ".join(f"`{name}` string" for name in (*RECORD_COLUMNS, WRONG_COUNT))
DAY_PATTERN = r"(\d{4}/\d{2}/\d{2})"


def clean_line(line: Column | str = "line") -> Column:
    """The line without a trailing carriage return."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(line, "\r$", "")


def folder_day(file_name: Column | str = "file_name") -> Column:
    """The date of the ``yyyy/MM/dd`` folder segment of a landing file name."""
    file_name = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.to_date(F.regexp_extract(file_name, DAY_PATTERN, 1), "yyyy/MM/dd")


def parse_lines(lines: DataFrame, keep=("line_id", "file_name"), line: str = "line") -> DataFrame:
    """Parse non-empty landing lines into typed record columns.

    Returns ``keep`` columns, the 42 record columns and ``malformed``.
    Empty lines (after removing a trailing carriage return) give no row.
    """
    text = clean_line(line)
    staged = lines.select(*keep, text.alias("_line")).where(F.col("_line") != "")
    staged = staged.select(
        *keep,
        F.from_csv(F.col("_line"), RAW_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": WRONG_COUNT}).alias("_raw"),
    )
    # Typed values beside their raw text, then the malformed test over both;
    # three separate projections keep each generated method small.
    staged = staged.select(*keep, F.col(f"_raw.{WRONG_COUNT}").isNotNull().alias(WRONG_COUNT), *[
        c
        for name, kind in RECORD_FIELDS
        for c in (
            [F.col(f"_raw.`{name}`").alias(name)]
            if kind == "string"
            else [
                F.expr(f"try_cast(_raw.`{name}` as {kind})").alias(name),
                F.col(f"_raw.`{name}`").alias(f"_text_{name}"),
            ]
        )
    ])
    bad_field = F.lit(False)
    for name, kind in RECORD_FIELDS:
        if kind != "string":
            text_value = F.col(f"_text_{name}")
            bad_field = bad_field | (text_value.isNotNull() & (text_value != "") & F.col(name).isNull())
        if kind == "double":
            # The cast also takes a type suffix, as in 1.5d, which is no number in a landing file.
            bad_field = bad_field | F.coalesce(text_value.rlike(r"[0-9.][dDfF]\s*$"), F.lit(False))
    malformed = F.col(WRONG_COUNT) | bad_field
    staged = staged.select(*keep, *RECORD_COLUMNS, malformed.alias("malformed"))
    # The typed columns come out of a generator: later filters on them stay
    # above it instead of being pushed down and re-parsing the line per field.
    record = F.struct(*RECORD_COLUMNS, "malformed")
    return staged.select(*keep, F.inline(F.array(record)))


def day_window(base_date: dt.date, days: int) -> list[dt.date]:
    """The ``days`` calendar days before ``base_date``, newest first, excluding it."""
    if days < 1:
        raise ValueError("the day window needs at least one day")
    return [base_date - dt.timedelta(days=i) for i in range(1, days + 1)]


def lines_in_window(
    lines: DataFrame, base_date: dt.date, days: int, lenient: bool = False
) -> DataFrame:
    """Landing lines whose folder day falls in the window before ``base_date``.

    In strict mode a window day without any file is an error; in lenient
    mode it contributes nothing.  Re-delivered files are kept.
    """
    window = day_window(base_date, days)
    selected = lines.where(folder_day("file_name").isin(window))
    if not lenient:
        present = {
            r[0] for r in selected.select(folder_day("file_name").alias("_day")).distinct().collect()
        }
        missing = [d for d in window if d not in present]
        if missing:
            listed = ", ".join(d.strftime("%Y/%m/%d") for d in missing)
            raise FileNotFoundError(f"no landing file for day folder(s) {listed}")
    return selected
