"""Landing-line parsing, file audits and day windows."""

import datetime as dt

import pytest

from farpoint.plans.landing import audit_files, daily_window_detect, trailing_days_scan
from farpoint.schema import RECORD_COLUMNS, RECORD_FIELDS
from farpoint.sources.files import read_day_folders, read_records_csv
from farpoint.sources.landing import parse_lines

GOOD = "0,tcp,http,SF,215,45076,0,0,0,0,0,1,0,0,0,0,0,0,0,0,0,0,1,1,0.00,0.00,0.00,0.00,1.00,0.00,0.00,0,0,0.00,0.00,0.00,0.00,0.00,0.00,0.00,0.00,normal."


def fields(line):
    return line.split(",")


def test_parse_maps_fields_and_marks_malformed_lines(spark):
    # Deliberately corrupted lines, made up for the test.
    bad_int = ",".join(["x"] + fields(GOOD)[1:])
    big_int = ",".join(["3000000000"] + fields(GOOD)[1:])
    short = ",".join(fields(GOOD)[:10])
    extra = GOOD + ",extra"
    quoted = ",".join(fields(GOOD)[:2] + ['"ht,tp"'] + fields(GOOD)[3:])
    nan_rate = ",".join(fields(GOOD)[:24] + ["NaN"] + fields(GOOD)[25:])
    lines = [GOOD, bad_int, big_int, short, extra, quoted, nan_rate, GOOD + "\r", "", "\r"]
    df = spark.createDataFrame([(i, "f", l) for i, l in enumerate(lines)], "line_id long, file_name string, line string")
    rows = {r["line_id"]: r for r in parse_lines(df).collect()}
    assert set(rows) == set(range(8))  # empty lines give no row
    assert not rows[0]["malformed"] and rows[0]["label"] == "normal."
    assert rows[1]["malformed"] and rows[1]["duration"] is None and rows[1]["service"] == "http"
    assert rows[2]["malformed"] and rows[2]["duration"] is None
    assert rows[3]["malformed"] and rows[3]["hot"] == 0 and rows[3]["label"] is None
    assert rows[4]["malformed"] and rows[4]["label"] == "normal."
    assert not rows[5]["malformed"] and rows[5]["service"] == "ht,tp"
    assert not rows[6]["malformed"] and rows[6]["serror_rate"] != rows[6]["serror_rate"]
    assert not rows[7]["malformed"] and rows[7]["label"] == "normal."


def test_declared_schema_csv_read(spark, tmp_path):
    path = tmp_path / "records.csv"
    # A good record and one with a corrupted first field, made up for the test.
    path.write_text(GOOD + "\n" + ",".join(["y"] + fields(GOOD)[1:]) + "\n")
    rows = read_records_csv(spark, str(path)).collect()
    assert [r["duration"] for r in rows] == [0, None]
    assert rows[0]["label"] == "normal." and len(rows[0]) == len(RECORD_COLUMNS)


def test_audit_finds_repeated_files_and_counts(spark):
    # File names and lines made up for the test.
    made_up = [("d/2024/03/01/a.csv", ["1", "2", ""]), ("d/2024/03/01/a-retry.csv", ["1", "2", ""]),
               ("d/2024/03/02/b.csv", ["2", "1", ""]), ("d/2024/03/04/c.csv", [GOOD, "junk"])]
    rows = [(f, n + 1, l) for f, lines in made_up for n, l in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    audit = {r["file_name"]: r for r in audit_files(df).collect()}
    assert audit["d/2024/03/01/a.csv"]["duplicate_of"] == "d/2024/03/01/a-retry.csv"
    assert audit["d/2024/03/01/a-retry.csv"]["duplicate_of"] == "d/2024/03/01/a.csv"
    assert audit["d/2024/03/02/b.csv"]["duplicate_of"] is None  # same lines, other order
    c = audit["d/2024/03/04/c.csv"]
    assert (c["lines"], c["empty_lines"], c["malformed_lines"], c["good_lines"]) == (2, 0, 1, 1)
    assert audit["d/2024/03/01/a.csv"]["empty_lines"] == 1
    assert c["day"] == dt.date(2024, 3, 4)


def test_trailing_days_strict_and_lenient(spark, medium):
    rows = trailing_days_scan(spark, medium, dt.date(2024, 3, 10), 3).collect()
    days = {r["file_name"].split("/")[4] for r in rows}
    assert days == {"07", "08", "09"}
    with pytest.raises(FileNotFoundError, match="2024/03/17"):
        trailing_days_scan(spark, medium, dt.date(2024, 3, 19), 3)
    lenient = trailing_days_scan(spark, medium, dt.date(2024, 3, 19), 3, lenient=True).collect()
    assert {r["file_name"].split("/")[4] for r in lenient} == {"16", "18"}
    with pytest.raises(ValueError):
        trailing_days_scan(spark, medium, dt.date(2024, 3, 19), 0)


def test_day_folders_on_disk(spark, scratch):
    for day in range(27, 32):
        date = dt.date(2024, 2, 27) + dt.timedelta(days=day - 27)
        spark.createDataFrame([(day, date)], "id int, day date").write.parquet(f"{scratch}/{date:%Y/%m/%d}")
    base = dt.date(2024, 3, 2)
    assert [r["id"] for r in read_day_folders(spark, scratch, base, 1).collect()] == [30]  # 2024-03-01
    assert sorted(r["id"] for r in read_day_folders(spark, scratch, base, 3).collect()) == [28, 29, 30]
    with pytest.raises(Exception):
        read_day_folders(spark, scratch, base, 5).collect()
    assert read_day_folders(spark, scratch, base, 5, lenient=True).count() == 4


def test_window_detection_flags_only_complete_rows_above_threshold(spark, medium):
    rows = daily_window_detect(spark, medium).collect()
    assert all(r["dist"] > r["threshold"] for r in rows)


def python_parse(line):
    """Parse one landing line with the csv module and Python's own number parsing."""
    import csv
    import math

    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return None
    fields = next(csv.reader([text]))
    row, malformed = [], len(fields) != len(RECORD_COLUMNS)
    for position, (name, kind) in enumerate(RECORD_FIELDS):
        raw = fields[position] if position < len(fields) else None
        if raw is None or raw == "":
            row.append(None)
            continue
        if kind == "string":
            row.append(raw)
            continue
        try:
            value = int(raw) if kind == "int" else float(raw)
            if kind == "int" and not -(2**31) <= value < 2**31:
                raise ValueError(raw)
            if kind == "double" and math.isinf(value):
                raise ValueError(raw)
        except ValueError:
            value, malformed = None, True
        row.append(value)
    return row, malformed


def test_ingest_matches_a_plain_python_parser(spark, medium):
    from farpoint.plans.landing import ingest_connection_files, landing_file_audit

    lines = spark.read.parquet(f"{medium}/conn_lines.parquet").collect()
    expected = {r["line_id"]: python_parse(r["line"]) for r in lines}
    expected = {k: v for k, v in expected.items() if v is not None}
    got = {r["line_id"]: r for r in ingest_connection_files(spark, medium).collect()}
    assert got.keys() == expected.keys()
    for line_id, (values, _) in expected.items():
        row = got[line_id]
        for name, value in zip(RECORD_COLUMNS, values):
            actual = row[name]
            if isinstance(value, float) and value != value:
                assert actual != actual
            else:
                assert actual == value, (line_id, name, actual, value)
    malformed = {}
    for r in lines:
        parsed = python_parse(r["line"])
        if parsed and parsed[1]:
            malformed[r["file_name"]] = malformed.get(r["file_name"], 0) + 1
    audit = {r["file_name"]: r["malformed_lines"] for r in landing_file_audit(spark, medium).collect()}
    assert audit == {name: malformed.get(name, 0) for name in audit}


def test_number_with_type_suffix_is_malformed(spark):
    from farpoint.schema import RECORD_FIELDS
    from farpoint.sources.landing import parse_lines

    def line(rate):
        return ",".join("x" if kind == "string" else "1" if kind != "double" else rate for _, kind in RECORD_FIELDS)

    rows = [(1, "f", line("1.5")), (2, "f", line("1.5d")), (3, "f", line("2F")), (4, "f", line("NaN"))]
    parsed = parse_lines(spark.createDataFrame(rows, "line_id long, file_name string, line string"))
    assert {r.line_id for r in parsed.collect() if r.malformed} == {2, 3}


def test_stray_quotes_hide_no_fields(spark):
    # Made-up damage: single quotes inside two fields, with commas between them.
    fields = ["0"] * len(RECORD_COLUMNS)
    fields[1:4], fields[-1] = ["tcp", 'ht"tp', 'S"F'], "normal."
    rows = [(1, "f", ",".join(fields)), (2, "f", ",".join(fields[:-1])), (3, "f", ",".join([*fields, "9"]))]
    parsed = {r.line_id: r for r in parse_lines(spark.createDataFrame(rows, "line_id long, file_name string, line string")).collect()}
    assert [parsed[i].malformed for i in (1, 2, 3)] == [False, True, True]
    assert (parsed[1].service, parsed[1].flag, parsed[1].label) == ('ht"tp', 'S"F', "normal.")
