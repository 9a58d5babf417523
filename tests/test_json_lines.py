"""JSON lines: classification, typed reading with quarantine, inference and kinds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickcast.sources import json_lines
from tests.conftest import tables

# Made-up lines for the test, each showing one case of the line rules.
LINES = [
    ('{"impid":"a","type":"banner","bidfloor":0.5,"label":true,"size":[320,50],"timestamp":10}', "fits"),
    ("{'impid':'b','type':'video'}", "fits"),  # single quotes are accepted
    ('  {"impid":"c","type":0}  ', "fits"),  # blanks around; a number in a text field
    ('{"impid":"d","bidfloor":2}', "fits"),  # an integer bid floor
    ('{"impid":"e","unknown":{"x":1}}', "fits"),  # unknown keys are ignored
    ("{}", "fits"),
    ('{"impid":"f","bidfloor":"1.5"}', "bad"),  # quoted bid floor
    ('{"impid":"g","label":1}', "bad"),  # 0/1 label
    ('{"impid":"h","type":true}', "bad"),  # boolean in a text field
    ('{"impid":"i","timestamp":1.5}', "bad"),  # fractional timestamp
    ('{"impid":"j","size":[1.5]}', "bad"),
    ('{"impid":"k",}', "bad"),  # trailing comma
    ('{"impid":"l"}{"impid":"m"}', "bad"),  # two objects on one line
    ('{"impid":"n"},{"impid":"o"}', "bad"),
    ('{"impid":', "bad"),  # truncated
    ("null", "bad"),
    ("[]", "bad"),
    ('"text"', "bad"),
    ("", "blank"),
    ("   ", "blank"),
    ("\t", "blank"),
]


def _lines(spark):
    return spark.createDataFrame(
        [("s", i + 1, line) for i, (line, _) in enumerate(LINES)], "source string, line_no bigint, line string"
    )


def test_typed_reading_and_quarantine(spark):
    out = json_lines.parse_typed(_lines(spark)).collect()
    got = {r.line_no: ("fits" if r._fits else "bad") for r in out}
    want = {i + 1: kind for i, (_, kind) in enumerate(LINES) if kind != "blank"}
    assert got == want
    by_no = {r.line_no: r for r in out}
    assert by_no[3].type == "0" and by_no[4].bidfloor == 2.0 and by_no[1].size == [320, 50]
    bad = by_no[7]
    assert bad.impid is None and bad._corrupt_record == LINES[6][0]


def test_ingest_counts_every_line(spark, scratch):
    report = json_lines.ingest(_lines(spark), f"{scratch}/typed", f"{scratch}/bad", report_path=f"{scratch}/report")
    kinds = [k for _, k in LINES]
    written = spark.read.parquet(f"{scratch}/report").first()
    assert (written.valid, written.quarantined, written.blank) == (report.valid, report.quarantined, report.blank)
    assert (report.valid, report.quarantined, report.blank) == (
        kinds.count("fits"), kinds.count("bad"), kinds.count("blank")
    )
    bad = spark.read.parquet(f"{scratch}/bad")
    assert set(bad.columns) == {"source", "line_no", "line"}


def test_inferred_scan(spark):
    df = json_lines.infer_and_scan(spark, _lines(spark))
    assert df.columns[0] == "_corrupt_record"
    assert df.columns[1:] == sorted(df.columns[1:])
    types = dict(df.dtypes)
    assert types["bidfloor"] == "string"  # numbers mixed with a quoted value
    assert types["timestamp"] == "double"  # integers mixed with a fraction
    assert types["size"] == "string"  # lists of integers mixed with one of decimals
    assert df.count() == sum(1 for _, k in LINES if k != "blank")
    corrupt = df.filter(F.col("_corrupt_record").isNotNull()).count()
    assert corrupt == 7  # only lines that are not exactly one object


def test_field_kinds(spark):
    kinds = {(r.field, r.kind): r.lines for r in json_lines.field_kinds(_lines(spark)).collect()}
    assert kinds[("bidfloor", "decimal")] == 1
    assert kinds[("bidfloor", "integer")] == 1
    assert kinds[("bidfloor", "string")] == 1
    assert kinds[("label", "integer")] == 1 and kinds[("label", "boolean")] == 1
    assert kinds[("type", "boolean")] == 1 and kinds[("unknown", "object")] == 1


def test_decimal_with_zero_fraction_is_decimal(spark):
    df = spark.createDataFrame([('{"a":1.0,"b":1,"c":-0.0,"d":12345678901234567890}',)], "line string")
    kinds = {r.field: r.kind for r in json_lines.field_kinds(df).collect()}
    assert kinds == {"a": "decimal", "b": "integer", "c": "decimal", "d": "integer"}


def test_valid_plus_quarantined_plus_blank_is_all(spark, scratch):
    lines = spark.read.parquet(f"{tables('odd')}/impression_lines.parquet")
    report = json_lines.ingest(lines, f"{scratch}/typed", f"{scratch}/bad")
    assert report.total == lines.count()


@pytest.mark.parametrize("line", ['{"impid":"a"}] junk', '{"impid":"a"},{"impid":"b"}', '{"bidfloor":NaN}', '{"impid":"a"} "b"'])
def test_more_or_other_than_one_object_is_corrupt(spark, line):
    lines = spark.createDataFrame([("made-up", 1, line)], "source string, line_no long, line string")
    assert json_lines.scan_typed(lines).first()["_corrupt_record"] == line


def test_numbers_in_text_fields_keep_their_spelling(spark):
    """The lines are made up for the test."""
    made_up = ['{"impid":1.50,"city":1e3,"os":"2.50","bidfloor":1.50}', '{"impid":-0.0,"impid":7.0,\n"user":12345678901234567890123}']
    lines = spark.createDataFrame([(i, t) for i, t in enumerate(made_up)], "line_no long, line string")
    typed = {r.line_no: r for r in json_lines.parse_typed(lines).collect()}
    assert (typed[0].impid, typed[0].city, typed[0].os, typed[0].bidfloor) == ("1.50", "1e3", "2.50", 1.5)
    assert (typed[1].impid, typed[1].user, typed[1]._fits, typed[1].line) == ("7.0", "12345678901234567890123", True, made_up[1])
    mixed = spark.createDataFrame([('{"a":1.50,"b":[1,2.5],"c":[1]}',), ('{"a":"x","b":[3],"c":null}',)], "line string")
    read = json_lines.infer_and_scan(spark, mixed)
    assert dict(read.dtypes) == {"_corrupt_record": "string", "a": "string", "b": "string", "c": "array<bigint>"}
    assert {tuple(r) for r in read.select("a", "b").collect()} == {("1.50", "[1,2.5]"), ("x", "[3]")}


def test_repeated_keys_make_one_object(spark):
    lines = spark.createDataFrame([('{"impid":"a","impid":"b","size":[1]}',), ('{"impid":"c"}',)], "line string")
    assert {(r.impid, r._corrupt_record) for r in json_lines.scan_typed(lines).collect()} == {("b", None), ("c", None)}
    assert {(r.impid, r._corrupt_record) for r in json_lines.infer_and_scan(spark, lines).collect()} == {("b", None), ("c", None)}
    assert {(r.field, r.kind, r.lines) for r in json_lines.field_kinds(lines).collect()} == {("impid", "string", 2), ("size", "array", 1)}
