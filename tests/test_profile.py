"""Reports on repeated keys: which rows count as different, and how the rows are read."""

from __future__ import annotations

from clickcast.operators.profile import repeated_keys

NAN = float("nan")
SCHEMA = "impid string, city string, os string, bidfloor double, label boolean, size array<bigint>"

# Made-up rows for the test: pairs and triples that are equal, or differ in a single respect.
ROWS = [
    ("equal", "a", "b", 1.0, True, [1, 2]), ("equal", "a", "b", 1.0, True, [1, 2]),
    ("null moves", "a", None, 1.0, True, None), ("null moves", None, "a", 1.0, True, None),
    ("all null", None, None, None, None, None), ("all null", None, None, None, None, None),
    ("empty or null", "", None, None, None, None), ("empty or null", None, "", None, None, None),
    ("nan", "a", "b", NAN, None, []), ("nan", "a", "b", NAN, None, []),
    ("zeros", "a", "b", 0.0, None, []), ("zeros", "a", "b", -0.0, None, []),
    ("lists", "a", "b", 1.0, None, [1, None]), ("lists", "a", "b", 1.0, None, [None, 1]), ("lists", "a", "b", 1.0, None, [1]),
    ("list or null", "a", "b", 1.0, None, []), ("list or null", "a", "b", 1.0, None, None),
    ("text moves", "ab", "c", 1.0, None, []), ("text moves", "a", "bc", 1.0, None, []),
    ("two of three", "a", "b", 1.0, False, []), ("two of three", "a", "b", 1.0, True, []), ("two of three", "a", "b", 1.0, True, []),
    ("", "a", "b", 1.0, None, []), ("", "a", "b", 1.0, None, []),
    ("once", "a", "b", 1.0, None, []), ("Once", "a", "b", 1.0, None, []),
    (None, "a", "b", 1.0, None, []), (None, "a", "b", 1.0, None, []),
]
EXPECTED = {
    "equal": (2, 1), "null moves": (2, 2), "all null": (2, 1), "empty or null": (2, 2), "nan": (2, 1), "zeros": (2, 1),
    "lists": (3, 3), "list or null": (2, 2), "text moves": (2, 2), "two of three": (3, 2), "": (2, 1),
}


def test_rows_differ_in_any_value(spark):
    found = repeated_keys(spark.createDataFrame(ROWS, SCHEMA).repartition(5)).collect()
    assert {r.impid: (r.rows, r.distinct_rows) for r in found} == EXPECTED
    assert all(r.conflicting == (r.distinct_rows > 1) for r in found)
    assert len(found) == len(EXPECTED)


def test_no_rows_no_keys(spark):
    assert repeated_keys(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rows_are_read_once_and_not_joined(spark, scratch):
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(scratch)
    plan = repeated_keys(spark.read.parquet(scratch))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
    assert "Join" not in plan
