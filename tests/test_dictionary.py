"""Dictionaries: ranking against a brute-force ranking, and the lookups."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from clickcast.operators.dictionary import (
    build_dictionaries,
    encode_with_dictionaries,
    rank_by_count,
    value_counts,
)


def _brute_force(pairs):
    """Rank per column by falling count, ties by Java string order (UTF-16 units)."""
    counts = {}
    for column, value in pairs:
        if value is None:
            continue
        counts[(column, value)] = counts.get((column, value), 0) + 1
    out = {}
    for column in {c for c, _ in counts}:
        entries = [(v, n) for (c, v), n in counts.items() if c == column]
        entries.sort(key=lambda e: (-e[1], e[0].encode("utf-16-be")))
        for i, (v, n) in enumerate(entries):
            out[(column, v)] = (n, float(i))
    return out


def _rows(n, seed):
    rnd = random.Random(seed)
    words = ["a", "b", "B", "", " a", "null", "ü", "z", "日本", "\U0001F600", "～", "aa"]
    return [tuple(rnd.choice(words + [None]) for _ in range(2)) for _ in range(n)]


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_rank_matches_brute_force(spark, partitions):
    rows = _rows(400, partitions)
    df = spark.createDataFrame(rows, "x string, y string")
    counts = value_counts(df, ["x", "y"]).checkpoint(eager=True)
    got = {
        (r.column_name, r.value): (r["count"], r["index"])
        for r in rank_by_count(counts, partitions=partitions).collect()
    }
    pairs = [("x", x) for x, _ in rows] + [("y", y) for _, y in rows]
    assert got == _brute_force(pairs)


def test_ties_follow_utf16_order(spark):
    # By code point U+1F600 sorts after U+FF5E; in UTF-16 it starts with the
    # surrogate unit D83D and so sorts before it, as Java compares strings.
    df = spark.createDataFrame([("\U0001F600",), ("～",), ("B",), ("a",), ("",)], "x string")
    d = build_dictionaries(df, ["x"]).orderBy("index").collect()
    assert [r.value for r in d] == ["", "B", "a", "\U0001F600", "～"]


def test_frequency_example(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "c", "c", "", "B"]], "x string")
    d = build_dictionaries(df, ["x"]).orderBy("index").collect()
    assert [r.value for r in d] == ["c", "", "B", "a", "b"]


def _encode_case(spark, broadcast_max_rows):
    data = [("hot",)] * 50 + [("warm",)] * 10 + [(f"rare{i}",) for i in range(20)]
    df = spark.createDataFrame(data, "x string")
    dictionaries = build_dictionaries(df, ["x"])
    encoded = encode_with_dictionaries(
        df, dictionaries, ["x"], broadcast_max_rows=broadcast_max_rows
    )
    return {(r.x, r.xIndex) for r in encoded.collect()}, encoded.count()


def test_large_dictionary_path_agrees_with_broadcast(spark):
    small, n_small = _encode_case(spark, 1_000_000)
    split, n_split = _encode_case(spark, 2)
    assert small == split and n_small == n_split == 80
    assert ("hot", 0.0) in small and ("warm", 1.0) in small


def test_unseen_values(spark):
    train = spark.createDataFrame([("a",), ("a",), ("b",)], "x string")
    dictionaries = build_dictionaries(train, ["x"])
    new = spark.createDataFrame([("a",), ("c",), (None,)], "x string")
    kept = encode_with_dictionaries(new, dictionaries, ["x"], handle_unseen="keep")
    assert sorted((r.x or "", r.xIndex) for r in kept.collect()) == [("", 2.0), ("a", 0.0), ("c", 2.0)]
    meta = kept.schema["xIndex"].metadata["ml_attr"]
    assert meta["type"] == "nominal" and meta["num_vals"] == 3
    with pytest.raises(Exception):
        encode_with_dictionaries(new, dictionaries, ["x"], handle_unseen="error").collect()


def test_large_dictionary_path_keeps_unseen_values(spark):
    train = spark.createDataFrame([("hot",)] * 30 + [("warm",)] * 5 + [(f"rare{i}",) for i in range(10)], "x string")
    dictionaries = build_dictionaries(train, ["x"])
    new = spark.createDataFrame([("hot",), ("rare3",), ("never",), ("never",)], "x string")
    split = encode_with_dictionaries(new, dictionaries, ["x"], handle_unseen="keep", broadcast_max_rows=1)
    whole = encode_with_dictionaries(new, dictionaries, ["x"], handle_unseen="keep")
    assert sorted((r.x, r.xIndex) for r in split.collect()) == sorted((r.x, r.xIndex) for r in whole.collect())
    assert {r.x: r.xIndex for r in split.collect()}["never"] == 12.0


def test_a_million_values_are_ranked_as_a_plain_sort_ranks_them(spark):
    values = spark.range(1_000_000).select(
        F.lit("interests").alias("column_name"), F.hex("id").alias("value"), (F.col("id") % 1000).alias("count")
    )
    ranked = rank_by_count(values, partitions=6).select("value", "index").toPandas()
    plain = values.toPandas().sort_values(["count", "value"], ascending=[False, True]).value.tolist()
    assert ranked.sort_values("index").value.tolist() == plain
    assert ranked["index"].min() == 0 and ranked["index"].is_unique and ranked["index"].max() == 999_999


@pytest.mark.parametrize("broadcast_max_rows", [2, 1000])
def test_long_values_are_told_apart_without_broadcasting_them(spark, broadcast_max_rows):
    """Values around the longest that stand for themselves, a megabyte of text, and one that looks like a digest."""
    long = "x" * 65
    values = ["", "x" * 64, long, "x" * 66, "y" * 1_000_000, "y" * 999_999 + "z", hashlib.sha256(long.encode()).hexdigest()]
    df = spark.createDataFrame([(v,) for n, v in enumerate(values) for _ in range(n + 1)], "x string")
    dictionaries = build_dictionaries(df, ["x"])
    encoded = encode_with_dictionaries(df, dictionaries, ["x"], broadcast_max_rows=broadcast_max_rows)
    found = {(r.x, r.xIndex) for r in encoded.collect()}
    assert found == {(v, float(len(values) - 1 - n)) for n, v in enumerate(values)}
