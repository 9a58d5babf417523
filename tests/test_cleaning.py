"""Cleaning expressions on small hand-built rows, odd ones included."""

from __future__ import annotations

import math

import pytest

from clickcast.functions.cleaning import clean_impressions, filled_number, first_free_interest
from clickcast.functions.encoding import boolean_as_number, prediction_as_boolean

# (interests, expected token): each row shows one rule of the token choice.
TOKEN_CASES = [
    (None, "null"),  # missing counts as the marker
    ("null", "null"),  # the marker itself
    ("IAB1,IAB2-3", "null"),  # every token is a category code
    ("IAB1,sport,news", "sport"),  # first free token wins
    ("sport,IAB1", "sport"),
    ("null,sport", "sport"),  # a 'null' token is passed over
    ("iab1,x", "iab1"),  # the prefix test is case-sensitive
    ("IABC,x", "x"),  # only the prefix is tested
    ("IAB1, IAB2", " IAB2"),  # nothing is trimmed
    ("", ""),  # one empty token
    (",", "null"),  # no tokens remain
    ("IAB1,", "null"),  # trailing empty token dropped
    ("IAB1,,x", ""),  # inner empty token kept
    (",x", ""),  # leading empty token kept
    ("música,IAB2", "música"),
    ("a.b,c", "a.b"),
]


def test_first_free_interest(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(TOKEN_CASES)], "i int, interests string")
    got = {r.i: r.t for r in df.select("i", first_free_interest("interests").alias("t")).collect()}
    assert got == {i: want for i, (_, want) in enumerate(TOKEN_CASES)}


def test_first_free_interest_matches_a_plain_python_reading(spark):
    """Brute force: Java-style split (trailing empties dropped), first free token."""

    def expected(text):
        text = "null" if text is None else text
        tokens = text.split(",")
        while tokens and tokens[-1] == "" and len(tokens) > 1:
            tokens.pop()
        if text != "" and all(t == "" for t in tokens):
            return "null"
        for t in tokens:
            if not t.startswith("IAB") and t != "null":
                return t
        return "null"

    samples = ["a", "a,", "a,,", ",,a,,", "IAB,IAB", "null,null,x", " ,x", "x, ", "IAB1-2,y,z", ",,,"]
    df = spark.createDataFrame([(s,) for s in samples], "interests string")
    rows = df.select("interests", first_free_interest("interests").alias("t")).collect()
    assert {r.interests: r.t for r in rows} == {s: expected(s) for s in samples}


def test_filled_number(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (1.0,), (-1.0,), (0.0,), (1e9,)], "b double")
    got = [r.b for r in df.select(filled_number("b").alias("b")).collect()]
    assert got == [0.0, 0.0, 1.0, -1.0, 0.0, 1e9]


def test_boolean_round_trip(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "label boolean")
    rows = df.select(boolean_as_number("label").alias("n")).select(
        "n", prediction_as_boolean("n").alias("b")
    ).collect()
    assert [(r.n, r.b) for r in rows] == [(1.0, True), (0.0, False), (None, None)]


def test_prediction_decoding_is_exact(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (0.999,), (2.0,), (None,)], "p double")
    assert [r.b for r in df.select(prediction_as_boolean("p").alias("b")).collect()] == [
        True, False, False, False, None,
    ]


def test_clean_impressions_fills_and_keeps_the_rest(spark):
    rows = [
        ("i1", None, None, None, None, None, None, None),
        ("i2", "", " android", "Banner", "IAB1,sport", "p", float("nan"), True),
        ("i2", "", " android", "Banner", "IAB1,sport", "p", float("nan"), True),  # repeated row
    ]
    df = spark.createDataFrame(
        rows, "impid string, exchange string, os string, type string, interests string, publisher string, bidfloor double, label boolean"
    )
    out = clean_impressions(df).orderBy("impid").collect()
    assert len(out) == 3
    first = out[0]
    assert (first.exchange, first.os, first.type, first.interests, first.publisher, first.bidfloor) == (
        "null", "null", "null", "null", "null", 0.0,
    )
    assert first.label is None
    second = out[1]
    assert (second.exchange, second.os, second.type, second.interests) == ("", " android", "Banner", "sport")
    assert second.bidfloor == 0.0 and not math.isnan(second.bidfloor)


def test_cleaning_twice_is_cleaning_once(spark):
    from tests.conftest import tables

    df = spark.read.parquet(f"{tables('odd')}/impressions.parquet")
    once = clean_impressions(df)
    twice = clean_impressions(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


@pytest.mark.parametrize("value", ["IAB", "IAB-1", "IAB1"])
def test_category_codes_alone_give_the_marker(spark, value):
    df = spark.createDataFrame([(value,)], "interests string")
    assert df.select(first_free_interest("interests")).first()[0] == "null"
