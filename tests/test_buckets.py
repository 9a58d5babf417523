"""Quantile cuts and buckets: examples, the rank law, and the exact median."""

from __future__ import annotations

import math

import pytest

from clickcast import jobs
from clickcast.functions.cleaning import clean_impressions
from clickcast.operators.buckets import bucket_of, exact_median_cut, quantile_cuts
from tests.conftest import tables


def _values(spark, values):
    return spark.createDataFrame([(v,) for v in values], "b double")


def test_two_buckets_examples(spark):
    df = _values(spark, [1.0, 2.0, 3.0, 4.0])
    cuts = quantile_cuts(df, "b", 2)
    assert cuts == [2.0]
    assert [r[0] for r in df.select(bucket_of("b", cuts)).collect()] == [0.0, 1.0, 1.0, 1.0]


def test_value_equal_to_cut_goes_up(spark):
    df = _values(spark, [0.0, 0.0, 0.0, 5.0])
    cuts = quantile_cuts(df, "b", 2)
    assert cuts == [0.0]
    assert {r[0] for r in df.select(bucket_of("b", cuts)).collect()} == {1.0}


def test_null_stays_null(spark):
    df = _values(spark, [None, 1.0])
    assert df.select(bucket_of("b", [1.0])).collect()[0][0] is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cut_rank_law(spark, scale):
    """The cut occurs in the data and its rank is within 0.001*n + 1 of n/2."""
    cleaned = clean_impressions(spark.read.parquet(f"{tables(scale)}/impressions.parquet"))
    values = sorted(r.bidfloor for r in cleaned.select("bidfloor").collect())
    n = len(values)
    (cut,) = quantile_cuts(cleaned, "bidfloor", 2)
    assert cut in values
    low = sum(1 for v in values if v < cut) + 1
    high = sum(1 for v in values if v <= cut)
    slack = 0.001 * n + 1
    assert low - slack <= n / 2 <= high + slack


def test_deciles_are_monotone(spark):
    df = jobs.bidfloor_deciles(spark, tables("sf0.01"))
    rows = sorted((r.bidfloor, r.bucket) for r in df.collect())
    buckets = [b for _, b in rows]
    assert buckets == sorted(buckets)
    by_value = {}
    for v, b in rows:
        by_value.setdefault(v, set()).add(b)
    assert all(len(s) == 1 for s in by_value.values())


@pytest.mark.parametrize("values", [[3.0], [1.0, 2.0], [5.0, 1.0, 1.0, 2.0, 9.0], [2.0] * 7 + [1.0]])
def test_exact_median_brute_force(spark, values):
    row = exact_median_cut(_values(spark, values), "b").first()
    ordered = sorted(values)
    k = math.ceil(len(values) / 2)
    cut = ordered[k - 1]
    assert (row.n, row.cut, row.below, row.at_or_above) == (
        len(values), cut, sum(v < cut for v in values), sum(v >= cut for v in values)
    )
