"""Running totals across partitions, and spreading of under-partitioned input."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from clickcast.operators.ordered import running_totals
from clickcast.sources.tables import spread


@pytest.mark.parametrize("partitions", [1, 4, 9])
def test_running_totals_match_prefix_sums(spark, partitions):
    rnd = random.Random(partitions)
    values = rnd.sample(range(10_000), 300)
    rows = [(v, rnd.randint(1, 5)) for v in values]
    df = spark.createDataFrame(rows, "v int, w int")
    got = {r.v: r.running for r in running_totals(df, [F.col("v")], "w", partitions=partitions).collect()}
    total, want = 0, {}
    for v, w in sorted(rows):
        total += w
        want[v] = total
    assert got == want


def test_running_totals_keep_other_columns_apart(spark):
    rows = spark.range(300_000).select(F.xxhash64("id").alias("v"), F.lit(1).alias("w"), F.col("id").cast("string").alias("note"))
    got = running_totals(rows, [F.col("v")], "w", partitions=7)
    checked = got.agg(F.count("*").alias("n"), F.countDistinct("running").alias("different"), F.max("running").alias("most")).first()
    assert tuple(checked) == (300_000, 300_000, 300_000)
    # the order of the totals is that of the values
    assert got.selectExpr("corr(double(v), double(running)) as c").first().c > 0.99


def test_spread_acts_only_when_asked(spark):
    one = spark.range(100).coalesce(1)
    assert spread(one) is one
    assert sorted(r.id for r in spread(one, 5).collect()) == list(range(100))
    assert spread(one, 5).rdd.getNumPartitions() == 5
