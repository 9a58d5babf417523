"""Six hand-checkable impressions from JSON lines through preparation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickcast.operators.forest import train_forest
from clickcast.plans import click_job
from clickcast.sources import json_lines, storage

# Made-up impressions for the test: missing keys, explicit nulls, frequency
# ties, case variants and a bid floor equal to the cut.
LINES = [
    '{"impid":"i1","type":"banner","exchange":"exA","os":"android","interests":"IAB1,sport","bidfloor":0.5,'
    '"label":false,"appOrSite":"app","city":"city1","media":"m1","network":"net1","publisher":"pub1",'
    '"size":[320,50],"timestamp":1704067200,"user":"u1"}',
    '{"impid":"i2","type":"banner","exchange":"exA","os":"android","interests":"IAB1,IAB2-3","bidfloor":1.0,"label":false}',
    '{"impid":"i3","type":"video","exchange":"exB","os":"ios","interests":"null,news","bidfloor":2.0,"label":true}',
    '{"impid":"i4","type":"video","exchange":"exA","os":"iOS","interests":"sport,news","bidfloor":4.0,"label":true}',
    '{"impid":"i5","type":"banner","exchange":null,"os":"android","interests":"","bidfloor":null,"label":false}',
    '{"impid":"i6","exchange":"exB","bidfloor":3.0,"label":false}',
]

# impid: interests, bidfloor, typeIndex, exchangeIndex, osIndex, interestsIndex, labelIndex, bidfloorIndex
EXPECTED = {
    "i1": ("sport", 0.5, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0),
    "i2": ("null", 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0),
    "i3": ("news", 2.0, 1.0, 1.0, 2.0, 3.0, 1.0, 1.0),
    "i4": ("sport", 4.0, 1.0, 0.0, 1.0, 1.0, 1.0, 1.0),
    "i5": ("", 0.0, 0.0, 2.0, 0.0, 2.0, 0.0, 0.0),
    "i6": ("null", 3.0, 2.0, 1.0, 3.0, 0.0, 0.0, 1.0),
}


def test_prepared_values(spark):
    work = storage.scratch_dir(spark, "six")
    lines = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(LINES)], "source string, line_no bigint, line string")
    report = json_lines.ingest(lines, f"{work}/typed", f"{work}/bad")
    assert (report.valid, report.quarantined, report.blank) == (6, 0, 0)
    typed = spark.read.parquet(f"{work}/typed").drop("source", "line_no")
    prepared = click_job.prepare(spark, typed, f"{work}/job")
    assert prepared.bidfloor_cut == 1.0
    rows = prepared.table(spark).collect()
    got = {
        r.impid: (r.interests, r.bidfloor, r.typeIndex, r.exchangeIndex, r.osIndex, r.interestsIndex, r.labelIndex, r.bidfloorIndex)
        for r in rows
    }
    assert got == EXPECTED
    assert {r.impid: list(r.features) for r in rows}["i3"] == [1.0, 1.0, 2.0, 3.0]


def test_training_needs_a_label(spark):
    rows = spark.createDataFrame([("x", None)], "impid string, label boolean")
    work = storage.scratch_dir(spark, "nolabel")
    full = rows.select(
        "impid", F.lit(None).cast("string").alias("appOrSite"), F.lit(1.0).alias("bidfloor"),
        F.lit(None).cast("string").alias("city"), F.lit("e").alias("exchange"), F.lit("x").alias("interests"),
        "label", F.lit(None).cast("string").alias("media"), F.lit(None).cast("string").alias("network"),
        F.lit("o").alias("os"), F.lit(None).cast("string").alias("publisher"),
        F.lit(None).cast("array<bigint>").alias("size"), F.lit(None).cast("bigint").alias("timestamp"),
        F.lit("t").alias("type"), F.lit(None).cast("string").alias("user"),
    )
    prepared = click_job.prepare(spark, full, work)
    with pytest.raises(Exception):
        train_forest(prepared.table(spark))
