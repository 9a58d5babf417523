"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from clickcast.functions.cleaning import clean_impressions
from clickcast.operators.dictionary import build_dictionaries, dictionary_sizes, value_counts
from clickcast.plans import click_job
from clickcast.schema import FEATURE_COLUMNS, IMPRESSION_COLUMNS
from tests.conftest import tables


def _plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    return text.getvalue()


def _impressions(spark):
    return spark.read.parquet(f"{tables('sf0.001')}/impressions.parquet")


def test_counting_reads_four_columns_and_combines_before_the_shuffle(spark):
    plan = _plan(value_counts(clean_impressions(_impressions(spark))))
    assert "ReadSchema: struct<exchange:string,interests:string,os:string,type:string>" in plan
    assert "partial_count" in plan


def test_encoding_broadcasts_small_dictionaries(spark, scratch):
    cleaned = clean_impressions(_impressions(spark).select(*IMPRESSION_COLUMNS))
    build_dictionaries(cleaned).write.parquet(scratch)
    dictionaries = spark.read.parquet(scratch)
    encoded = click_job.encode_features(cleaned, dictionaries, dictionary_sizes(dictionaries), None)
    plan = _plan(encoded)
    assert plan.count("BroadcastHashJoin LeftOuter") == len(FEATURE_COLUMNS)
    assert "SortMergeJoin" not in plan
