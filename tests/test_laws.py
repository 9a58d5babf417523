"""Laws of the jobs whose exact values depend on the forest or on sketches."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from clickcast import jobs
from tests.conftest import tables

FOLDER = "sf0.01"


def test_vote_sums(spark):
    df = jobs.forest_score(spark, tables(FOLDER))
    bad = df.filter(
        (F.abs(F.col("raw_false") + F.col("raw_true") - F.lit(10.0)) > 1e-9)
        | (F.abs(F.col("probability_true") - F.col("raw_true") / 10.0) > 1e-12)
        | ((F.col("raw_true") > F.col("raw_false")) != (F.col("prediction") == 1.0))
    )
    assert bad.count() == 0


def test_loaded_model_scores_alike(spark):
    df = jobs.model_load(spark, tables(FOLDER))
    assert df.filter(F.col("click_probability") != F.col("probability_before")).count() == 0
    assert df.filter(F.col("prediction") != F.col("prediction_before")).count() == 0
    assert df.filter((F.col("click_probability") > 0.5) != (F.col("prediction") == 1.0)).count() == 0


def test_model_save_replaces(spark):
    row = jobs.model_save(spark, tables(FOLDER)).first()
    assert (row.num_trees, row.num_features, row.num_classes, row.same_scores) == (10, 4, 2, True)


def test_stored_model_summary(spark):
    row = jobs.train_click_forest(spark, tables(FOLDER)).first()
    labelled = spark.read.parquet(f"{tables(FOLDER)}/impressions.parquet").filter("label IS NOT NULL").count()
    assert (row.num_trees, row.num_features, row.num_classes, row.training_rows) == (10, 4, 2, labelled)
    assert 1 <= row.max_depth <= 5


def test_boundaries_shape(spark):
    rows = sorted(jobs.quantile_boundaries(spark, tables(FOLDER)).collect())
    assert [r.split_index for r in rows] == [0, 1, 2]
    assert rows[0].cut == -math.inf and rows[2].cut == math.inf and math.isfinite(rows[1].cut)


@pytest.mark.parametrize("job", [jobs.training_accuracy])
def test_training_accuracy_law(spark, job):
    row = job(spark, tables(FOLDER)).first()
    assert row.accuracy >= row.majority_share
    assert row.agree <= row.labelled_rows <= row.rows_scored


def test_confusion_sums(spark):
    rows = jobs.confusion_counts(spark, tables(FOLDER)).collect()
    impressions = spark.read.parquet(f"{tables(FOLDER)}/impressions.parquet")
    assert sum(r.rows for r in rows) == impressions.count()
    for given in (True, False):
        assert sum(r.rows for r in rows if r.given_label is given) == impressions.filter(F.col("label") == given).count()
    assert all(r.predicted_label is not None for r in rows)


def test_forest_nodes(spark):
    nodes = jobs.forest_structure(spark, tables(FOLDER))
    trees = nodes.select("tree_id").distinct().count()
    assert trees == 10
    leaves = nodes.filter("is_leaf")
    assert leaves.filter(F.col("split_feature").isNotNull()).count() == 0
    inner = nodes.filter("NOT is_leaf")
    assert inner.filter(F.size("left_values") < 1).count() == 0
