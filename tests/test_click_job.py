"""The click job end to end on the test tables, checked by its laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickcast import jobs
from clickcast.functions.cleaning import clean_impressions
from clickcast.operators.forest import scored, train_forest, tree_summary
from clickcast.plans import click_job, evaluation, requests
from clickcast.schema import FEATURE_COLUMNS, RESULT_COLUMNS
from clickcast.sources import model_store, storage
from tests.conftest import tables

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def job(spark):
    impressions = spark.read.parquet(f"{tables(SCALE)}/impressions.parquet")
    output = storage.scratch_dir(spark, "job-output")
    return click_job.run_click_prediction(spark, impressions, output), impressions


def test_one_row_per_input_row(spark, job):
    run, impressions = job
    result = run.result(spark)
    assert result.columns == list(RESULT_COLUMNS)
    assert result.count() == impressions.count()
    assert result.filter(F.col("label").isNull()).count() == 0
    assert len(storage.data_files(spark, run.output)) == 1


def test_equal_features_equal_labels(spark, job):
    run, _ = job
    per_combo = run.result(spark).groupBy(*FEATURE_COLUMNS).agg(F.countDistinct("label").alias("n"))
    assert per_combo.filter(F.col("n") > 1).count() == 0


def test_result_carries_cleaned_values(spark, job):
    run, impressions = job
    cleaned = clean_impressions(impressions).select(*RESULT_COLUMNS[1:])
    result = run.result(spark).select(*RESULT_COLUMNS[1:])
    assert cleaned.exceptAll(result).count() == 0 and result.exceptAll(cleaned).count() == 0


def test_accuracy_at_least_majority(spark, job):
    run, _ = job
    rows = click_job.score_prepared(spark, run.prepared.table(spark), run.model_location)
    fit = evaluation.training_fit(rows).first()
    assert fit.accuracy >= fit.majority_share
    confusion = evaluation.confusion(rows).collect()
    assert sum(r.rows for r in confusion) == fit.rows_scored
    assert all(r.predicted_label is not None for r in confusion)


def test_refuses_existing_output(spark, job):
    run, impressions = job
    with pytest.raises(FileExistsError):
        click_job.run_click_prediction(spark, impressions, run.output)


def test_stored_model_scores_like_the_fitted_one(spark, job):
    run, _ = job
    rows = run.prepared.table(spark)
    fitted = train_forest(rows)
    location = storage.scratch_dir(spark, "model")
    model_store.save_model(spark, location, fitted, run.prepared.dictionaries(spark), run.prepared.bidfloor_cut)
    loaded = model_store.load_model(spark, location).forest
    a = scored(fitted, rows).select("impid", F.col("click_probability").alias("a"))
    b = scored(loaded, rows).select(F.col("click_probability").alias("b"))
    both = a.withColumn("_i", F.monotonically_increasing_id()).join(
        b.withColumn("_i", F.monotonically_increasing_id()), "_i"
    )
    assert both.filter(F.col("a") != F.col("b")).count() == 0


def test_newer_save_replaces_older(spark, job):
    run, _ = job
    rows = run.prepared.table(spark)
    location = storage.scratch_dir(spark, "models")
    d = run.prepared.dictionaries(spark)
    model_store.save_model(spark, location, train_forest(rows, numTrees=2), d, None)
    model_store.save_model(spark, location, train_forest(rows), d, None)
    assert model_store.load_model(spark, location).forest.getNumTrees == 10
    assert len(model_store.committed_versions(spark, location)) == 2


def test_forest_shape(spark, job):
    run, _ = job
    trees = tree_summary(spark, train_forest(run.prepared.table(spark))).collect()
    assert [t.tree_id for t in trees] == list(range(10))
    assert all(t.depth <= 5 and t.num_nodes <= 63 and t.weight == 1.0 for t in trees)


def test_rerun_after_stop_gives_one_whole_result(spark):
    impressions = spark.read.parquet(f"{tables('odd')}/impressions.parquet")
    work = storage.scratch_dir(spark, "rerun")
    output = f"{work}/out"
    # the stopped attempt got as far as storing the model
    click_job.run_click_prediction(spark, impressions, output, work_dir=f"{work}/job", export_result=False)
    prepared = click_job.prepare(spark, impressions, f"{work}/job")
    again = click_job.prepare(spark, impressions, f"{work}/job")
    assert again.path == prepared.path
    first = click_job.run_click_prediction(spark, impressions, output, work_dir=f"{work}/job", resume=True)
    second = click_job.run_click_prediction(spark, impressions, output, work_dir=f"{work}/job", resume=True)
    assert first.model_path == second.model_path
    result = second.result(spark)
    assert result.count() == impressions.count()
    assert len(storage.data_files(spark, output)) == 1


def test_bid_requests_with_unseen_values(spark, job):
    run, _ = job
    bids = spark.read.parquet(f"{tables(SCALE)}/bid_requests.parquet")
    out = storage.scratch_dir(spark, "bids")
    requests.score_requests_to_csv(spark, bids, run.model_location, out)
    result = requests.read_predictions(spark, out)
    assert result.count() == bids.count()
    assert result.filter(F.col("label").isNull()).count() == 0
    train = run.result(spark).select(*FEATURE_COLUMNS, F.col("label").alias("train_label")).distinct()
    joined = result.join(train, list(FEATURE_COLUMNS))
    assert joined.filter(F.col("label") != F.col("train_label")).count() == 0
    assert result.filter(F.col("exchange") == "quillbid").count() > 0


def test_only_false_labels_gives_one_class(spark):
    impressions = spark.read.parquet(f"{tables('sf0.001')}/impressions.parquet").withColumn(
        "label", F.lit(False)
    )
    prepared = click_job.prepare(spark, impressions, storage.scratch_dir(spark, "one-class"))
    forest = train_forest(prepared.table(spark))
    assert forest.numClasses == 1
    probabilities = scored(forest, prepared.table(spark)).select("click_probability").distinct().collect()
    assert [r[0] for r in probabilities] == [0.0]


def test_holdout_metrics(spark):
    row = jobs.holdout_evaluation(spark, tables(SCALE)).first()
    assert row.train_rows > row.test_rows > 0
    assert 0.0 <= row.accuracy <= 1.0 and 0.0 <= row.area_under_roc <= 1.0
