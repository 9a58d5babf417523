"""Edge cases of training and restarting, on rows the tests build."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickcast.operators.forest import train_forest
from clickcast.plans import click_job
from clickcast.schema import IMPRESSION_SCHEMA
from clickcast.sources import storage


def _impressions(spark, n: int, categories: int):
    # Made-up impressions: interest token t<k> for k in 0..categories-1, and a
    # click exactly when the token index is even.
    rows = []
    for i in range(n):
        k = i % categories
        rows.append(
            (f"imp{i}", "app", float(i % 7), None, "ex", f"IAB1,t{k}", k % 2 == 0, None, None,
             "android", None, [320, 50], 1_700_000_000 + i, "banner", f"u{i % 13}")
        )
    return spark.createDataFrame(rows, IMPRESSION_SCHEMA)


def test_forty_categories_train(spark):
    impressions = _impressions(spark, 400, 40)
    prepared = click_job.prepare(spark, impressions, storage.scratch_dir(spark, "forty"))
    assert prepared.sizes["interests"] == 40
    forest = train_forest(prepared.table(spark))
    assert forest.numFeatures == 4 and forest.getNumTrees == 10


def test_rerun_ignores_a_half_written_attempt(spark):
    impressions = _impressions(spark, 200, 5)
    work = storage.scratch_dir(spark, "half")
    # A stopped attempt left a prepared folder behind without committing it.
    impressions.limit(3).write.parquet(f"{work}/prepared-stopped")
    job = click_job.run_click_prediction(spark, impressions, f"{work}/out", work_dir=work, resume=True)
    assert job.prepared.path != f"{work}/prepared-stopped"
    result = job.result(spark)
    assert result.count() == 200
    assert result.filter(F.col("label") != F.col("interests").isin("t0", "t2", "t4")).count() == 0


@pytest.mark.parametrize("rows,tokens,labelled", [(10, 10, 3), (60_000, 60_000, 60_000)])
def test_any_number_of_categories_trains_and_scores_every_row(spark, rows, tokens, labelled):
    impressions = _impressions(spark, rows, tokens)
    row = F.row_number().over(Window.orderBy("impid"))
    if labelled < rows:
        impressions = impressions.withColumn("label", F.when(row <= labelled, F.col("label")))
    job = click_job.run_click_prediction(spark, impressions, storage.scratch_dir(spark, "many"), numTrees=2)
    result = job.result(spark)
    assert result.count() == rows and result.where("label is null").count() == 0


def test_a_used_work_folder_serves_only_its_own_run(spark):
    work, seed = storage.scratch_dir(spark, "used"), 5
    folder = storage.scratch_dir(spark, "input")
    _impressions(spark, 60, 5).write.parquet(f"{folder}/a")
    _impressions(spark, 90, 5).write.parquet(f"{folder}/b")
    first, other = spark.read.parquet(f"{folder}/a"), spark.read.parquet(f"{folder}/b")
    click_job.run_click_prediction(spark, first, f"{work}/out", work_dir=work, seed=seed, numTrees=2)
    with pytest.raises(FileExistsError):
        click_job.run_click_prediction(spark, other, f"{work}/new", work_dir=work, seed=seed, numTrees=2)
    for rows, changed in ((other, {}), (first, {"seed": 6}), (first, {"numTrees": 3}), (first, {"model_location": f"{work}/else"})):
        with pytest.raises(ValueError, match="another run|run with another"):
            click_job.run_click_prediction(
                spark, rows, f"{work}/out", work_dir=work, resume=True, **{"seed": seed, "numTrees": 2, **changed}
            )
    again = click_job.run_click_prediction(spark, first, f"{work}/out", work_dir=work, seed=seed, numTrees=2, resume=True)
    assert again.result(spark).count() == 60
    # a finished output of another run is not taken for this one's
    with pytest.raises(FileExistsError):
        click_job.run_click_prediction(spark, other, f"{work}/out", resume=True)
