"""Replacing and tuning stored models, on small made-up impressions whose clicks depend on the system and the ad type."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from clickcast.operators import forest
from clickcast.operators.features import assemble_features
from clickcast.operators.ordered import values_at
from clickcast.plans import click_job, retraining
from clickcast.plans.requests import score_requests
from clickcast.schema import IMPRESSION_SCHEMA
from clickcast.sources import model_store


def _impressions(spark, clicked, rows=400, seed=1):
    """Made-up impressions; ``clicked`` tells from the system and the type whether an ad is clicked."""
    draw = random.Random(seed)
    blank = dict.fromkeys(IMPRESSION_SCHEMA.names)
    made = []
    for n in range(rows):
        system, kind = draw.choice(["ios", "android", "other"]), draw.choice(["banner", "video"])
        made.append({**blank, "impid": f"{n // 2}", "os": system, "type": kind, "label": clicked(system, kind), "timestamp": n})
    made.append({**blank, "os": "ios"})
    return spark.createDataFrame(made, IMPRESSION_SCHEMA)


def _by_system(system, kind):
    return system == "ios"


def _the_other_way(system, kind):
    return system != "ios"


def test_only_a_model_as_good_replaces_the_stored_one(spark, scratch):
    location = f"{scratch}/model"
    latest = _impressions(spark, _by_system, seed=2).withColumn("exchange", F.lit("never seen"))
    first = retraining.retrain(spark, location, _impressions(spark, _by_system), latest).collect()
    assert [(r.model, r.training_rows, r.test_rows, r.kept) for r in first] == [("new", 400, 400, True)]
    before = model_store.committed_versions(spark, location)

    worse = {r.model: r for r in retraining.retrain(spark, location, _impressions(spark, _the_other_way, 300), latest).collect()}
    assert worse["stored"].kept and not worse["new"].kept and worse["new"].error > worse["stored"].error
    assert (worse["stored"].training_rows, worse["new"].training_rows) == (400, 300)
    assert model_store.committed_versions(spark, location) == before
    untested = retraining.retrain(spark, location, _impressions(spark, _by_system), latest.where("false")).collect()
    assert [(r.model, r.error, r.kept) for r in untested] == [("stored", None, True), ("new", None, False)]

    changed = latest.withColumn("label", ~F.col("label"))
    better = {r.model: r for r in retraining.retrain(spark, location, _impressions(spark, _the_other_way, 300), changed).collect()}
    assert better["new"].kept and not better["stored"].kept
    assert len(model_store.committed_versions(spark, location)) == 2
    scores = score_requests(spark, changed.where("label is not null"), location)
    error = scores.agg(F.avg(F.pow(F.col("click_probability") - F.col("label").cast("int"), 2))).first()[0]
    assert error == pytest.approx(better["new"].error)


def test_tuning_finds_the_depth_that_two_features_need(spark, scratch):
    def clicked(system, kind):
        return (system == "ios") == (kind == "video")

    impressions = _impressions(spark, clicked)
    location = f"{scratch}/model"
    click_job.run_click_prediction(spark, impressions, f"{scratch}/out", model_location=location, numTrees=2)
    found = retraining.tune(spark, impressions, location, [(5, 1), (5, 4), (3, 1)]).collect()
    assert [(r.num_trees, r.max_depth) for r in found] == [(3, 1), (5, 1), (5, 4)]
    assert [r.chosen for r in found] == [False, False, True]
    share = impressions.agg(F.avg(F.col("label").cast("int"))).first()[0]
    for r in found:
        assert r.rows_scored == 400 and 0 <= r.error <= 1 and r.baseline_error == pytest.approx(share * (1 - share))
    assert found[2].error < found[2].baseline_error / 2
    stored = model_store.load_model(spark, location).forest
    assert stored.getNumTrees == 5 and max(t.depth for t in stored.trees) > 1


def test_versions_of_an_impression_share_a_part(spark):
    parts = _impressions(spark, _by_system).select("impid", retraining._part(3).alias("part"))
    assert parts.groupBy("impid").agg(F.count_distinct("part").alias("n")).where("n > 1").count() == 0
    assert parts.select("part").distinct().count() == 3


def test_exact_quantiles(spark):
    values = [3, 1, 2, 2, None, 9, 7, 7, 7, 4, 5]
    table = spark.createDataFrame([(v,) for v in values], "v long").repartition(4)
    known = sorted(v for v in values if v is not None)
    # the 5th, 8th and last of 10 values, and the 3rd, as 0.21 of 10 is more than 2
    assert values_at(table, "v", ["1/2", "0.8", "1", "0.21"]) == [known[4], known[7], known[9], known[2]]
    assert values_at(table.where("v is null"), "v", ["1/2"]) == [None]


def test_equal_rows_are_learned_from_together(spark, monkeypatch):
    rows = spark.createDataFrame([(float(n % 3), float(n % 3 == 0)) for n in range(900)] + [(3.0, 1.0)] * 4, "osIndex double, labelIndex double")
    rows = assemble_features(rows, ["osIndex"])
    weighted = forest.weighted_rows(forest.training_rows(rows))
    assert weighted.count() == 3 * forest.SHARES + 4
    kept = weighted.groupBy("features", "labelIndex").agg(F.sum("weight").alias("n")).collect()
    assert sorted((r.features[0], r.labelIndex, round(r.n, 6)) for r in kept) == [(0, 1, 300), (1, 0, 300), (2, 0, 300), (3, 1, 4)]

    monkeypatch.setattr(forest, "MANY_ROWS", 100)
    learned = []
    monkeypatch.setattr(forest, "weighted_rows", lambda rows: learned.append(weighted) or weighted)
    scores = forest.scored(forest.train_forest(rows), rows)
    assert len(learned) == 1
    assert scores.where("prediction != labelIndex").count() == 0
