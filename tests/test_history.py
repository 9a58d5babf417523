"""Counts of what came before, latest versions, and daily exports, on small made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from clickcast.functions.event_time import event_day
from clickcast.operators.history import latest_rows, past_impressions, sessions
from clickcast.plans import click_job
from clickcast.plans.evaluation import thresholds
from clickcast.schema import IMPRESSION_SCHEMA
from tests.conftest import tables


def test_counts_equal_looking_at_every_impression(spark):
    """One user has half of the rows, over many tasks; some times are in milliseconds."""
    draw = random.Random(1)
    users = ["hot"] * 12 + ["", "a", "b", "c", "d", None]

    def at():
        return draw.choice([None] + [n * scale for n in range(1_800_000_000, 1_800_000_040) for scale in (1, 1000)])

    shown = [(draw.choice(users), at(), draw.choice([True, False, None])) for _ in range(600)]
    asked = [(str(i), draw.choice(users), at()) for i in range(300)] * 2
    found = past_impressions(
        spark.createDataFrame(asked, "impid string, user string, timestamp long"),
        spark.createDataFrame(shown, "user string, timestamp long, label boolean"), partitions=16,
    )
    assert found.where("user = 'hot'").count() > 300

    def millis(t):
        return t if t >= 10**11 else t * 1000

    expected = []
    for impid, user, t in asked:
        past = None if user is None or t is None else [c for u, s, c in shown if u == user and s is not None and millis(s) < millis(t)]
        expected.append((impid, user, t, *((None, None) if past is None else (len(past), past.count(True)))))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_thresholds_equal_counting_at_each(spark):
    draw = random.Random(2)
    scores = [(draw.randrange(40) / 40, draw.choice([True, False, False, None])) for _ in range(500)]
    known = [(p, c) for p, c in scores if c is not None]
    found = thresholds(spark.createDataFrame(scores, "click_probability double, label boolean").repartition(7)).collect()
    assert len(found) == len({p for p, _ in known})
    for row in found:
        caught = [c for p, c in known if p >= row.threshold]
        assert (row.predicted_clicks, row.true_clicks) == (len(caught), sum(caught))
        assert (row.precision, row.recall) == (sum(caught) / len(caught), sum(caught) / sum(c for _, c in known))
    assert thresholds(spark.createDataFrame([(0.5, False)], "click_probability double, label boolean")).first().recall is None


def test_visits_equal_walking_through_each_users_impressions(spark):
    """Made-up impressions, some twice, with gaps of about ten minutes; some times are in milliseconds, some are missing."""
    draw = random.Random(3)
    steps = [0, 1, 299_999, 300_000, 599_999, 600_000, 600_001, 1_200_000, 90_000_000]
    shown = [(None, 1_800_000_000, True), ("a", None, True), ("once", 1_800_000_000, None)]
    for user in ("", "a", "A", "b"):
        at = 1_800_000_000_000
        for _ in range(60):
            at += draw.choice(steps)
            row = (user, at // 1000 if at % 1000 == 0 and draw.random() < 0.5 else at, draw.choice([True, False, None]))
            shown += [row] * draw.choice([1, 1, 2])
    draw.shuffle(shown)

    visits = []
    for user in ("", "a", "A", "b", "once"):
        times = sorted((t if t >= 10**11 else t * 1000, label is True) for u, t, label in shown if u == user and t is not None)
        for i, (at, clicked) in enumerate(times):
            if i == 0 or at - times[i - 1][0] > 600_000:
                visits.append([user, at, at, 0, 0, None])
            visit = visits[-1]
            visit[2:5] = at, visit[3] + 1, visit[4] + clicked
            if clicked and visit[5] is None:
                visit[5] = at
    rows = spark.createDataFrame(shown, "user string, timestamp long, label boolean").repartition(5)
    assert sorted(map(tuple, sessions(rows, gap_minutes=10).collect()), key=str) == sorted(map(tuple, visits), key=str)
    assert sessions(rows.limit(0)).count() == 0


def test_visits_are_put_in_order_without_a_column_for_it(spark):
    rows = spark.createDataFrame([("a", 1_800_000_000, True)], "user string, timestamp long, label boolean")
    assert "stretch" not in sessions(rows)._jdf.queryExecution().optimizedPlan().toString()


def test_latest_rows_whatever_their_order(spark):
    impressions = spark.read.parquet(f"{tables('odd')}/impressions.parquet")
    latest = latest_rows(impressions)
    shuffled = latest_rows(impressions.orderBy(F.rand(3)).repartition(5))
    again = latest_rows(latest)
    as_text = [sorted(str(tuple(r)) for r in rows.collect()) for rows in (latest, shuffled, again)]
    assert as_text[0] == as_text[1] == as_text[2]
    assert len(as_text[0]) == impressions.agg(F.count_distinct("impid") + F.count_if(F.col("impid").isNull())).first()[0]


def test_resuming_with_other_rows_is_refused(spark, scratch):
    impressions = spark.read.parquet(f"{tables('sf0.001')}/impressions.parquet")
    settings = {"output": f"{scratch}/out", "work_dir": f"{scratch}/job", "numTrees": 2}
    click_job.run_click_prediction(spark, impressions.where("os = 'android'"), export_result=False, **settings)
    with pytest.raises(ValueError, match="input"):
        click_job.run_click_prediction(spark, impressions.where("os = 'ios'"), resume=True, **settings)
    job = click_job.run_click_prediction(spark, impressions.where("os = 'android'"), resume=True, **settings)
    assert job.result(spark).where("os != 'android'").count() == 0 < job.result(spark).count()
    made = spark.createDataFrame(impressions.limit(60).collect(), IMPRESSION_SCHEMA)
    settings = {"output": f"{scratch}/made-out", "work_dir": f"{scratch}/made", "numTrees": 2}
    click_job.run_click_prediction(spark, made, export_result=False, **settings)
    with pytest.raises(ValueError, match="input_version"):
        click_job.run_click_prediction(spark, made, resume=True, **settings)
