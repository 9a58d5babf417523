"""Users per publisher from stored summaries, and traffic of robots."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickcast import jobs_sql
from clickcast.operators.audience import daily_audience, reach
from clickcast.operators.robots import robot_users, set_aside, user_peaks
from clickcast.sources import storage
from tests.compare import duckdb_rows
from tests.conftest import tables


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_reach_is_near_the_exact_numbers(spark, scale):
    """Summaries of two deliveries, stored apart, give nearly what counting all impressions gives."""
    impressions = spark.read.parquet(f"{tables(scale)}/impressions.parquet")
    second = F.pmod(F.xxhash64("impid"), F.lit(2)) == 0
    summaries = daily_audience(impressions.where(second)).unionByName(daily_audience(impressions.where(~second | second.isNull())))
    found = {(r.publisher, r.event_day): tuple(r)[2:] for r in reach(summaries).collect()}
    exact = {row[:2]: row[2:] for row in duckdb_rows(jobs_sql.EXACT_PUBLISHER_REACH, tables(scale))}
    assert found.keys() == exact.keys()
    close = 0
    for key, (rows, *users) in exact.items():
        assert found[key][0] == rows
        off = [abs(a - b) for a, b in zip(found[key][1:], users)]
        assert all(o <= max(1, 0.1 * u) for o, u in zip(off, users))
        close += all(o <= max(1, 0.05 * u) for o, u in zip(off, users))
    assert close >= 0.95 * len(exact)


def test_empty_text_is_a_user_and_null_is_none(spark):
    rows = [("p", "", 0), ("p", None, 0), ("p", "a", 86_400), ("p", "a", 7 * 86_400), (None, None, 0), ("p", "b", None)]
    found = reach(daily_audience(spark.createDataFrame(rows, "publisher string, user string, timestamp long")))
    assert sorted((r.publisher, str(r.event_day), *tuple(r)[2:]) for r in found.collect()) == [
        ("null", "1970-01-01", 1, 0, 0), ("p", "1970-01-01", 2, 1, 1), ("p", "1970-01-02", 1, 1, 2), ("p", "1970-01-08", 1, 1, 1),
    ]


def test_peak_hours_begin_at_any_moment(spark, scratch):
    """Three ads within an hour that crosses the full hour; the fourth comes exactly an hour after the second."""
    rows = [("a", 3_000, 1), ("a", 3_500, 2), ("a", 6_599, 3), ("a", 7_100, 4), ("b", None, 5), ("b", None, 6), (None, 3_000, 7)]
    impressions = spark.createDataFrame(rows, "user string, timestamp long, extra int").withColumn("label", F.lit(True))
    found = {r.user: tuple(r)[1:] for r in set_aside(impressions, 2, f"{scratch}/robots", f"{scratch}/kept").collect()}
    assert found == {"a": (4, 4, 3, True), "b": (2, 2, 0, False)}
    parts = [spark.read.parquet(f"{scratch}/{name}") for name in ("robots", "kept")]
    assert [sorted(r.extra for r in part.collect()) for part in parts] == [[1, 2, 3, 4], [5, 6, 7]]
    assert parts[0].columns == impressions.columns
    assert user_peaks(impressions, 3).where("robot").count() == 0


def test_few_robots_are_found_without_a_shuffle(spark):
    ids = spark.range(20000)
    users = storage.materialize(ids.selectExpr("cast(id as string) as user", "id < 3 as robot"), "users")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "20000")
    try:
        found = ids.selectExpr("cast(id % 5 as string) as user").join(robot_users(users), "user", "left_semi")
        plan = found._jdf.queryExecution().sparkPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert found.count() == 12000
    finally:
        spark.conf.set(setting, before)
