"""What happened when: a user's earlier impressions and visits, and the latest version of a record.

None of these needs all rows of a user or an id in one task. Earlier impressions are
counted as running totals over rows dealt out by user and time, so that a user
with a large share of all rows is spread over many tasks; what such a user has
in the tasks before is added from a table with at most one row for each task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcast.functions.event_time import event_millis
from clickcast.sources.storage import materialize


def past_impressions(requests: DataFrame, impressions: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each request with the ads its user had seen (``past_impressions``) and clicked (``past_clicks``) before it.

    Times are compared to the millisecond, and what happens at the very moment of
    a request is not before it. Both counts are 0 for a user without a history and
    null for a request without a user or a timestamp. Returns ``impid``, ``user``,
    ``timestamp`` and the counts, a row for each request.
    """
    known = F.col("user").isNotNull() & F.col("timestamp").isNotNull()
    asked = requests.select("impid", F.col("user"), "timestamp")
    seen = impressions.where(known).groupBy("user", event_millis().alias("at")).agg(
        F.count("*").alias("shown"), F.count_if("label").alias("clicked")
    )
    # at the same moment, requests (turn 0) come before impressions
    nothing = F.lit(0).cast("long")
    events = asked.where(known).select(
        "*", event_millis().alias("at"), F.lit(0).alias("turn"), nothing.alias("shown"), nothing.alias("clicked")
    ).unionByName(seen.withColumn("turn", F.lit(1)), allowMissingColumns=True)
    order = ["user", "at", "turn"]
    events = events.repartitionByRange(*([partitions] if partitions else []), *order).withColumn("part", F.spark_partition_id())
    events = materialize(events, "user-events")
    # only a user who goes on from one task to the next has anything in earlier ones
    sums = events.groupBy("user", "part").agg(F.sum("shown").alias("shown_before"), F.sum("clicked").alias("clicked_before"))
    earlier = Window.partitionBy("user").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumns({c: F.sum(c).over(earlier) for c in ("shown_before", "clicked_before")}).where("shown_before is not null")
    sums = materialize(sums, "users-of-several-parts")
    so_far = Window.partitionBy("part", "user").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0)
    counted = events.withColumns({c: F.sum(c).over(so_far) for c in ("shown", "clicked")}).where("turn = 0")
    counted = counted.join(F.broadcast(sums), ["user", "part"], "left").select(
        "impid", "user", "timestamp",
        (F.col("shown") + F.coalesce("shown_before", nothing)).alias("past_impressions"),
        (F.col("clicked") + F.coalesce("clicked_before", nothing)).alias("past_clicks"),
    )
    unknown = F.lit(None).cast("long")
    return counted.unionByName(asked.where(~known).select("*", unknown.alias("past_impressions"), unknown.alias("past_clicks")))


def sessions(impressions: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """Each user's visits: a visit ends where the next impression comes more than ``gap_minutes`` later.

    Impressions in the same stretch of ``gap_minutes`` always belong together, so
    they are summed up before anything is shuffled, and a user has at most one row
    for each stretch of time, however many impressions there are.

    Returns ``user``, ``session_start`` and ``session_end`` (epoch milliseconds),
    ``impressions``, ``clicks`` and ``first_click`` (null without clicks). Rows
    without a user or a timestamp belong to no visit.
    """
    gap = int(gap_minutes * 60_000)
    timed = impressions.select("user", event_millis().alias("at"), "label").where(F.col("user").isNotNull() & F.col("at").isNotNull())
    stretches = timed.groupBy("user", F.floor(F.col("at") / gap).alias("stretch")).agg(
        F.min("at").alias("session_start"), F.max("at").alias("session_end"), F.count("*").alias("impressions"),
        F.count_if("label").alias("clicks"), F.min(F.when(F.col("label"), F.col("at"))).alias("first_click"),
    ).drop("stretch")  # stretches don't overlap, so their first moments give the order too
    in_order = Window.partitionBy("user").orderBy("session_start")
    starts = F.coalesce(F.col("session_start") - F.lag("session_end").over(in_order) > gap, F.lit(True))
    numbered = stretches.withColumn("starts", starts.cast("int")).withColumn("visit", F.sum("starts").over(in_order))
    return numbered.groupBy("user", "visit").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"), F.min("first_click").alias("first_click"),
    ).drop("visit")


def latest_rows(rows: DataFrame, key: str = "impid", timestamp: str = "timestamp", columns: Sequence[str] | None = None) -> DataFrame:
    """One whole row for each ``key``: the one with the latest event time.

    A row without a time counts as the earliest. Of rows with the same time, the
    one with the greatest values wins, column by column, so the order of the rows
    plays no part. Rows without a key can't be matched and all stay.
    """
    columns = list(columns or rows.columns)
    kinds = {f.name: f.dataType for f in rows.schema.fields}
    # 0.0 and -0.0 are equal as numbers but not as text
    exact = [F.col(c).cast("string").alias(f"text_{i}") for i, c in enumerate(columns) if isinstance(kinds[c], (T.DoubleType, T.FloatType))]
    version = F.struct(event_millis(timestamp).alias("at"), F.struct(*columns).alias("row"), *exact)
    latest = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.max(version).alias("latest"))
    return latest.select("latest.row.*").unionByName(rows.where(F.col(key).isNull()).select(*columns))
