"""Users who get more ads in an hour than a person can view."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcast.functions.event_time import event_millis
from clickcast.sources.storage import materialize

HOUR = 3_600_000


def user_peaks(impressions: DataFrame, limit: int, span: int = HOUR) -> DataFrame:
    """Each user's most impressions within any stretch of less than ``span`` milliseconds, and whether they exceed ``limit``.

    A stretch may begin at any moment. One that ends in a certain hour can only
    begin in that hour or the one before, so each hour of a user is counted apart,
    with a copy of the hour before; a user with a large share of all
    impressions is thus spread over many tasks.

    Returns ``user``, ``impressions``, ``clicks``, ``peak_impressions`` (0 if none
    has a timestamp) and ``robot``.
    """
    known = impressions.where(F.col("user").isNotNull()).groupBy("user", event_millis().alias("at")).agg(
        F.count("*").alias("shown"), F.count_if("label").alias("clicked")
    )
    hour = F.floor(F.col("at") / span)
    copies = F.when(F.col("at").isNull(), F.array(F.lit(None).cast("long"))).otherwise(F.array(hour, hour + 1))
    counted = known.withColumn("own", hour).withColumn("hour", F.explode(copies))
    stretch = Window.partitionBy("user", "hour").orderBy("at").rangeBetween(1 - span, 0)
    own = counted.withColumn("peak", F.sum("shown").over(stretch)).where(F.col("own").eqNullSafe(F.col("hour")))
    users = own.groupBy("user").agg(
        F.sum("shown").alias("impressions"), F.sum("clicked").alias("clicks"),
        F.coalesce(F.max(F.when(F.col("at").isNotNull(), F.col("peak"))), F.lit(0).cast("long")).alias("peak_impressions"),
    )
    return users.withColumn("robot", F.col("peak_impressions") > limit)


def robot_users(users: DataFrame) -> DataFrame:
    """The robots of ``user_peaks``, written to a table, so that Spark knows how few they are and shuffles no impressions to find theirs."""
    return materialize(users.where("robot").select("user"), "robots")


def set_aside(impressions: DataFrame, limit: int, robots_table: str, kept_table: str) -> DataFrame:
    """Write the impressions of robots to one new table and all others, unchanged, to another.

    Impressions without a user are kept. Returns the rows of ``user_peaks``.
    """
    users = materialize(user_peaks(impressions, limit), "user-peaks")
    robots = robot_users(users)
    impressions.join(robots, "user", "left_semi").select(*impressions.columns).write.parquet(robots_table)
    impressions.join(robots, "user", "left_anti").select(*impressions.columns).write.parquet(kept_table)
    return users
