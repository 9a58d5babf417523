"""How many different users publishers reach, from daily summaries that can be stored and merged.

A summary holds a sketch of the users seen, of at most a few kilobytes however
many there are. Sketches of days, or of several deliveries for one day, merge
into that of all their users, so no question about a longer period needs the
impressions again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcast.functions.cleaning import filled_text
from clickcast.functions.event_time import event_day

#: Sketches have 2**12 registers: a standard error of about 1.6 %, in at most 4 KB.
SKETCH_BITS = 12


def daily_audience(impressions: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """A summary for each publisher and UTC day: ``publisher``, ``event_day``, ``impressions`` and ``users`` (a sketch).

    Late impressions count on the day on which they happened; those without a
    timestamp are left out. A missing publisher is called 'null', as in cleaning. A missing
    user is none, but an empty text is one.
    """
    # sketches skip empty texts, so every user gets a letter in front
    user = F.concat(F.lit("u"), "user")
    seen = impressions.select(filled_text("publisher").alias("publisher"), event_day().alias("event_day"), user.alias("user"))
    return seen.where(F.col("event_day").isNotNull()).groupBy("publisher", "event_day").agg(
        F.count("*").alias("impressions"), F.hll_sketch_agg("user", F.lit(bits)).alias("users")
    )


def reach(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Users per publisher on each day with impressions, and in the ``days`` up to and including it.

    Takes rows of ``daily_audience``, also several for the same day, such as those
    of late deliveries. Returns ``publisher``, ``event_day``, ``impressions``,
    ``day_users`` and ``week_users``.
    """
    daily = summaries.groupBy("publisher", "event_day").agg(
        F.sum("impressions").alias("impressions"), F.hll_union_agg("users").alias("users")
    )
    # a publisher has one row for each day here, however many impressions there were
    recent = Window.partitionBy("publisher").orderBy(F.unix_date("event_day")).rangeBetween(1 - days, 0)
    return daily.select(
        "publisher", "event_day", "impressions",
        F.hll_sketch_estimate("users").alias("day_users"),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(recent)).alias("week_users"),
    )
