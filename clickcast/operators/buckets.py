"""Equal-frequency bucketing of the bid floor.

Cuts come from Spark's ``percentile_approx``: every partition builds a
Greenwald-Khanna summary of bounded size and only the summaries are merged, so
the cost does not depend on the number of distinct bid floors. A cut is a value
that occurs in the data, with its rank within ``relative_error * n`` of the
target rank. Equal cuts are merged, so there may be fewer buckets than asked.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.operators.ordered import running_totals
from clickcast.sources.storage import materialize

# Relative rank error of the approximate cuts (Spark's default for quantiles).
DEFAULT_RELATIVE_ERROR = 0.001


def quantile_cuts(
    df: DataFrame,
    column: str,
    buckets: int,
    relative_error: float = DEFAULT_RELATIVE_ERROR,
) -> list[float]:
    """Inner cuts for ``buckets`` equal-frequency buckets, ascending and distinct.

    NULL values are ignored. Only the ``buckets - 1`` cuts reach the driver.
    """
    if buckets < 2:
        return []
    probabilities = [i / buckets for i in range(1, buckets)]
    accuracy = max(1, int(round(1.0 / relative_error)))
    row = df.agg(
        F.percentile_approx(F.col(column), probabilities, accuracy).alias("cuts")
    ).first()
    cuts = row["cuts"] if row is not None else None
    if not cuts:
        return []
    return sorted(set(float(c) for c in cuts))


def split_points(cuts: list[float]) -> list[float]:
    """Bucket boundaries including the outer infinities."""
    return [float("-inf"), *cuts, float("inf")]


def bucket_of(column: str | Column, cuts: list[float]) -> Column:
    """Bucket number as a double: how many cuts are at or below the value.

    A value equal to a cut goes to the upper bucket; NULL stays NULL.
    """
    c = F.col(column) if isinstance(column, str) else column
    total: Column = F.lit(0.0)
    for cut in cuts:
        total = total + F.when(c >= F.lit(cut), F.lit(1.0)).otherwise(F.lit(0.0))
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(total)


def exact_median_cut(df: DataFrame, column: str) -> DataFrame:
    """The ceil(n/2)-th smallest value (1-based, duplicates counted) and both sides.

    One row: n, cut, below (rows less than cut), at_or_above. Values are counted
    per distinct value (partial aggregation absorbs hot values), running totals
    are taken in value order across partitions, and the first value whose
    running total reaches ceil(n/2) is the cut. NULL values are not counted.
    """
    counts = materialize(
        df.select(F.col(column).alias("v"))
        .filter(F.col("v").isNotNull())
        .groupBy("v")
        .agg(F.count(F.lit(1)).alias("c")),
        "value-counts",
    )
    n = counts.agg(F.sum("c")).first()[0] or 0
    k = math.ceil(n / 2)
    running = running_totals(counts, [F.col("v")], "c")
    picked = running.filter(F.col("running") >= F.lit(k)).agg(
        F.min_by(F.struct(F.col("v"), (F.col("running") - F.col("c")).alias("below")), F.col("v")).alias("m")
    )
    return picked.select(
        F.lit(n).cast("bigint").alias("n"),
        F.col("m.v").cast("double").alias("cut"),
        F.col("m.below").cast("bigint").alias("below"),
        (F.lit(n) - F.col("m.below")).cast("bigint").alias("at_or_above"),
    )
