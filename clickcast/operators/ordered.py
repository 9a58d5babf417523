"""Order statistics over a DataFrame without gathering it in one task.

The rows are range-partitioned in the wanted order; each partition computes its
own running total, and a table with one row per partition supplies the offsets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcast.sources.storage import materialize


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    weight: str | Sequence[str],
    out: str | Sequence[str] = "running",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows up to and including this one (or one sum for each of several).

    ``order`` must order the rows totally (no ties). The range-partitioned rows
    are written once, so that totals and offsets come from the same partitions.
    """
    ordered = df.repartitionByRange(*([partitions] if partitions else []), *order)
    ordered = materialize(ordered.withColumn("_part", F.spark_partition_id()), "ordered")
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    sums = dict(zip([out], [weight])) if isinstance(out, str) else dict(zip(out, weight, strict=True))
    local = ordered.withColumns({f"_local_{o}": F.sum(w).over(inside) for o, w in sums.items()})
    totals = ordered.groupBy("_part").agg(*(F.sum(w).alias(f"_t_{o}") for o, w in sums.items()))
    # One row per partition, so this small window and broadcast are bounded.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", *(F.coalesce(F.sum(f"_t_{o}").over(earlier), F.lit(0)).alias(f"_offset_{o}") for o in sums)
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumns({o: F.col(f"_offset_{o}") + F.col(f"_local_{o}") for o in sums})
        .drop("_part", *(f"_local_{o}" for o in sums), *(f"_offset_{o}" for o in sums))
    )


def values_at(df: DataFrame, value: str, shares: Sequence[str]) -> list:
    """The exact quantiles of a column: for each share p, the ceil(p * n)-th smallest of its n values.

    Shares are texts such as '0.8' or '4/5', so that no rounding moves a rank.
    Null is no value; without any, every quantile is None.
    """
    counts = materialize(df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count("*").alias("rows")), "value-counts")
    n = counts.agg(F.sum("rows")).first()[0] or 0
    upto = running_totals(counts, [F.col(value)], "rows")
    ranks = [math.ceil(Fraction(share) * n) for share in shares]
    return list(upto.agg(*(F.min(F.when(F.col("running") >= rank, F.col(value))) for rank in ranks)).first())
