"""Spending a fixed budget on the bid requests that promise the most clicks for their price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.operators.ordered import running_totals
from clickcast.sources.storage import materialize


def price_of(bidfloor: str = "bidfloor") -> Column:
    """What a cleaned request costs: its bid floor, or nothing if that is negative."""
    return F.when(F.col(bidfloor) > 0, F.col(bidfloor)).otherwise(0.0)


def spend(scored: DataFrame, budget: float | None = None, share: float | None = None) -> DataFrame:
    """Add ``bid``: whether a request is bought with the budget.

    ``scored`` has a ``price`` of 0 or more and a ``click_probability``, neither of
    them null. What costs nothing is always bought, then requests by falling
    probability per price, until the next one would exceed the budget; cheaper
    ones after it are not tried. Ties go in any order.

    Give either the ``budget`` or the ``share`` of all prices that makes it up. The
    sums are taken in parallel, over ranges of the order.
    """
    if (budget is None) == (share is None) or (budget if share is None else share) < 0:
        raise ValueError("give either a budget or a share of all prices, of 0 or more")
    # numbered once written, so that every row has its own place in the order
    rows = materialize(scored.withColumn("_row", F.monotonically_increasing_id()), "priced-requests")
    if budget is None:
        budget = share * (rows.agg(F.sum("price")).first()[0] or 0.0)
    paid = F.col("price") > 0
    value = F.when(paid, F.col("click_probability") / F.col("price"))
    ranked = running_totals(rows.where(paid), [value.desc(), F.col("_row")], "price", "_spent")
    bought = ranked.withColumn("bid", F.col("_spent") <= F.lit(float(budget))).drop("_spent", "_row")
    return bought.unionByName(rows.where(~paid).drop("_row").withColumn("bid", F.lit(True)))
