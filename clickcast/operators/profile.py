"""Data-quality reports over impressions, computed with partial aggregation.

Each report stacks the columns it looks at into (column_name, value) rows and
aggregates them in two levels: first per distinct value, which the map-side
partial aggregate collapses before any shuffle (a hot value costs one row per
partition), then per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcast.operators.dictionary import value_counts
from clickcast.schema import FEATURE_COLUMNS, IMPRESSION_COLUMNS

# The forest's category limit per feature (its maxBins setting).
CATEGORY_LIMIT = 50000


def _exact_text(c: Column, data_type: T.DataType) -> Column:
    """A text form that is equal exactly when values are equal (NaN equals NaN)."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        # -0.0 and 0.0 are one value, as Spark groups them.
        c = F.when(c == F.lit(0.0), F.lit(0.0).cast(data_type)).otherwise(c)
    if isinstance(data_type, T.StringType):
        return c
    return c.cast("string")


def _is_empty(c: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        return F.coalesce(c == F.lit(""), F.lit(False))
    if isinstance(data_type, T.ArrayType):
        return F.coalesce(F.size(c) == F.lit(0), F.lit(False))
    return F.lit(False)


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: rows, nulls, empties ('' or an empty list) and distinct non-NULL values."""
    columns = list(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                _exact_text(F.col(c), types[c]).alias("value"),
                _is_empty(F.col(c), types[c]).alias("empty"),
            )
            for c in columns
        ]
    )
    per_value = (
        df.select(F.inline(entries))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.max("empty").alias("empty"))
    )
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("empty"), F.col("n"))), F.lit(0)).cast("bigint").alias("empties"),
        F.count("value").cast("bigint").alias("distinct_values"),
    )


def impression_profile(impressions: DataFrame) -> DataFrame:
    """The column profile of the 15 impression columns."""
    return column_profile(impressions, [c for c in IMPRESSION_COLUMNS if c in impressions.columns])


def repeated_keys(df: DataFrame, key: str = "impid", columns: Sequence[str] | None = None) -> DataFrame:
    """Keys on two or more rows: rows, distinct full rows among them, and whether they disagree.

    NULL keys are ignored. Rows are compared on all ``columns`` with NULL equal
    to NULL and NaN to NaN. In place of its values a row sends two 64-bit hashes
    of them through the shuffle, 128 bits in all, so that different rows of a key
    don't pass for equal; only lists and other nested values go along as they are.
    Both aggregations are partial, so a hot key or a hot row is combined before
    any shuffle.
    """
    columns = list(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    others = [c for c in columns if c != key]
    nested = [c for c in others if isinstance(types[c], (T.ArrayType, T.MapType, T.StructType))]
    plain = [c for c in others if c not in nested]
    # A hash passes over NULLs, so it also takes in which values are NULL.
    content = [*plain, *[F.isnull(c) for c in plain]]
    hashes = [F.xxhash64(F.lit(i), *content).alias(f"_hash_{i}") for i in (1, 2)]
    keyed = df.filter(F.col(key).isNotNull())
    per_row = keyed.groupBy(key, *nested, *hashes).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(key).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    )
    return per_key.filter(F.col("rows") > F.lit(1)).withColumn("conflicting", F.col("distinct_rows") > F.lit(1))


def event_hour(timestamp: Column) -> Column:
    """First second of the UTC hour of an event time in epoch seconds or, from 1e11 on, milliseconds."""
    seconds = F.when(timestamp >= 100_000_000_000, F.floor(timestamp / 1000)).otherwise(timestamp)
    return (seconds - F.pmod(seconds, F.lit(3600))).cast("long")


def click_rate_by_category(
    cleaned: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS, by: Sequence[str] = ()
) -> DataFrame:
    """Per feature value: impressions, labelled, clicks and click_rate (clicks / labelled).

    ``by`` names further columns to keep apart, such as the hour.
    """
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), F.col("label").alias("label"))
            for c in columns
        ]
    )
    counts = (
        cleaned.select(*by, F.inline(entries))
        .groupBy(*by, "column_name", "value")
        .agg(
            F.count(F.lit(1)).alias("impressions"),
            F.count("label").alias("labelled"),
            F.count_if(F.col("label")).alias("clicks"),
        )
    )
    return counts.withColumn(
        "click_rate",
        F.when(F.col("labelled") > F.lit(0), F.col("clicks") / F.col("labelled")),
    )


def feature_cardinality(
    cleaned: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS, limit: int = CATEGORY_LIMIT
) -> DataFrame:
    """Per feature: distinct cleaned values, and whether they fit min(limit, rows).

    One aggregation: a column's value counts add up to the number of rows.
    """
    per_column = value_counts(cleaned, columns).groupBy("column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("distinct_values"),
        F.sum("count").alias("_rows"),
    )
    bound = F.least(F.lit(limit).cast("bigint"), F.col("_rows"))
    return per_column.select("column_name", "distinct_values", (F.col("distinct_values") <= bound).alias("fits"))


def missing_label_rows(impressions: DataFrame) -> DataFrame:
    """Rows the forest cannot learn from (NULL label), with ``reason``."""
    return impressions.filter(F.col("label").isNull()).withColumn("reason", F.lit("missing label"))



def click_rate_by_hour(cleaned: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """The click rate of every feature value in every hour; rows without a timestamp have the hour NULL."""
    return click_rate_by_category(cleaned.withColumn("hour_start", event_hour(F.col("timestamp"))), columns, ["hour_start"])


def unseen_share(requests: DataFrame, dictionaries: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Per hour and feature: cleaned requests, those with a value missing from the dictionary, and their share.

    Equal values are counted before they are looked up, so a frequent one costs a row an hour.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    counts = requests.select(event_hour(F.col("timestamp")).alias("hour_start"), F.inline(entries)).groupBy(
        "hour_start", "column_name", "value"
    ).agg(F.count(F.lit(1)).alias("n"))
    known = dictionaries.select("column_name", "value", F.lit(True).alias("known"))
    sums = counts.join(known, ["column_name", "value"], "left").groupBy("hour_start", "column_name").agg(
        F.sum("n").alias("requests"), F.sum(F.when(F.col("known"), 0).otherwise(F.col("n"))).alias("unseen")
    )
    return sums.withColumn("unseen_share", F.col("unseen") / F.col("requests"))
