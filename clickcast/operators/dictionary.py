"""Frequency-ranked category dictionaries and the lookups that use them.

A dictionary maps each distinct value of a categorical column to its rank by
falling row count (ties by ascending UTF-16 string order, as Java compares
strings), starting from 0. The four feature dictionaries are built in one
aggregation: the feature columns are stacked into (column_name, value) pairs
and counted with a map-side partial aggregate, so a hot value costs one row per
partition, not one row per impression.

Ranking is distributed as well: the counted values are range-partitioned in
rank order, numbered inside each partition, and shifted by the sizes of the
earlier partitions. No column's dictionary has to fit in a single task.

Encoding joins each column with its dictionary. Dictionaries up to
``BROADCAST_MAX_ROWS`` values are broadcast. A larger one is split: its most
frequent ``BROADCAST_MAX_ROWS`` values are still broadcast, and only the rest,
none of which can hold more than 1/``BROADCAST_MAX_ROWS`` of the rows, goes
through a shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcast.schema import FEATURE_COLUMNS, index_column
from clickcast.sources.storage import materialize as materialize_table

DICTIONARY_COLUMNS = ("column_name", "value", "count", "index")

# Largest dictionary (rows) that is broadcast whole; about 100 MB of strings.
BROADCAST_MAX_ROWS = 1_000_000

# Longer values (characters) are joined by their SHA-256 digests, 65 characters
# with a mark, so that free text can't make a broadcast large.
LONGEST_KEY = 64

# Bits that monotonically_increasing_id() keeps for the row number in a partition.
_ROW_BITS = 33


def stacked(df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """One (column_name, value) row per input row and listed column."""
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in columns
        ]
    )
    return df.select(F.inline(pairs))


def value_counts(df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Rows per (column_name, value) over all rows, repeats counted; NULL is no value."""
    return (
        stacked(df, columns)
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def _utf16_key(value: Column) -> Column:
    # Big-endian UTF-16 bytes compare like Java strings (by UTF-16 code unit).
    return F.encode(value, "UTF-16BE")


def rank_by_count(counts: DataFrame, partitions: int | None = None) -> DataFrame:
    """Add ``index``: 0-based rank per column_name by falling count, then value.

    ``counts`` holds distinct (column_name, value) pairs with their ``count``.
    The ordered rows are written once, with their partition and place: a range
    shuffle planned a second time may sample other boundaries, and its offsets
    would then belong to other rows.
    """
    order = [F.col("column_name"), F.col("count").desc(), F.col("_key")]
    ordered = (
        counts.withColumn("_key", _utf16_key(F.col("value")))
        .repartitionByRange(*([partitions] if partitions else []), *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_pos",
            F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1)),
        )
        .drop("_key")
    )
    ordered = materialize_table(ordered, "ordered-counts")
    # Per partition and column: how many values, and where they start.
    spans = ordered.groupBy("_part", "column_name").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy("column_name").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # At most (partitions x columns) rows: a bounded broadcast.
    ranked = ordered.join(F.broadcast(spans), ["_part", "column_name"])
    return ranked.select(
        "column_name",
        "value",
        "count",
        (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("double").alias("index"),
    )


def build_dictionaries(
    df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS, materialize: bool = True
) -> DataFrame:
    """Dictionaries of ``columns``: column_name, value, count, index.

    With ``materialize`` the counts are written to the session's shared folder
    before ranking, which cuts the lineage and keeps the ranking stable if an
    executor is lost.
    """
    counts = value_counts(df, columns)
    if materialize:
        counts = materialize_table(counts, "value-counts")
    return rank_by_count(counts)


def build_dictionaries_with_sizes(
    df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS, also_count: Sequence[str] = ()
) -> tuple[DataFrame, dict[str, int], dict[str, dict[str, int]]]:
    """Dictionaries, their sizes, and the value counts of a few more columns, in one pass.

    ``also_count`` names columns with a handful of values (a boolean label,
    say) whose counts are wanted too; they ride along in the same aggregation
    and come back as plain dictionaries instead of being ranked.
    """
    extra = list(also_count)
    counts = materialize_table(value_counts(df, [*columns, *extra]), "value-counts")
    extra_counts: dict[str, dict[str, int]] = {c: {} for c in extra}
    if extra:
        for r in counts.filter(F.col("column_name").isin(*extra)).collect():
            extra_counts[r["column_name"]][r["value"]] = int(r["count"])
        counts = counts.filter(~F.col("column_name").isin(*extra))
    sizes = dictionary_sizes(counts)
    return rank_by_count(counts), sizes, extra_counts


def dictionary_sizes(dictionaries: DataFrame) -> dict[str, int]:
    """Number of values per column (one small row per column reaches the driver)."""
    rows = dictionaries.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()
    return {r["column_name"]: int(r["n"]) for r in rows}


def nominal_metadata(name: str, size: int) -> dict:
    """ML attribute metadata that marks an index column as categorical."""
    return {"ml_attr": {"type": "nominal", "name": name, "num_vals": int(size)}}


def _join_key(value: Column) -> Column:
    """The value itself, or its digest if it is long; a digest is longer than any value that stands for itself."""
    value = value.cast("string")
    return F.when(F.length(value) > LONGEST_KEY, F.concat(F.lit("#"), F.sha2(value, 256))).otherwise(value)


def _lookup(
    df: DataFrame,
    column: str,
    entries: DataFrame,
    size: int,
    out: str,
    broadcast_max_rows: int,
) -> DataFrame:
    """Left-join ``df[column]`` with one dictionary's (value, index) entries."""
    table = entries.select(_join_key(F.col("value")).alias("_v"), F.col("index").alias("_i"))
    if size <= broadcast_max_rows:
        joined = df.join(F.broadcast(table), _join_key(df[column]) == F.col("_v"), "left")
        return joined.drop("_v").withColumnRenamed("_i", out)
    hot = table.filter(F.col("_i") < broadcast_max_rows)
    cold = table.filter(F.col("_i") >= broadcast_max_rows).select(
        F.col("_v").alias("_cv"), F.col("_i").alias("_ci"), F.lit(0).alias("_cs")
    )
    first = df.join(F.broadcast(hot), _join_key(df[column]) == F.col("_v"), "left").drop("_v")
    # Rows already resolved get a salt that spreads them over the shuffle and
    # never matches the rare side (salt 0), so frequent values cannot pile up.
    salted = first.withColumn(
        "_s",
        F.when(F.col("_i").isNull(), F.lit(0)).otherwise(F.spark_partition_id() + F.lit(1)),
    )
    second = salted.join(
        cold,
        (_join_key(salted[column]) == F.col("_cv")) & (F.col("_s") == F.col("_cs")),
        "left",
    )
    return second.withColumn(out, F.coalesce("_i", "_ci")).drop("_i", "_ci", "_cv", "_cs", "_s")


def encode_with_dictionaries(
    df: DataFrame,
    dictionaries: DataFrame,
    columns: Sequence[str] = FEATURE_COLUMNS,
    handle_unseen: str = "error",
    sizes: dict[str, int] | None = None,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Add ``<column>Index`` for each column from its dictionary.

    ``handle_unseen``: ``"error"`` fails on a value missing from the dictionary
    (NULL included); ``"keep"`` gives it the index ``k``, the dictionary size.
    Each index column carries nominal metadata (``k`` or ``k + 1`` values) so
    that tree learners treat it as categorical.
    """
    if handle_unseen not in ("error", "keep"):
        raise ValueError("handle_unseen must be 'error' or 'keep'")
    sizes = sizes if sizes is not None else dictionary_sizes(dictionaries)
    out = df
    for c in columns:
        k = sizes.get(c, 0)
        name = index_column(c)
        entries = dictionaries.filter(F.col("column_name") == F.lit(c))
        out = _lookup(out, c, entries, k, name, broadcast_max_rows)
        if handle_unseen == "keep":
            value = F.coalesce(F.col(name), F.lit(float(k)))
            meta = nominal_metadata(name, k + 1)
        else:
            value = F.when(
                F.col(name).isNull(),
                F.raise_error(F.concat(F.lit(f"unseen value in {c}: "), F.coalesce(F.col(c), F.lit("NULL")))),
            ).otherwise(F.col(name))
            meta = nominal_metadata(name, k)
        out = out.withColumn(name, value.cast("double").alias(name, metadata=meta))
    return out
