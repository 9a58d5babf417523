"""Reading the impression tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables (``<name>.parquet``)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail early when a needed column is missing.

    Checked against ``df.columns`` because some names (``user``) would otherwise
    silently resolve to a session function instead of a column.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal the rows over ``partitions``, or leave them as they are.

    Worth its shuffle for one small file that many cores are to work on; the
    caller knows, so nothing is measured here.
    """
    return df.repartition(partitions) if partitions else df
