"""Numeric encodings of booleans and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def boolean_as_number(column: str | Column) -> Column:
    """true -> 1.0, false -> 0.0, NULL stays NULL (a missing label is never 'no click')."""
    c = F.col(column) if isinstance(column, str) else column
    return c.cast("double")


def prediction_as_boolean(column: str | Column) -> Column:
    """True only for exactly 1.0, false for any other number, NULL for NULL."""
    c = F.col(column) if isinstance(column, str) else column
    return c == F.lit(1.0)
