"""Column expressions that clean raw impressions.

All of them are built-in Spark expressions, so cleaning stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.schema import BIDFLOOR_COLUMN, FILLED_TEXT_COLUMNS

# Text that stands for a missing category, and the prefix of IAB category codes.
MISSING_TEXT = "null"
IAB_PREFIX = "IAB"


def filled_text(column: str | Column, marker: str = MISSING_TEXT) -> Column:
    """The value, or ``marker`` when it is NULL. Empty strings are kept."""
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(c, F.lit(marker))


def filled_number(column: str | Column, value: float = 0.0) -> Column:
    """The value, or ``value`` when it is NULL or NaN."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(c.isNull() | F.isnan(c), F.lit(value)).otherwise(c)


def first_free_interest(
    column: str | Column,
    marker: str = MISSING_TEXT,
    prefix: str = IAB_PREFIX,
    separator: str = ",",
) -> Column:
    """First token of a separated interest list that is not a category code.

    Tokens are split on ``separator``; trailing empty tokens are dropped while
    leading and inner ones are kept. The first token that neither starts with
    ``prefix`` (case-sensitive) nor equals ``marker`` wins; with none,
    ``marker``. NULL counts as ``marker`` and the empty string stays empty.
    Nothing is trimmed.
    """
    c = filled_text(column, marker)
    stripped = F.rtrim(c, F.lit(separator))
    tokens = F.split(stripped, _regex_literal(separator))
    free = F.filter(tokens, lambda t: ~t.startswith(prefix) & (t != F.lit(marker)))
    return (
        F.when(c == F.lit(""), F.lit(""))
        .when(stripped == F.lit(""), F.lit(marker))
        .otherwise(F.coalesce(F.get(free, 0), F.lit(marker)))
    )


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)


def fill_missing_text(df: DataFrame, columns: Iterable[str] = FILLED_TEXT_COLUMNS) -> DataFrame:
    """Replace NULL in the given text columns by the text 'null'."""
    return df.withColumns({c: filled_text(c) for c in columns})


def fill_missing_numbers(df: DataFrame, columns: Iterable[str] = (BIDFLOOR_COLUMN,)) -> DataFrame:
    """Replace NULL and NaN in the given numeric columns by 0.0."""
    return df.withColumns({c: filled_number(c) for c in columns})


def clean_impressions(df: DataFrame) -> DataFrame:
    """All cleaning of the click job, applied to an impression-shaped DataFrame.

    The five categorical text columns lose their NULLs, the bid floor its NULLs
    and NaNs, and ``interests`` is reduced to its first free token. Every other
    column passes through unchanged, so repeated rows stay repeated.
    """
    present = set(df.columns)
    changes = {c: filled_text(c) for c in FILLED_TEXT_COLUMNS if c in present}
    if BIDFLOOR_COLUMN in present:
        changes[BIDFLOOR_COLUMN] = filled_number(BIDFLOOR_COLUMN)
    if "interests" in present:
        changes["interests"] = first_free_interest("interests")
    return df.withColumns(changes)
