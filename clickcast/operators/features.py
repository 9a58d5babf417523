"""Feature vectors for the click forest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame

from clickcast.schema import FEATURE_COLUMNS, index_column

FEATURE_INDEX_COLUMNS = tuple(index_column(c) for c in FEATURE_COLUMNS)


def assemble_features(
    df: DataFrame,
    inputs: Sequence[str] = FEATURE_INDEX_COLUMNS,
    out: str = "features",
) -> DataFrame:
    """Pack the index columns, in the given order, into one vector column.

    The nominal metadata of the inputs is carried into the vector, which is how
    the forest learns that every slot is categorical. A NULL input fails.
    """
    return VectorAssembler(inputCols=list(inputs), outputCol=out, handleInvalid="error").transform(df)


def as_array(column: str | Column) -> Column:
    """A vector column as ``array<double>``."""
    return vector_to_array(column, "float64")
