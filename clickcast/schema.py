"""Declared record layouts of impressions, bid requests and results."""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 declared impression fields, in declared order. Every field is nullable.
IMPRESSION_SCHEMA = T.StructType(
    [
        T.StructField("impid", T.StringType()),
        T.StructField("appOrSite", T.StringType()),
        T.StructField("bidfloor", T.DoubleType()),
        T.StructField("city", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("interests", T.StringType()),
        T.StructField("label", T.BooleanType()),
        T.StructField("media", T.StringType()),
        T.StructField("network", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("size", T.ArrayType(T.LongType())),
        T.StructField("timestamp", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("user", T.StringType()),
    ]
)

IMPRESSION_COLUMNS = tuple(f.name for f in IMPRESSION_SCHEMA.fields)

# Bid requests carry the impression fields without the click label.
REQUEST_SCHEMA = T.StructType([f for f in IMPRESSION_SCHEMA.fields if f.name != "label"])

# Categorical text columns whose missing values become the text 'null'.
FILLED_TEXT_COLUMNS = ("exchange", "interests", "os", "publisher", "type")

# The forest's four features, in vector order.
FEATURE_COLUMNS = ("type", "exchange", "os", "interests")

LABEL_COLUMN = "label"
BIDFLOOR_COLUMN = "bidfloor"

# The result: the predicted click under the name `label`, then twelve carried columns.
RESULT_COLUMNS = (
    "label",
    "appOrSite",
    "bidfloor",
    "city",
    "exchange",
    "impid",
    "interests",
    "media",
    "network",
    "os",
    "timestamp",
    "type",
    "user",
)

RESULT_SCHEMA = T.StructType(
    [T.StructField("label", T.BooleanType())]
    + [IMPRESSION_SCHEMA[name] for name in RESULT_COLUMNS[1:]]
)


def index_column(name: str) -> str:
    """Name of the numeric index column derived from ``name``."""
    return f"{name}Index"
