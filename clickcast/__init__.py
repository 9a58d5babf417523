"""Click prediction for ad impressions, built on Spark DataFrames and MLlib.

The package turns raw impression logs (JSON Lines or Parquet) into a trained
random-forest click model and per-impression click predictions:

* ``sources``    read impression lines, write CSV results, store models
* ``functions``  column expressions used in cleaning and encoding
* ``operators``  dictionaries, quantile buckets, feature vectors, the forest,
                 data-quality profiles
* ``plans``      whole jobs: prepare, train, score, export, evaluate
* ``streaming``  the same cleaning, ingest and scoring as streaming queries
"""

from clickcast.schema import (
    FEATURE_COLUMNS,
    IMPRESSION_SCHEMA,
    REQUEST_SCHEMA,
    RESULT_COLUMNS,
    RESULT_SCHEMA,
)

__all__ = [
    "FEATURE_COLUMNS",
    "IMPRESSION_SCHEMA",
    "REQUEST_SCHEMA",
    "RESULT_COLUMNS",
    "RESULT_SCHEMA",
]
