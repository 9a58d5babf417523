"""Scoring new bid requests with a stored click model.

Requests are cleaned exactly like training impressions and encoded with the
dictionaries stored beside the model; a value the dictionaries do not hold
gets one extra 'unseen' index per feature instead of failing. The
dictionaries are never refit on requests, so a request's score does not
depend on which other requests arrive with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcast.functions.cleaning import clean_impressions
from clickcast.operators.dictionary import dictionary_sizes, encode_with_dictionaries
from clickcast.operators.features import assemble_features
from clickcast.operators.forest import scored
from clickcast.operators.result import project_result
from clickcast.schema import FEATURE_COLUMNS, RESULT_SCHEMA
from clickcast.sources import csv_export, model_store


def encode_requests(
    requests: DataFrame, dictionaries: DataFrame, sizes: dict[str, int] | None = None
) -> DataFrame:
    """Clean requests and add the four indices (unseen values get index k) and features."""
    sizes = sizes if sizes is not None else dictionary_sizes(dictionaries)
    cleaned = clean_impressions(requests)
    encoded = encode_with_dictionaries(cleaned, dictionaries, FEATURE_COLUMNS, "keep", sizes)
    return assemble_features(encoded)


def score_requests(spark: SparkSession, requests: DataFrame, model_location: str) -> DataFrame:
    """Requests scored by the newest stored model, with the model's own dictionaries."""
    stored = model_store.load_model(spark, model_location)
    return scored(stored.forest, encode_requests(requests, stored.dictionaries, stored.dictionary_sizes))


def score_requests_to_csv(
    spark: SparkSession,
    requests: DataFrame,
    model_location: str,
    output: str,
    single_file: bool = True,
) -> str:
    """Score requests with the stored model and export the 13-column result as CSV."""
    result = project_result(score_requests(spark, requests, model_location))
    return csv_export.write_csv(result, output, single_file=single_file)


def read_predictions(spark: SparkSession, output: str) -> DataFrame:
    return csv_export.read_csv(spark, output, RESULT_SCHEMA)
