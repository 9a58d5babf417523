"""Streaming jobs over a folder of impression tables.

Each function streams one of the given tables through a query until all of
it is processed (an available-now trigger), then returns the table the query
appended to. Outputs and checkpoints go to fresh folders under the session's
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcast.functions.cleaning import clean_impressions
from clickcast.operators.dictionary import build_dictionaries, dictionary_sizes
from clickcast.plans import click_job
from clickcast.schema import IMPRESSION_COLUMNS, IMPRESSION_SCHEMA, REQUEST_SCHEMA
from clickcast.sources import storage
from clickcast.sources.tables import read_table
from clickcast.streaming import pipelines


def table_glob(tables_dir: str, name: str) -> str:
    """A glob path that matches exactly the table file ``name`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def stream_clean_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = storage.scratch_dir(spark, "stream-clean")
    stream = pipelines.parquet_stream(spark, table_glob(tables_dir, "impressions"), IMPRESSION_SCHEMA)
    pipelines.clean_stream(stream, f"{work}/cleaned", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/cleaned").select(*IMPRESSION_COLUMNS)


def stream_ingest_impression_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = storage.scratch_dir(spark, "stream-ingest")
    lines = pipelines.parquet_stream(spark, table_glob(tables_dir, "impression_lines"), pipelines.LINE_SCHEMA)
    pipelines.ingest_stream(lines, f"{work}/typed", f"{work}/quarantine", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/typed").drop("batch_id")


def _impression_dictionaries(spark: SparkSession, tables_dir: str, work: str) -> tuple[DataFrame, dict[str, int]]:
    cleaned = clean_impressions(read_table(spark, tables_dir, "impressions").select(*IMPRESSION_COLUMNS))
    build_dictionaries(cleaned).write.parquet(f"{work}/dictionaries")
    dictionaries = spark.read.parquet(f"{work}/dictionaries")
    return dictionaries, dictionary_sizes(dictionaries)


def stream_prepare_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = storage.scratch_dir(spark, "stream-encode")
    dictionaries, sizes = _impression_dictionaries(spark, tables_dir, work)
    requests = pipelines.parquet_stream(spark, table_glob(tables_dir, "bid_requests"), REQUEST_SCHEMA)
    pipelines.encode_stream(requests, dictionaries, sizes, f"{work}/encoded", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/encoded")


def stream_score_bid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = storage.scratch_dir(spark, "stream-score")
    prepared = click_job.prepare(spark, read_table(spark, tables_dir, "impressions"), work)
    location = f"{work}/model"
    click_job.train(spark, prepared, location, work)
    requests = pipelines.parquet_stream(spark, table_glob(tables_dir, "bid_requests"), REQUEST_SCHEMA)
    pipelines.score_stream(spark, requests, location, f"{work}/predictions", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/predictions")


def stream_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = storage.scratch_dir(spark, "stream-counts")
    stream = pipelines.parquet_stream(spark, table_glob(tables_dir, "impressions"), IMPRESSION_SCHEMA)
    pipelines.count_stream(stream, f"{work}/counts", f"{work}/checkpoint").awaitTermination()
    return pipelines.current_dictionaries(spark, f"{work}/counts")


def stream_latest_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of each impression, kept up to date while records arrive late, repeated or corrected."""
    work = storage.scratch_dir(spark, "stream-latest")
    stream = pipelines.parquet_stream(spark, table_glob(tables_dir, "impressions"), IMPRESSION_SCHEMA)
    pipelines.latest_stream(stream, f"{work}/latest", f"{work}/checkpoint").awaitTermination()
    return pipelines.latest_versions(spark, f"{work}/latest")
