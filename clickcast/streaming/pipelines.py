"""Cleaning, ingest, encoding and scoring as Structured Streaming queries.

Every query writes through Spark's file sink with a checkpoint folder: the
sink's commit log records which micro-batches are written, and the checkpoint
records which input files each batch read, so a query stopped at any point
and started again with the same checkpoint resumes without losing or
repeating a row. Streams read Parquet files as they land in a folder; a glob
path selects files by name.

The only stateful query keeps the feature value counts in Spark's state store
(also under the checkpoint) and appends each batch's changed counts to a
table, with a compacted snapshot every so many batches. Counts only grow, so
the latest count of a value is the largest one seen, and a batch replayed
after a restart adds nothing new.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickcast.functions.cleaning import clean_impressions
from clickcast.operators.dictionary import rank_by_count, stacked
from clickcast.operators.history import latest_rows
from clickcast.operators.result import project_result
from clickcast.plans.requests import encode_requests
from clickcast.schema import FEATURE_COLUMNS, IMPRESSION_COLUMNS, IMPRESSION_SCHEMA, index_column
from clickcast.operators.forest import scored
from clickcast.sources import json_lines, model_store, storage

LINE_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the rows of Parquet files arriving at ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _run(
    df: DataFrame,
    output: str,
    checkpoint: str,
    name: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(output)


def clean_stream(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append cleaned impressions (all 15 columns) to the Parquet table ``output``."""
    return _run(clean_impressions(stream.select(*IMPRESSION_COLUMNS)), output, checkpoint, available_now=available_now)


def ingest_stream(
    lines: DataFrame,
    typed_output: str,
    quarantine_output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Add typed rows to one table and quarantined lines to another, parsing each line once.

    Every batch is a folder of its own in both tables (column ``batch_id``),
    which appears whole; a batch that is replayed after a stop adds only the
    folder that was still missing.
    """
    names = [f.name for f in IMPRESSION_SCHEMA.fields]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = storage.materialize(json_lines.parse_typed(batch.select("source", "line_no", "line")), "parsed-lines")
        for table, fits, columns in ((typed_output, True, names), (quarantine_output, False, ["line"])):
            staging = f"{table}/_staging-{uuid.uuid4().hex[:12]}"
            parsed.filter(F.col("_fits") == fits).select("source", "line_no", *columns).write.parquet(staging)
            storage.rename(spark, staging, f"{table}/batch_id={batch_id}")

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def encode_stream(
    requests: DataFrame,
    dictionaries: DataFrame,
    sizes: dict[str, int],
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append requests encoded with fixed dictionaries (unseen values get index k)."""
    encoded = encode_requests(requests, dictionaries, sizes).select(
        "impid", *FEATURE_COLUMNS, *[index_column(c) for c in FEATURE_COLUMNS]
    )
    return _run(encoded, output, checkpoint, available_now=available_now)


def score_stream(
    spark: SparkSession,
    requests: DataFrame,
    model_location: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the 13-column predictions of requests, scored by the stored model loaded once."""
    stored = model_store.load_model(spark, model_location)
    rows = scored(stored.forest, encode_requests(requests, stored.dictionaries, stored.dictionary_sizes))
    return _run(project_result(rows), output, checkpoint, available_now=available_now)


def count_stream(
    impressions: DataFrame,
    counts_table: str,
    checkpoint: str,
    columns: Sequence[str] = FEATURE_COLUMNS,
    available_now: bool = True,
    snapshot_every: int = 50,
) -> StreamingQuery:
    """Keep running counts of the cleaned feature values across batches and restarts.

    Each batch appends the counts it changed under ``<counts_table>/updates``,
    partitioned by batch id. Every ``snapshot_every`` batches the latest count
    of every value is written as a new snapshot folder, so reading the current
    counts touches one snapshot and the few batches after it, however long the
    stream has run. A batch that is replayed writes its snapshot anew, under
    another name.
    """
    cleaned = clean_impressions(impressions.select(*IMPRESSION_COLUMNS))
    counts = stacked(cleaned, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    spark = impressions.sparkSession

    def append(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("append")
            .partitionBy("batch_id")
            .parquet(f"{counts_table}/updates")
        )
        if batch_id > 0 and batch_id % snapshot_every == 0:
            latest_counts(spark, counts_table).write.parquet(
                f"{counts_table}/snapshot-{batch_id:012d}-{uuid.uuid4().hex[:12]}"
            )

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(append)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _latest_snapshot(spark: SparkSession, counts_table: str) -> tuple[str | None, int]:
    done = [
        n
        for n in storage.list_names(spark, counts_table)
        if n.startswith("snapshot-") and storage.exists(spark, f"{counts_table}/{n}/_SUCCESS")
    ]
    if not done:
        return None, -1
    name = max(done)
    return f"{counts_table}/{name}", int(name.split("-")[1])


def latest_counts(spark: SparkSession, counts_table: str) -> DataFrame:
    """The current count of every value: the newest snapshot plus the batches after it.

    Counts only grow, so the largest count seen for a value is its current
    one, and a batch written twice after a restart changes nothing.
    """
    snapshot, upto = _latest_snapshot(spark, counts_table)
    updates = (
        spark.read.parquet(f"{counts_table}/updates")
        .filter(F.col("batch_id") > F.lit(upto))
        .select("column_name", "value", "count")
    )
    if snapshot is not None:
        updates = updates.unionByName(spark.read.parquet(snapshot).select("column_name", "value", "count"))
    return updates.groupBy("column_name", "value").agg(F.max("count").alias("count"))


def current_dictionaries(spark: SparkSession, counts_table: str) -> DataFrame:
    """The dictionaries as of the latest batch, ranked."""
    return rank_by_count(storage.materialize(latest_counts(spark, counts_table), "current-counts"))


def latest_stream(
    impressions: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    snapshot_every: int = 50,
) -> StreamingQuery:
    """Keep a table with the latest version of each impression, however late or often its records arrive.

    Each batch adds the latest version of the ids it holds, in a folder of its
    own under ``<table>/updates`` that appears whole and only once, also if the
    batch is replayed after a stop. Every ``snapshot_every`` batches the
    versions that still count are written as a new snapshot. ``latest_versions``
    reads the current state at any time. No version is forgotten, so a record that comes
    weeks late is compared with what it would replace.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staging = f"{table}/_staging-{uuid.uuid4().hex[:12]}"
        latest_rows(batch, columns=IMPRESSION_COLUMNS).write.parquet(staging)
        storage.make_dirs(spark, f"{table}/updates")
        storage.rename(spark, staging, f"{table}/updates/batch_id={batch_id}")
        if batch_id > 0 and batch_id % snapshot_every == 0 and _latest_snapshot(spark, table)[1] < batch_id:
            latest_versions(spark, table).write.parquet(f"{table}/snapshot-{batch_id:012d}-{uuid.uuid4().hex[:12]}")

    writer = impressions.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_versions(spark: SparkSession, table: str) -> DataFrame:
    """The latest version of each impression that ``latest_stream`` has read so far: the newest snapshot and the batches since."""
    if not storage.exists(spark, f"{table}/updates"):
        return spark.createDataFrame([], IMPRESSION_SCHEMA)
    snapshot, upto = _latest_snapshot(spark, table)
    rows = spark.read.parquet(f"{table}/updates").where(F.col("batch_id") > upto).select(*IMPRESSION_COLUMNS)
    if snapshot is not None:
        rows = rows.unionByName(spark.read.parquet(snapshot))
    return latest_rows(rows, columns=IMPRESSION_COLUMNS)
