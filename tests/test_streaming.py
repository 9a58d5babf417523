"""Streaming jobs: a restart between files loses and repeats nothing."""

from __future__ import annotations

from clickcast.functions.cleaning import clean_impressions
from clickcast.operators.dictionary import build_dictionaries
from clickcast.schema import IMPRESSION_COLUMNS, IMPRESSION_SCHEMA
from clickcast.sources import storage
from clickcast.streaming import pipelines
from tests.conftest import tables


def _two_arrivals(spark):
    """The odd impressions split in two halves by a Spark-made key, as two arrivals."""
    from pyspark.sql import functions as F

    df = spark.read.parquet(f"{tables('odd')}/impressions.parquet").select(*IMPRESSION_COLUMNS)
    keyed = df.withColumn("_half", F.pmod(F.xxhash64(*IMPRESSION_COLUMNS), F.lit(2)))
    return df, keyed.filter("_half = 0").drop("_half"), keyed.filter("_half = 1").drop("_half")


def test_clean_stream_resumes(spark):
    whole, first, second = _two_arrivals(spark)
    work = storage.scratch_dir(spark, "stream")
    landing = f"{work}/landing"
    first.write.parquet(f"{landing}/a")

    def stream():
        return pipelines.parquet_stream(spark, f"{landing}/*", IMPRESSION_SCHEMA)

    pipelines.clean_stream(stream(), f"{work}/out", f"{work}/ckpt").awaitTermination()
    second.write.parquet(f"{landing}/b")
    pipelines.clean_stream(stream(), f"{work}/out", f"{work}/ckpt").awaitTermination()
    pipelines.clean_stream(stream(), f"{work}/out", f"{work}/ckpt").awaitTermination()
    out = spark.read.parquet(f"{work}/out").select(*IMPRESSION_COLUMNS)
    expected = clean_impressions(whole)
    assert out.count() == whole.count()
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0


def test_running_counts_survive_restart(spark):
    whole, first, second = _two_arrivals(spark)
    work = storage.scratch_dir(spark, "counts")
    landing = f"{work}/landing"
    first.write.parquet(f"{landing}/a")

    def stream():
        return pipelines.parquet_stream(spark, f"{landing}/*", IMPRESSION_SCHEMA)

    pipelines.count_stream(stream(), f"{work}/counts", f"{work}/ckpt", snapshot_every=1).awaitTermination()
    second.write.parquet(f"{landing}/b")
    pipelines.count_stream(stream(), f"{work}/counts", f"{work}/ckpt", snapshot_every=1).awaitTermination()
    pipelines.count_stream(stream(), f"{work}/counts", f"{work}/ckpt", snapshot_every=1).awaitTermination()
    assert any(n.startswith("snapshot-") for n in storage.list_names(spark, f"{work}/counts"))
    got = pipelines.current_dictionaries(spark, f"{work}/counts")
    expected = build_dictionaries(clean_impressions(whole))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def _line_arrivals(spark):
    from pyspark.sql import functions as F

    lines = spark.read.parquet(f"{tables('odd')}/impression_lines.parquet")
    keyed = lines.withColumn("_half", F.pmod(F.xxhash64("source", "line_no"), F.lit(2)))
    return lines, keyed.filter("_half = 0").drop("_half"), keyed.filter("_half = 1").drop("_half")


def test_ingest_stream_resumes_like_the_batch_ingest(spark):
    from clickcast.sources import json_lines

    whole, first, second = _line_arrivals(spark)
    work = storage.scratch_dir(spark, "ingest-stream")
    landing = f"{work}/landing"

    def run():
        stream = pipelines.parquet_stream(spark, f"{landing}/*", pipelines.LINE_SCHEMA)
        pipelines.ingest_stream(stream, f"{work}/typed", f"{work}/bad", f"{work}/ckpt").awaitTermination()

    first.write.parquet(f"{landing}/a")
    run()
    second.write.parquet(f"{landing}/b")
    run()
    run()
    json_lines.ingest(whole, f"{work}/batch-typed", f"{work}/batch-bad")
    for name in ("typed", "bad"):
        streamed = spark.read.parquet(f"{work}/{name}").drop("batch_id")
        batch = spark.read.parquet(f"{work}/batch-{name}").select(*streamed.columns)
        assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_counts_survive_a_replayed_snapshot(spark, scratch):
    for name in ("snapshot-000000000001-aa", "snapshot-000000000002-bb"):
        spark.createDataFrame([("os", "ios", 5)], "column_name string, value string, count long").write.parquet(f"{scratch}/{name}")
    # the replayed batch wrote its updates and its snapshot again; one attempt stopped half-way
    storage.make_dirs(spark, f"{scratch}/snapshot-000000000003-cc")
    later = spark.createDataFrame([("os", "ios", 7, 3), ("os", "ios", 7, 3), ("os", "ios", 5, 2)], "column_name string, value string, count long, batch_id int")
    later.write.partitionBy("batch_id").parquet(f"{scratch}/updates")
    assert [tuple(r) for r in pipelines.latest_counts(spark, scratch).collect()] == [("os", "ios", 7)]


def test_latest_versions_survive_stops(spark, scratch):
    from clickcast.operators.history import latest_rows

    whole, first, second = _two_arrivals(spark)

    def run():
        stream = pipelines.parquet_stream(spark, f"{scratch}/landing/*", IMPRESSION_SCHEMA, max_files_per_trigger=1)
        pipelines.latest_stream(stream, f"{scratch}/latest", f"{scratch}/ckpt", snapshot_every=2).awaitTermination()

    assert pipelines.latest_versions(spark, f"{scratch}/latest").count() == 0
    # the later half of the versions arrives first
    second.repartition(2).write.parquet(f"{scratch}/landing/a")
    run()
    now = pipelines.latest_versions(spark, f"{scratch}/latest")
    assert now.exceptAll(latest_rows(second)).count() == 0 == latest_rows(second).exceptAll(now).count()
    first.repartition(3).write.parquet(f"{scratch}/landing/b")
    # an earlier attempt stopped while it wrote this snapshot
    storage.make_dirs(spark, f"{scratch}/latest/snapshot-000000000004-stopped")
    run()
    run()
    assert len([n for n in storage.list_names(spark, f"{scratch}/latest") if n.startswith("snapshot-")]) == 3
    now = pipelines.latest_versions(spark, f"{scratch}/latest")
    expected = latest_rows(whole)
    assert now.exceptAll(expected).count() == 0 == expected.exceptAll(now).count()
