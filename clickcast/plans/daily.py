"""The daily run: take in new deliveries, retrain on the whole log, predict clicks for the day's requests.

The log is a table of impressions that remembers where delivered rows came from
(``source`` and ``line_no``; null for rows that came another way). Every run
writes its log into a new folder and leaves the one before as it was, so a run
that stopped can be repeated in another folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.operators.forest import DEFAULT_SEED
from clickcast.operators.history import latest_rows
from clickcast.plans import click_job, requests
from clickcast.schema import IMPRESSION_COLUMNS
from clickcast.sources import json_lines, storage

ORIGIN = ("source", "line_no")


def add_deliveries(log: DataFrame, delivered: DataFrame) -> DataFrame:
    """The log with delivered rows: the latest version of each impression, whichever of both holds it.

    Rows without ``impid`` have no versions and all stay, but a line that is
    delivered again is known by its source and number. Adding the same deliveries
    twice therefore changes nothing.
    """
    columns = [*IMPRESSION_COLUMNS, *ORIGIN]
    kinds = {c: delivered.schema[c].dataType for c in ORIGIN}
    missing = {c: F.lit(None).cast(kinds[c]) for c in ORIGIN if c not in log.columns}
    rows = log.withColumns(missing).select(*columns).unionByName(delivered.select(*columns))
    again = F.col("impid").isNull() & F.col("source").isNotNull()
    once = rows.where(again).dropDuplicates(list(ORIGIN))
    return latest_rows(rows.where(~again), columns=columns).unionByName(once)


@dataclass
class DailyRun:
    """What a run wrote."""

    log: str
    quarantine: str
    predictions: str
    model: str


def run_day(
    spark: SparkSession,
    log: DataFrame,
    lines: DataFrame,
    bid_requests: DataFrame,
    output: str,
    model_location: str,
    seed: int = DEFAULT_SEED,
    single_file: bool = True,
    **forest_settings,
) -> DailyRun:
    """Add the impression ``lines`` to the ``log``, retrain the click model on it, and score ``bid_requests``.

    Writes into the new folder ``output``: ``log`` for the next day, ``quarantine``
    with the lines that don't fit, ``report`` with their numbers, and ``predictions``
    as CSV. The model becomes the newest at ``model_location``. Fails if
    ``output`` exists.
    """
    if storage.exists(spark, output):
        raise FileExistsError(f"output folder already exists: {output}")
    run = DailyRun(f"{output}/log", f"{output}/quarantine", f"{output}/predictions", "")
    json_lines.ingest(lines, f"{output}/delivered", run.quarantine, ORIGIN, report_path=f"{output}/report")
    add_deliveries(log, spark.read.parquet(f"{output}/delivered")).write.parquet(run.log)
    work = storage.scratch_dir(spark, "daily-run")
    prepared = click_job.prepare(spark, spark.read.parquet(run.log), work)
    run.model = click_job.train(spark, prepared, model_location, work, seed, **forest_settings)
    requests.score_requests_to_csv(spark, bid_requests, model_location, run.predictions, single_file)
    return run
