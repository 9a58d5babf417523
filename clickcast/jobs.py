"""Ready-to-run jobs over a folder of impression tables.

Every function takes a ``SparkSession`` and ``tables_dir``, a folder holding
``impressions.parquet``, ``bid_requests.parquet`` and
``impression_lines.parquet``, and returns a DataFrame. Jobs that store models
or write exports put them in fresh folders under the session's shared
checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcast.functions.cleaning import (
    clean_impressions,
    filled_number,
    filled_text,
    first_free_interest,
)
from clickcast.functions.encoding import boolean_as_number
from clickcast.functions.event_time import event_day, event_millis
from clickcast.operators import audience, budget, history, profile, robots
from clickcast.operators.buckets import bucket_of, exact_median_cut, quantile_cuts
from clickcast.operators.dictionary import build_dictionaries
from clickcast.operators.features import as_array
from clickcast.operators.forest import (
    DEFAULT_SEED,
    forest_nodes,
    model_summary,
    scored,
    train_forest,
    training_rows,
    tree_summary,
)
from clickcast.operators.ordered import values_at
from clickcast.operators.result import project_result
from clickcast.plans import click_job, daily, evaluation, requests, retraining
from clickcast.schema import (
    FEATURE_COLUMNS,
    FILLED_TEXT_COLUMNS,
    IMPRESSION_COLUMNS,
    RESULT_COLUMNS,
    RESULT_SCHEMA,
    index_column,
)
from clickcast.sources import csv_export, json_lines, model_store, storage
from clickcast.sources.tables import read_table

IMPRESSIONS = "impressions"
BID_REQUESTS = "bid_requests"
IMPRESSION_LINES = "impression_lines"


def _impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, IMPRESSIONS)


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_impressions(_impressions(spark, tables_dir).select(*IMPRESSION_COLUMNS))


def _prepared(spark: SparkSession, tables_dir: str) -> click_job.Prepared:
    work = storage.scratch_dir(spark, "prepare")
    return click_job.prepare(spark, _impressions(spark, tables_dir), work)


# --- reading impression lines -------------------------------------------------


def json_scan_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impression lines read with an inferred schema, corrupt lines kept as text."""
    return json_lines.infer_and_scan(spark, read_table(spark, tables_dir, IMPRESSION_LINES))


def json_scan_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impression lines read with the declared 15-field schema."""
    return json_lines.scan_typed(read_table(spark, tables_dir, IMPRESSION_LINES))


def json_field_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which JSON kinds each top-level key of the impression lines takes, and how often."""
    return json_lines.field_kinds(read_table(spark, tables_dir, IMPRESSION_LINES))


def ingest_impression_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed impression rows with their source and line number; bad lines are quarantined."""
    work = storage.scratch_dir(spark, "ingest")
    json_lines.ingest(
        read_table(spark, tables_dir, IMPRESSION_LINES),
        f"{work}/typed",
        f"{work}/quarantine",
        report_path=f"{work}/report",
    )
    return spark.read.parquet(f"{work}/typed")


# --- cleaning -------------------------------------------------------------------


def fill_null_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """impid and the five categorical text columns with NULL replaced by the text 'null'."""
    df = _impressions(spark, tables_dir)
    return df.select("impid", *[filled_text(c).alias(c) for c in FILLED_TEXT_COLUMNS])


def fill_null_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """impid and the bid floor with NULL and NaN replaced by 0.0."""
    df = _impressions(spark, tables_dir)
    return df.select("impid", filled_number("bidfloor").alias("bidfloor"))


def first_free_interest_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """impid, the raw interest list and its first token that is not an IAB category code."""
    df = _impressions(spark, tables_dir)
    return df.select("impid", "interests", first_free_interest("interests").alias("interest_token"))


def encode_booleans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """impid, the click label and its numeric form (1.0, 0.0, NULL stays NULL)."""
    df = _impressions(spark, tables_dir)
    return df.select("impid", "label", boolean_as_number("label").alias("labelIndex"))


def clean_impressions_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 15 impression columns after the job's cleaning; one row per input row."""
    return _cleaned(spark, tables_dir)


# --- dictionaries, buckets, features -------------------------------------------------


def category_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four feature dictionaries: value, row count and frequency rank per column."""
    return build_dictionaries(_cleaned(spark, tables_dir))


def encode_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each impression's cleaned features and their dictionary indices."""
    prepared = _prepared(spark, tables_dir).table(spark)
    return prepared.select(
        "impid", *FEATURE_COLUMNS, *[index_column(c) for c in FEATURE_COLUMNS]
    )


def quantile_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three bucket boundaries of the filled bid floor: -inf, the approximate median, +inf."""
    cuts = quantile_cuts(_cleaned(spark, tables_dir), "bidfloor", 2)
    points = [float("-inf"), *cuts, float("inf")]
    return spark.createDataFrame(list(enumerate(points)), "split_index int, cut double")


def quantile_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each impression's filled bid floor and its half (0.0 below the median cut, 1.0 at or above)."""
    cleaned = _cleaned(spark, tables_dir)
    cuts = quantile_cuts(cleaned, "bidfloor", 2)
    return cleaned.select("impid", "bidfloor", bucket_of("bidfloor", cuts).alias("bidfloorIndex"))


def bidfloor_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each impression's filled bid floor in ten approximate equal-frequency buckets."""
    cleaned = _cleaned(spark, tables_dir)
    cuts = quantile_cuts(cleaned, "bidfloor", 10)
    return cleaned.select("impid", "bidfloor", bucket_of("bidfloor", cuts).alias("bucket"))


def bidfloor_cut_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact median of the filled bid floor and the rows on each side, to check the approximate cut."""
    return exact_median_cut(_cleaned(spark, tables_dir), "bidfloor")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each impression's feature vector (type, exchange, os, interest indices) as a list."""
    prepared = _prepared(spark, tables_dir).table(spark)
    return prepared.select("impid", as_array("features").alias("features"))


def prepare_click_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared training table: cleaned features, indices, numeric label, bid-floor bucket, vector."""
    prepared = _prepared(spark, tables_dir).table(spark)
    return prepared.select(
        "impid",
        *FEATURE_COLUMNS,
        "bidfloor",
        "label",
        *[index_column(c) for c in FEATURE_COLUMNS],
        "labelIndex",
        "bidfloorIndex",
        as_array("features").alias("features"),
    )


def encode_unseen_keep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bid requests encoded with the impression dictionaries; unseen values get index k."""
    dictionaries = build_dictionaries(_cleaned(spark, tables_dir))
    encoded = requests.encode_requests(
        read_table(spark, tables_dir, BID_REQUESTS), storage.materialize(dictionaries, "dictionaries")
    )
    return encoded.select("impid", *FEATURE_COLUMNS, *[index_column(c) for c in FEATURE_COLUMNS])


# --- the forest -------------------------------------------------------------------


def forest_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the click forest on the prepared impressions; one row per tree."""
    forest = train_forest(_prepared(spark, tables_dir).table(spark))
    return tree_summary(spark, forest)


def forest_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class vote sums, click probability and predicted class of every prepared impression."""
    prepared = _prepared(spark, tables_dir).table(spark)
    forest = train_forest(prepared)
    return scored(forest, prepared).select(
        "impid",
        "raw_false",
        "raw_true",
        (F.col("raw_true") / F.lit(float(forest.getNumTrees))).alias("probability_true"),
        "prediction",
    )


def _trained(spark: SparkSession, tables_dir: str) -> tuple[click_job.Prepared, str]:
    work = storage.scratch_dir(spark, "train")
    prepared = click_job.prepare(spark, _impressions(spark, tables_dir), work)
    location = f"{work}/model"
    click_job.train(spark, prepared, location, work)
    return prepared, location


def train_click_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and store the forest; one row describing the stored model."""
    prepared, location = _trained(spark, tables_dir)
    stored = model_store.load_model(spark, location)
    labelled = training_rows(prepared.table(spark)).count()
    return model_summary(spark, stored.forest, labelled)


def model_save(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a forest where an older one is stored; check the stored one scores alike."""
    work = storage.scratch_dir(spark, "model-save")
    prepared = click_job.prepare(spark, _impressions(spark, tables_dir), work)
    rows = prepared.table(spark)
    location = f"{work}/model"
    dictionaries = prepared.dictionaries(spark)
    older = train_forest(rows, seed=DEFAULT_SEED + 1, numTrees=3)
    model_store.save_model(spark, location, older, dictionaries, prepared.bidfloor_cut)
    forest = train_forest(rows)
    model_store.save_model(spark, location, forest, dictionaries, prepared.bidfloor_cut)
    stored = model_store.load_model(spark, location).forest
    same = _same_scores(forest, stored, rows)
    return spark.createDataFrame(
        [(stored.getNumTrees, stored.numFeatures, stored.numClasses, same)],
        "num_trees int, num_features int, num_classes int, same_scores boolean",
    )


def _both_scores(before: RandomForestClassificationModel, after: RandomForestClassificationModel, rows: DataFrame) -> DataFrame:
    first = scored(before, rows).select(
        "impid",
        "features",
        F.col("click_probability").alias("probability_before"),
        F.col("prediction").alias("prediction_before"),
    )
    return scored(after, first).select(
        "impid", "click_probability", "prediction", "probability_before", "prediction_before"
    )


def _same_scores(before: RandomForestClassificationModel, after: RandomForestClassificationModel, rows: DataFrame) -> bool:
    both = _both_scores(before, after, rows)
    differing = both.filter(
        ~(F.col("click_probability").eqNullSafe(F.col("probability_before")))
    ).limit(1).count()
    return differing == 0


def model_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of a stored-then-loaded forest beside those of the forest before storing."""
    work = storage.scratch_dir(spark, "model-load")
    prepared = click_job.prepare(spark, _impressions(spark, tables_dir), work)
    rows = prepared.table(spark)
    forest = train_forest(rows)
    location = f"{work}/model"
    model_store.save_model(spark, location, forest, prepared.dictionaries(spark), prepared.bidfloor_cut)
    loaded = model_store.load_model(spark, location).forest
    return _both_scores(forest, loaded, rows)


def score_stored_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click probability and prediction of every prepared impression from the stored model."""
    prepared, location = _trained(spark, tables_dir)
    rows = click_job.score_prepared(spark, prepared.table(spark), location)
    return rows.select("impid", "click_probability", "prediction")


def store_feature_dictionaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dictionaries stored beside a trained model, read back from the store."""
    _, location = _trained(spark, tables_dir)
    return model_store.stored_dictionaries(spark, location)


def forest_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored forest's nodes, with split categories shown as dictionary values."""
    _, location = _trained(spark, tables_dir)
    stored = model_store.load_model(spark, location)
    return forest_nodes(spark, stored.forest_path, stored.dictionaries)


# --- whole jobs -------------------------------------------------------------------


def click_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job: train, store, score the same impressions, export one CSV, read it back."""
    output = storage.scratch_dir(spark, "predictions")
    job = click_job.run_click_prediction(spark, _impressions(spark, tables_dir), output)
    return job.result(spark)


def export_predictions_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported one-file CSV of the whole job, read back with the result schema."""
    return click_prediction(spark, tables_dir)


def export_predictions_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job's predictions, written in parallel into a folder for each day of event time and read back."""
    scored_rows = _scored_training_rows(spark, tables_dir)
    output = storage.scratch_dir(spark, "predictions-by-day")
    result = project_result(scored_rows).withColumn("event_day", event_day())
    csv_export.write_csv_by(result, output, "event_day", files=4)
    day = T.StructField("event_day", T.DateType())
    return csv_export.read_csv(spark, output, T.StructType([*RESULT_SCHEMA, day])).select("event_day", *RESULT_COLUMNS)


def click_prediction_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job from raw JSON lines: ingest with quarantine, then train, score and export."""
    work = storage.scratch_dir(spark, "from-lines")
    json_lines.ingest(
        read_table(spark, tables_dir, IMPRESSION_LINES),
        f"{work}/typed",
        f"{work}/quarantine",
        report_path=f"{work}/report",
    )
    typed = spark.read.parquet(f"{work}/typed").select(*IMPRESSION_COLUMNS)
    job = click_job.run_click_prediction(spark, typed, f"{work}/predictions", work_dir=f"{work}/job")
    return job.result(spark)


def rerun_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job, stop it after training, rerun it twice; the result is whole and single."""
    work = storage.scratch_dir(spark, "rerun")
    output = f"{work}/predictions"
    impressions = _impressions(spark, tables_dir)
    # The first attempt gets as far as storing the model, then stops.
    click_job.run_click_prediction(spark, impressions, output, work_dir=f"{work}/job", export_result=False)
    for _ in range(2):
        job = click_job.run_click_prediction(
            spark, impressions, output, work_dir=f"{work}/job", resume=True
        )
    return job.result(spark)


def score_bid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on impressions, then predict clicks for the bid requests (unseen values allowed)."""
    _, location = _trained(spark, tables_dir)
    output = storage.scratch_dir(spark, "request-predictions")
    requests.score_requests_to_csv(spark, read_table(spark, tables_dir, BID_REQUESTS), location, output)
    return requests.read_predictions(spark, output)


def score_bid_requests_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score bid requests with a stored model and its stored dictionaries, no retraining."""
    return score_bid_requests(spark, tables_dir)


def spend_bid_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which bid requests to buy with a tenth of what all would cost, so that they bring the most predicted clicks."""
    _, location = _trained(spark, tables_dir)
    different = read_table(spark, tables_dir, BID_REQUESTS).distinct()
    scored_requests = requests.score_requests(spark, different, location)
    priced = scored_requests.select("impid", "user", budget.price_of().alias("price"), "click_probability")
    return budget.spend(priced, share=0.1)


def request_user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many ads each bid request's user had seen and clicked by then, to limit how often ads are shown."""
    return history.past_impressions(read_table(spark, tables_dir, BID_REQUESTS), _impressions(spark, tables_dir))


def latest_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of each impression, so that records delivered again count once."""
    return history.latest_rows(_impressions(spark, tables_dir), columns=IMPRESSION_COLUMNS)


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's visits, which end after half an hour without an ad: how long, how many ads, how soon a click."""
    return history.sessions(_impressions(spark, tables_dir), gap_minutes=30)


def publisher_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different users each publisher reaches per day and week, from stored daily summaries."""
    return audience.reach(storage.materialize(audience.daily_audience(_impressions(spark, tables_dir)), "daily-audience"))


def set_aside_robot_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's busiest hour; impressions of users with more than 60 ads in one go to a table of their own."""
    work = storage.scratch_dir(spark, "robots")
    return robots.set_aside(_impressions(spark, tables_dir), 60, f"{work}/robots", f"{work}/kept")


# --- keeping the model up to date ------------------------------------------------------


def retrain_and_promote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare a model of the earlier half with one that also knows later impressions, on the latest fifth; keep the better."""
    rows = _impressions(spark, tables_dir).where("label is not null")
    at = event_millis()
    half, test = values_at(rows.select(at.alias("at")), "at", ["1/2", "4/5"])

    def before(cut: int | None) -> DataFrame:
        return rows.where(F.coalesce(at < F.lit(cut), F.lit(True)))

    work = storage.scratch_dir(spark, "retrain-job")
    location = f"{work}/model"
    click_job.train(spark, click_job.prepare(spark, before(half), work), location, work)
    return retraining.retrain(spark, location, before(test), rows.where(at >= F.lit(test)))


def tune_click_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The error of forests of 10 or 20 trees, 5 or 10 deep, on impressions they never saw; the best one is stored."""
    location = f"{storage.scratch_dir(spark, 'tune-job')}/model"
    settings = [(trees, depth) for trees in (10, 20) for depth in (5, 10)]
    return retraining.tune(spark, _impressions(spark, tables_dir), location, settings)


def choose_click_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns that the click forest doesn't use yet would improve its predictions, and by how much."""
    further = ["appOrSite", "city", "media", "network", "publisher", "bidfloor"]
    return retraining.compare_features(spark, _impressions(spark, tables_dir), further)


def daily_click_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the delivered lines to the impression log, retrain on it, and predict clicks for the bid requests."""
    work = storage.scratch_dir(spark, "day")
    lines, asked = (read_table(spark, tables_dir, name) for name in (IMPRESSION_LINES, BID_REQUESTS))
    run = daily.run_day(spark, _impressions(spark, tables_dir), lines, asked, work, f"{work}-model")
    return requests.read_predictions(spark, run.predictions)


# --- measuring -----------------------------------------------------------------------


def _scored_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return click_job.scored_training_rows(spark, _impressions(spark, tables_dir))


def training_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the job's predictions on its own training rows match the given label."""
    return evaluation.training_fit(_scored_training_rows(spark, tables_dir))


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per given and predicted label on the job's own training rows."""
    return evaluation.confusion(_scored_training_rows(spark, tables_dir))


def click_threshold_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many clicks each probability threshold would catch among the labelled impressions, and how precisely."""
    return evaluation.thresholds(_scored_training_rows(spark, tables_dir))


def holdout_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of a forest trained on earlier impressions, measured on later ones."""
    return evaluation.holdout(spark, _impressions(spark, tables_dir))


# --- data quality ----------------------------------------------------------------------


def impression_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs, empty values and distinct values of every impression column."""
    return profile.impression_profile(_impressions(spark, tables_dir))


def duplicate_impids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impression ids on more than one row, and whether those rows disagree."""
    df = _impressions(spark, tables_dir).select(*IMPRESSION_COLUMNS)
    return profile.repeated_keys(df, "impid")


def click_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed click rate of every cleaned value of the four features."""
    return profile.click_rate_by_category(_cleaned(spark, tables_dir))


def click_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed click rate of every cleaned feature value per hour of event time, to spot drift."""
    return profile.click_rate_by_hour(_cleaned(spark, tables_dir))


def unseen_request_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of bid requests per hour whose values the stored dictionaries lack, to decide when to retrain."""
    dictionaries = store_feature_dictionaries(spark, tables_dir)
    return profile.unseen_share(clean_impressions(read_table(spark, tables_dir, BID_REQUESTS)), dictionaries)


def feature_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cleaned values per feature, and whether they fit the forest's category limit."""
    return profile.feature_cardinality(_cleaned(spark, tables_dir))


def quarantine_untrainable_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write NULL-label impressions to a quarantine table, train on the rest, return the quarantine."""
    work = storage.scratch_dir(spark, "quarantine")
    impressions = _impressions(spark, tables_dir).select(*IMPRESSION_COLUMNS)
    profile.missing_label_rows(impressions).write.parquet(f"{work}/quarantine")
    trainable = impressions.filter(F.col("label").isNotNull())
    prepared = click_job.prepare(spark, trainable, f"{work}/job")
    click_job.train(spark, prepared, f"{work}/job/model", f"{work}/job")
    return spark.read.parquet(f"{work}/quarantine")

