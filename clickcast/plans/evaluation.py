"""Measuring the click model.

``training_fit`` and ``confusion`` measure the job the way it runs: scored on
the rows it was trained on. ``holdout`` is the honest measure: the forest
learns from earlier impressions and is scored on later ones, with dictionaries built
from the earlier part only, so values first seen later count as unseen.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.functions.cleaning import clean_impressions
from clickcast.functions.event_time import event_millis
from clickcast.operators.dictionary import build_dictionaries, dictionary_sizes
from clickcast.operators.forest import DEFAULT_SEED, scored, train_forest, training_rows
from clickcast.operators.ordered import running_totals
from clickcast.plans.click_job import encode_features
from clickcast.schema import IMPRESSION_COLUMNS
from clickcast.sources import storage


def training_fit(scored_rows: DataFrame) -> DataFrame:
    """One row: rows_scored, labelled_rows, agree, accuracy, majority_share."""
    predicted = F.col("prediction") == F.lit(1.0)
    stats = scored_rows.agg(
        F.count(F.lit(1)).alias("rows_scored"),
        F.count("label").alias("labelled_rows"),
        F.count_if(F.col("label").isNotNull() & (F.col("label") == predicted)).alias("agree"),
        F.count_if(F.col("label")).alias("_true"),
        F.count_if(~F.col("label")).alias("_false"),
    )
    labelled = F.col("labelled_rows")
    return stats.select(
        F.col("rows_scored").cast("bigint"),
        labelled.cast("bigint").alias("labelled_rows"),
        F.col("agree").cast("bigint"),
        F.when(labelled > 0, F.col("agree") / labelled).alias("accuracy"),
        F.when(labelled > 0, F.greatest("_true", "_false") / labelled).alias("majority_share"),
    )


def confusion(scored_rows: DataFrame) -> DataFrame:
    """Rows per (given_label, predicted_label); the given label may be NULL."""
    return (
        scored_rows.select(
            F.col("label").alias("given_label"),
            (F.col("prediction") == F.lit(1.0)).alias("predicted_label"),
        )
        .groupBy("given_label", "predicted_label")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )


def thresholds(scored_rows: DataFrame) -> DataFrame:
    """What each probability threshold would catch, to replace the even cut at 0.5 when clicks are rare.

    One row per distinct ``click_probability`` of labelled rows: ``threshold``,
    ``predicted_clicks`` (rows at or above it), ``true_clicks`` among them,
    ``precision`` and ``recall`` (null if there are no clicks at all). Rows are
    counted by probability first, and the counts summed up from the highest down
    over all tasks.
    """
    counts = scored_rows.where("label is not null").groupBy(F.col("click_probability").alias("threshold")).agg(
        F.count("*").alias("rows"), F.count_if("label").alias("clicks")
    )
    counts = storage.materialize(counts, "threshold-counts")
    clicks = counts.agg(F.sum("clicks")).first()[0]
    summed = running_totals(counts, [F.desc("threshold")], ["rows", "clicks"], ["predicted_clicks", "true_clicks"])
    return summed.select(
        "threshold", "predicted_clicks", "true_clicks", (F.col("true_clicks") / F.col("predicted_clicks")).alias("precision"),
        (F.col("true_clicks") / F.nullif(F.lit(clicks).cast("long"), F.lit(0))).alias("recall"),
    )


def event_seconds(column: str = "timestamp") -> F.Column:
    """Epoch seconds, reading values in milliseconds as such."""
    return F.floor(event_millis(column) / 1000).cast("bigint")


def holdout(
    spark: SparkSession,
    impressions: DataFrame,
    train_share: float = 0.8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train on the earliest ``train_share`` of impressions by event time, test on the rest.

    Rows without a timestamp cannot be placed in time and are left out of both
    parts; rows without a label are left out of training and of the metrics.
    One row: train_rows, test_rows, cut_time, test_labelled, accuracy,
    majority_share, precision, recall, area_under_roc, area_under_pr, log_loss.
    """
    cleaned = clean_impressions(impressions.select(*IMPRESSION_COLUMNS)).withColumn("_t", event_seconds())
    timed = cleaned.filter(F.col("_t").isNotNull())
    row = timed.agg(F.percentile_approx("_t", train_share, 1000).alias("c")).first()
    cut_time = int(row["c"]) if row and row["c"] is not None else 0
    earlier = timed.filter(F.col("_t") < F.lit(cut_time))
    later = timed.filter(F.col("_t") >= F.lit(cut_time))
    dictionaries = storage.materialize(build_dictionaries(earlier), "holdout-dictionaries")
    sizes = dictionary_sizes(dictionaries)
    # Only the two columns the forest reads are materialized for its passes.
    train_rows = storage.materialize(
        encode_features(earlier, dictionaries, sizes, None).select("features", "labelIndex"),
        "holdout-training",
    )
    forest = train_forest(train_rows, seed=seed)
    test_rows = encode_features(later, dictionaries, sizes, None, handle_unseen="keep")
    result = storage.materialize(
        scored(forest, test_rows)
        .filter(F.col("label").isNotNull())
        .select("label", "labelIndex", "rawPrediction", "prediction", "click_probability"),
        "holdout-scores",
    )
    n_train = training_rows(train_rows).count()
    evaluator = BinaryClassificationEvaluator(labelCol="labelIndex", rawPredictionCol="rawPrediction")
    labelled = result.count()
    classes = result.select("labelIndex").distinct().count()
    roc = evaluator.setMetricName("areaUnderROC").evaluate(result) if classes == 2 else None
    pr = evaluator.setMetricName("areaUnderPR").evaluate(result) if classes == 2 else None
    p = F.least(F.greatest(F.col("click_probability"), F.lit(1e-15)), F.lit(1 - 1e-15))
    predicted = F.col("prediction") == F.lit(1.0)
    stats = result.agg(
        F.count_if(F.col("label") == predicted).alias("agree"),
        F.count_if(F.col("label")).alias("pos"),
        F.count_if(predicted).alias("pred_pos"),
        F.count_if(predicted & F.col("label")).alias("tp"),
        F.avg(-(F.col("labelIndex") * F.log(p) + (1 - F.col("labelIndex")) * F.log(1 - p))).alias("log_loss"),
    ).first()
    n_test = later.count()
    acc = stats["agree"] / labelled if labelled else None
    majority = max(stats["pos"], labelled - stats["pos"]) / labelled if labelled else None
    precision = stats["tp"] / stats["pred_pos"] if stats["pred_pos"] else None
    recall = stats["tp"] / stats["pos"] if stats["pos"] else None
    row = (n_train, n_test, cut_time, labelled, acc, majority, precision, recall, roc, pr, stats["log_loss"])
    return spark.createDataFrame(
        [row],
        "train_rows bigint, test_rows bigint, cut_time bigint, test_labelled bigint, accuracy double, "
        "majority_share double, precision double, recall double, area_under_roc double, "
        "area_under_pr double, log_loss double",
    )
