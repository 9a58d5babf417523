"""Replacing a stored click model, and choosing its settings and features, by errors on impressions it never saw.

The error is the mean squared difference between the click probability and the
label (1 for a click, 0 for none). Impressions without a label can neither
train nor test a model and are left out everywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.functions.cleaning import clean_impressions
from clickcast.functions.encoding import boolean_as_number
from clickcast.operators.buckets import bucket_of, quantile_cuts
from clickcast.operators.dictionary import build_dictionaries_with_sizes, encode_with_dictionaries
from clickcast.operators.features import assemble_features
from clickcast.operators.forest import DEFAULT_SEED, LABEL_INDEX, scored, train_forest
from clickcast.plans import click_job
from clickcast.plans.requests import encode_requests
from clickcast.schema import BIDFLOOR_COLUMN, FEATURE_COLUMNS, IMPRESSION_COLUMNS, index_column
from clickcast.sources import model_store, storage


def _labelled(impressions: DataFrame) -> DataFrame:
    return impressions.select(*IMPRESSION_COLUMNS).where(F.col("label").isNotNull())


def _squared_error(probability: str) -> Column:
    return F.pow(F.col(probability) - boolean_as_number("label"), 2)


def _trained_on(dictionaries: DataFrame) -> int:
    """How many impressions the dictionaries of a model were counted on."""
    return dictionaries.where(F.col("column_name") == FEATURE_COLUMNS[0]).agg(F.sum("count")).first()[0] or 0


def retrain(
    spark: SparkSession,
    model_location: str,
    training: DataFrame,
    latest: DataFrame,
    seed: int = DEFAULT_SEED,
    **forest_settings,
) -> DataFrame:
    """Train a new model, and store it only if it predicts the ``latest`` impressions as well as the stored one.

    ``latest`` must hold no impression that either model learned from. The new
    forest is stored together with its dictionaries, as one version; if it
    loses, nothing is written to ``model_location``. It also loses if no latest
    impression has a label, as nothing then speaks for it, but wins if no model is
    stored yet.

    Returns a row for each ``model`` ('stored' and 'new'): ``training_rows``,
    ``test_rows``, ``error`` (null without test rows) and ``kept``.
    """
    work = storage.scratch_dir(spark, "retrain")
    prepared = click_job.prepare(spark, _labelled(training), work)
    dictionaries = prepared.dictionaries(spark)
    forest = train_forest(prepared.table(spark), seed=seed, **forest_settings)
    models = {"new": (forest, dictionaries, prepared.sizes)}
    if model_store.committed_versions(spark, model_location):
        stored = model_store.load_model(spark, model_location)
        models = {"stored": (stored.forest, stored.dictionaries, stored.dictionary_sizes)} | models
    rows, errors = 0, {}
    for name, (model, values, sizes) in models.items():
        tested = scored(model, encode_requests(_labelled(latest), values, sizes))
        rows, errors[name] = tested.agg(F.count("*"), F.avg(_squared_error("click_probability"))).first()
    better = "stored" not in models or (rows > 0 and errors["new"] <= errors["stored"])
    report = [
        (name, _trained_on(values), rows, errors[name], better == (name == "new")) for name, (_, values, _) in models.items()
    ]
    if better:
        model_store.save_model(spark, model_location, forest, dictionaries, prepared.bidfloor_cut, prepared.sizes)
    return spark.createDataFrame(report, "model string, training_rows long, test_rows long, error double, kept boolean")


def _part(parts: int) -> Column:
    """The part of an impression: the same for all with its id; those without one are spread by user and time."""
    spread = F.xxhash64("user", "timestamp")
    return F.pmod(F.when(F.col("impid").isNull(), spread).otherwise(F.xxhash64("impid")), F.lit(parts))


def tune(
    spark: SparkSession,
    impressions: DataFrame,
    model_location: str,
    settings: Sequence[tuple[int, int]],
    parts: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Choose the number of trees and their depth by cross-validation, and store the forest they give.

    ``settings`` are pairs of both. The impressions are split into ``parts``, and
    each part is scored by forests that learned from the others, dictionaries
    included. All versions of an impression share a part, so none is tested by a
    forest that knows another. The setting with the smallest error then trains on
    all labelled impressions and becomes the newest model at ``model_location``.

    Returns a row for each setting: ``num_trees``, ``max_depth``, ``rows_scored``,
    ``error``, ``baseline_error`` (of always predicting the overall share of
    clicks) and ``chosen``. Of equal errors, fewer and then shallower trees win.
    """
    settings = sorted(set(settings))
    labelled = _labelled(impressions)
    rows, clicks, errors = 0, 0, [0.0] * len(settings)
    for part in range(parts):
        inside = _part(parts) == part
        work = storage.scratch_dir(spark, "tune")
        prepared = click_job.prepare(spark, labelled.where(~inside), work)
        tested = encode_requests(labelled.where(inside), prepared.dictionaries(spark), prepared.sizes)
        tested = tested.groupBy("features", "label").agg(F.count("*").alias("rows"))  # equal rows are scored once
        for i, (trees, depth) in enumerate(settings):
            forest = train_forest(prepared.table(spark), seed=seed, numTrees=trees, maxDepth=depth)
            # keep one column for each setting, so that a part is read and encoded once for all of them
            tested = scored(forest, tested).select(*tested.columns, F.col("click_probability").alias(f"by_{i}"))
        sums = [F.sum(F.col("rows") * _squared_error(f"by_{i}")) for i in range(len(settings))]
        clicked = F.sum(F.when(F.col("label"), F.col("rows")))
        found = tested.agg(*(F.coalesce(total, F.lit(0)) for total in (F.sum("rows"), clicked, *sums))).first()
        rows, clicks = rows + found[0], clicks + found[1]
        errors = [a + b for a, b in zip(errors, found[2:])]
    best = min(range(len(settings)), key=lambda i: (errors[i], settings[i]))
    trees, depth = settings[best]
    work = storage.scratch_dir(spark, "tuned")
    prepared = click_job.prepare(spark, labelled, work)
    click_job.train(spark, prepared, model_location, work, seed, numTrees=trees, maxDepth=depth)
    share = clicks / rows
    report = [(*s, rows, e / rows, share * (1 - share), i == best) for i, (s, e) in enumerate(zip(settings, errors))]
    return spark.createDataFrame(
        report, "num_trees int, max_depth int, rows_scored long, error double, baseline_error double, chosen boolean"
    )


def compare_features(
    spark: SparkSession, impressions: DataFrame, further: Sequence[str], parts: int = 3, seed: int = DEFAULT_SEED, **forest_settings
) -> DataFrame:
    """How much each ``further`` column would improve the forest's predictions, beside its four features.

    Every set of features is judged by the same cross-validation as in ``tune``:
    forests and dictionaries never know the part they are tested on. Further
    columns are taken as categories, null as the text 'null', and the bid floor
    as its half (below or from the median on).

    Returns a row for each column and one for 'none': ``added_column``,
    ``rows_scored``, ``error`` and ``gain``, by which the column lowers the error.
    """
    further = list(dict.fromkeys(further))
    if unfit := set(further) - set(IMPRESSION_COLUMNS) | set(further) & {*FEATURE_COLUMNS, "label"}:
        raise ValueError(f"not further columns of impressions: {sorted(unfit)}")
    # the bid floor is cut where it is for all impressions, those without a label included
    cleaned = clean_impressions(impressions.select(*IMPRESSION_COLUMNS))
    half = bucket_of(BIDFLOOR_COLUMN, quantile_cuts(cleaned, BIDFLOOR_COLUMN, 2)) if BIDFLOOR_COLUMN in further else None
    categories = {c: (half if c == BIDFLOOR_COLUMN else F.col(c)).cast("string") for c in further}
    columns = [*FEATURE_COLUMNS, *further]
    labelled = cleaned.where(F.col("label").isNotNull()).select(
        *FEATURE_COLUMNS, *(F.coalesce(text, F.lit("null")).alias(c) for c, text in categories.items()),
        "label", boolean_as_number("label").alias(LABEL_INDEX), _part(parts).alias("part"),
    )
    labelled = storage.materialize(labelled, "labelled")
    sets = {"none": FEATURE_COLUMNS} | {c: (*FEATURE_COLUMNS, c) for c in further}
    rows, errors = 0, dict.fromkeys(sets, 0.0)
    for part in range(parts):
        inside = F.col("part") == part
        ranked, sizes, _ = build_dictionaries_with_sizes(labelled.where(~inside), columns)
        dictionaries = storage.materialize(ranked, "dictionaries")
        encoded = encode_with_dictionaries(labelled, dictionaries, columns, "keep", sizes)
        encoded = storage.materialize(encoded.select("part", "label", LABEL_INDEX, *map(index_column, columns)), "encoded")
        for name, features in sets.items():
            known = assemble_features(encoded, [index_column(c) for c in features])
            forest = train_forest(known.where(~inside), seed=seed, **forest_settings)
            different = known.where(inside).groupBy("features", "label").agg(F.count("*").alias("rows"))  # equal rows are scored once
            tested = scored(forest, different).agg(F.sum("rows"), F.sum(F.col("rows") * _squared_error("click_probability"))).first()
            errors[name] += tested[1] or 0.0
        rows += tested[0] or 0
    report = [(name, rows, error / rows, (errors["none"] - error) / rows) for name, error in errors.items()]
    return spark.createDataFrame(report, "added_column string, rows_scored long, error double, gain double")
