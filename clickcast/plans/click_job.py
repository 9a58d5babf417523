"""The click-prediction job: prepare, train, store, score and export.

Every stage writes its output to the shared file system before the next one
reads it, which cuts the lineage and lets a restarted job pick up where the
previous attempt stopped:

1. prepare  clean the impressions, build the four feature dictionaries, encode
            the features and the label, bucket the bid floor, write the
            prepared table
2. train    fit the forest on the prepared rows with a known label and store
            it, with the dictionaries and the cut, as a new model version
3. score    load the stored model and score every prepared row
4. export   write the 13-column result as one CSV file into a new folder

Each stage commits with a marker file in the job's work folder. A rerun with the
same work folder reuses committed stages and redoes the rest under fresh
names, so nothing a stopped attempt left behind is overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickcast.functions.cleaning import clean_impressions
from clickcast.functions.encoding import boolean_as_number
from clickcast.operators.buckets import bucket_of, quantile_cuts
from clickcast.operators.dictionary import (
    build_dictionaries_with_sizes,
    encode_with_dictionaries,
    nominal_metadata,
)
from clickcast.operators.features import assemble_features
from clickcast.operators.forest import LABEL_INDEX, DEFAULT_SEED, scored, train_forest
from clickcast.operators.result import project_result
from clickcast.schema import FEATURE_COLUMNS, IMPRESSION_COLUMNS, RESULT_SCHEMA
from clickcast.sources import csv_export, model_store, storage
from clickcast.sources.tables import require_columns, spread


@dataclass
class Prepared:
    """A committed prepared table."""

    path: str
    dictionaries_path: str
    sizes: dict[str, int]
    bidfloor_cut: float | None
    label_classes: int | None = None

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)

    def dictionaries(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.dictionaries_path)


def encode_features(
    cleaned: DataFrame,
    dictionaries: DataFrame,
    sizes: dict[str, int],
    bidfloor_cut: float | None,
    handle_unseen: str = "error",
    label_classes: int | None = None,
) -> DataFrame:
    """Add the four indices, labelIndex, bidfloorIndex and the feature vector.

    ``label_classes``, when known, is recorded on labelIndex as class-count
    metadata, which spares the forest a pass over the data to find it.
    """
    out = encode_with_dictionaries(cleaned, dictionaries, FEATURE_COLUMNS, handle_unseen, sizes)
    if "label" in out.columns:
        label = boolean_as_number("label")
        if label_classes is not None:
            label = label.alias(LABEL_INDEX, metadata=nominal_metadata(LABEL_INDEX, label_classes))
        out = out.withColumn(LABEL_INDEX, label)
    if bidfloor_cut is not None:
        out = out.withColumn("bidfloorIndex", bucket_of("bidfloor", [bidfloor_cut]))
    return assemble_features(out)


def fit_encoding(
    cleaned: DataFrame, dictionaries_path: str
) -> tuple[DataFrame, dict[str, int], float | None, int | None]:
    """Build and write the dictionaries of cleaned impressions; find the bid-floor cut.

    Also returns the number of label classes the forest will see: 2 when a
    click occurs, 1 when every known label is false, None without labels.
    The label is counted in the same aggregation as the dictionaries.
    """
    spark = cleaned.sparkSession
    ranked, sizes, extra = build_dictionaries_with_sizes(cleaned, also_count=["label"])
    ranked.write.parquet(dictionaries_path)
    dictionaries = spark.read.parquet(dictionaries_path)
    cuts = quantile_cuts(cleaned, "bidfloor", 2)
    labels = extra["label"]
    classes = (2 if labels.get("true") else 1) if labels else None
    return dictionaries, sizes, (cuts[0] if cuts else None), classes


def prepare(spark: SparkSession, impressions: DataFrame, work_dir: str, partitions: int | None = None) -> Prepared:
    """Stage 1: write the prepared table of ``impressions`` (or reuse a committed one).

    ``partitions`` deals the input over so many tasks first, for small files.
    """
    marker = f"{work_dir}/prepared.committed"
    if storage.exists(spark, marker):
        info = json.loads(storage.read_marker(spark, marker))
        return Prepared(info["path"], info["dictionaries"], info["sizes"], info["cut"], info.get("classes"))
    require_columns(impressions, IMPRESSION_COLUMNS)
    attempt = uuid.uuid4().hex[:12]
    path = f"{work_dir}/prepared-{attempt}"
    dictionaries_path = f"{work_dir}/dictionaries-{attempt}"
    base = impressions.select(*IMPRESSION_COLUMNS)
    cleaned = clean_impressions(spread(base, partitions))
    dictionaries, sizes, cut, classes = fit_encoding(cleaned, dictionaries_path)
    encode_features(cleaned, dictionaries, sizes, cut, label_classes=classes).write.parquet(path)
    info = {"path": path, "dictionaries": dictionaries_path, "sizes": sizes, "cut": cut, "classes": classes}
    storage.write_marker(spark, marker, json.dumps(info))
    return Prepared(path, dictionaries_path, sizes, cut, classes)


def train(
    spark: SparkSession,
    prepared: Prepared,
    model_location: str,
    work_dir: str,
    seed: int = DEFAULT_SEED,
    **forest_settings,
) -> str:
    """Stage 2: fit the forest and store it as a new model version (or reuse a committed one).

    ``forest_settings`` replace those of ``FOREST_SETTINGS``, such as ``numTrees``.
    """
    marker = f"{work_dir}/trained.committed"
    if storage.exists(spark, marker):
        return storage.read_marker(spark, marker)
    forest = train_forest(prepared.table(spark), seed=seed, **forest_settings)
    path = model_store.save_model(
        spark, model_location, forest, prepared.dictionaries(spark), prepared.bidfloor_cut, prepared.sizes
    )
    storage.write_marker(spark, marker, path)
    return path


def score_prepared(
    spark: SparkSession, prepared_rows: DataFrame, model_location: str, version: str | None = None
) -> DataFrame:
    """Stage 3: score prepared rows with a stored model: ``version``, else the newest."""
    if version is not None:
        stored = model_store.load_version(spark, version)
    else:
        stored = model_store.load_model(spark, model_location)
    return scored(stored.forest, prepared_rows)


def export(scored_rows: DataFrame, output: str, single_file: bool = True) -> str:
    """Stage 4: write the 13-column result as CSV into the new folder ``output``, as one file or one per partition."""
    return csv_export.write_csv(project_result(scored_rows), output, single_file=single_file)


def _claim(spark: SparkSession, work_dir: str, terms: dict, resume: bool) -> None:
    """Record what a work folder is for; a used one is accepted only to resume the same job."""
    marker = f"{work_dir}/job.committed"
    stages = [f"{work_dir}/{stage}.committed" for stage in ("prepared", "trained")]
    claimed = storage.exists(spark, marker)
    if (claimed or any(storage.exists(spark, m) for m in stages)) and not (claimed and resume):
        raise FileExistsError(f"work folder holds another run; resume it or name a new one: {work_dir}")
    if claimed:
        before = json.loads(storage.read_marker(spark, marker))
        if changed := sorted(k for k in terms if before.get(k) != terms[k]):
            raise ValueError(f"work folder {work_dir} belongs to a run with another {', '.join(changed)}")
    else:
        storage.write_marker(spark, marker, json.dumps(terms))


@dataclass
class ClickJob:
    """Locations of one run of the click job."""

    output: str
    work_dir: str
    model_location: str
    prepared: Prepared | None = None
    model_path: str | None = None

    def result(self, spark: SparkSession) -> DataFrame:
        """The exported result, read back from the CSV file."""
        return csv_export.read_csv(spark, self.output, RESULT_SCHEMA)


def run_click_prediction(
    spark: SparkSession,
    impressions: DataFrame,
    output: str,
    work_dir: str | None = None,
    model_location: str | None = None,
    seed: int = DEFAULT_SEED,
    resume: bool = False,
    single_file: bool = True,
    partitions: int | None = None,
    input_version: str | None = None,
    export_result: bool = True,
    **forest_settings,
) -> ClickJob:
    """Train on ``impressions``, score the same rows with the stored model, export them as CSV.

    Refuses to start when ``output`` exists or ``work_dir`` was used before. With
    ``resume``, a stopped run with this work folder is continued instead, provided
    that input, seed, settings, model location and output are the same; an
    existing output is then accepted if that run was about to finish it.

    The input is known by its files, their sizes and times, and what is done to
    them. Rows that come from no files can only be resumed if ``input_version``
    names them. Without ``export_result``, the run ends once the model is stored,
    and can be resumed to score and export.
    """
    work_dir = work_dir or storage.scratch_dir(spark, "click-job")
    model_location = model_location or f"{work_dir}/model"
    started = f"{work_dir}/exporting.committed"
    if storage.exists(spark, output) and not (resume and storage.exists(spark, started)):
        raise FileExistsError(f"output folder already exists: {output}")
    version = input_version or storage.input_version(impressions)
    if version is None and resume and storage.exists(spark, f"{work_dir}/job.committed"):
        raise ValueError("the input reads no files, so name its input_version to resume a run on it")
    _claim(spark, work_dir, {
        "input": version or uuid.uuid4().hex, "seed": seed, "settings": forest_settings, "model": model_location, "output": output,
    }, resume)
    job = ClickJob(output, work_dir, model_location)
    job.prepared = prepare(spark, impressions, work_dir, partitions)
    job.model_path = train(spark, job.prepared, model_location, work_dir, seed, **forest_settings)
    if not export_result or storage.exists(spark, output):
        return job
    # Score with the version this run trained, even if a newer one appeared since.
    rows = score_prepared(spark, job.prepared.table(spark), model_location, job.model_path)
    if not storage.exists(spark, started):
        storage.write_marker(spark, started, output)
    export(rows, output, single_file)
    return job


def scored_training_rows(spark: SparkSession, impressions: DataFrame, work_dir: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """The job's scoring of its own training rows, before projection.

    Carries every prepared column (the given label included) plus the scores,
    for measuring the job against the labels it was trained on.
    """
    work_dir = work_dir or storage.scratch_dir(spark, "click-job")
    prepared = prepare(spark, impressions, work_dir)
    location = f"{work_dir}/model"
    version = train(spark, prepared, location, work_dir, seed)
    return score_prepared(spark, prepared.table(spark), location, version)

