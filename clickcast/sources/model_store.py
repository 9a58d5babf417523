"""A stored click model: the forest, its feature dictionaries and the bid-floor cut.

A model location is a folder of immutable versions. Saving writes a complete
new version folder and then commits it with a small manifest file (the cut
and the dictionary sizes travel in it); loading picks the newest committed
version. A later save therefore replaces the model as a
whole: readers never see a mix of old and new files, and a save that stops
half-way leaves no committed version behind. Older versions are kept for
rollback; pruning them is left to the operator of the store.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass, field

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.operators.dictionary import dictionary_sizes as count_sizes
from clickcast.sources import storage

_MARK = ".committed"


@dataclass
class StoredModel:
    """A loaded model version."""

    path: str
    forest: RandomForestClassificationModel
    dictionaries: DataFrame
    bidfloor_cut: float | None
    dictionary_sizes: dict[str, int] = field(default_factory=dict)

    @property
    def forest_path(self) -> str:
        return f"{self.path}/forest"


def committed_versions(spark: SparkSession, location: str) -> list[str]:
    """Committed version names, oldest first."""
    return sorted(
        n[: -len(_MARK)] for n in storage.list_names(spark, location) if n.endswith(_MARK)
    )


def save_model(
    spark: SparkSession,
    location: str,
    forest: RandomForestClassificationModel,
    dictionaries: DataFrame,
    bidfloor_cut: float | None,
    dictionary_sizes: dict[str, int] | None = None,
) -> str:
    """Store a forest with its dictionaries and cut as the newest version; returns its path."""
    version = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = f"{location}/{version}"
    forest.write().save(f"{path}/forest")
    dictionaries.select("column_name", "value", "count", "index").write.parquet(f"{path}/dictionaries")
    sizes = dictionary_sizes if dictionary_sizes is not None else count_sizes(
        spark.read.parquet(f"{path}/dictionaries")
    )
    manifest = {"version": version, "bidfloor_cut": bidfloor_cut, "dictionary_sizes": sizes}
    storage.write_marker(spark, f"{location}/{version}{_MARK}", json.dumps(manifest))
    return path


def latest_path(spark: SparkSession, location: str) -> str:
    versions = committed_versions(spark, location)
    if not versions:
        raise FileNotFoundError(f"no committed model in {location}")
    return f"{location}/{versions[-1]}"


def load_version(spark: SparkSession, path: str) -> StoredModel:
    """One committed model version, by its path."""
    location, version = path.rstrip("/").rsplit("/", 1)
    manifest = json.loads(storage.read_marker(spark, f"{location}/{version}{_MARK}"))
    forest = RandomForestClassificationModel.load(f"{path}/forest")
    dictionaries = spark.read.parquet(f"{path}/dictionaries")
    return StoredModel(
        path, forest, dictionaries, manifest["bidfloor_cut"], dict(manifest["dictionary_sizes"])
    )


def load_model(spark: SparkSession, location: str) -> StoredModel:
    """The newest committed model version at ``location``."""
    return load_version(spark, latest_path(spark, location))


def stored_dictionaries(spark: SparkSession, location: str) -> DataFrame:
    """The dictionary rows of the newest committed version."""
    return spark.read.parquet(f"{latest_path(spark, location)}/dictionaries").select(
        "column_name", "value", F.col("count").cast("bigint"), F.col("index").cast("double")
    )
