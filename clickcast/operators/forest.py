"""The random-forest click classifier: training, scoring and inspection.

Training is MLlib's distributed forest: bootstrap samples are drawn per row,
and each level of every tree is grown from per-partition split statistics that
are aggregated on the executors; only the chosen splits reach the driver.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.operators.features import as_array
from clickcast.sources.storage import materialize

# Forest settings of the click job: 10 trees of depth at most 5, Gini impurity,
# full-size bootstrap samples, 2 of the 4 features tried per split ("auto" is
# the square root for classification), and room for 50000 categories per feature.
FOREST_SETTINGS = {
    "numTrees": 10,
    "maxDepth": 5,
    "maxBins": 50000,
    "impurity": "gini",
    "featureSubsetStrategy": "auto",
    "bootstrap": True,
    "subsamplingRate": 1.0,
    "minInstancesPerNode": 1,
    "minInfoGain": 0.0,
}

# The classifier's seed when none is given: a fixed number, so reruns agree.
DEFAULT_SEED = 207336481

# From so many labelled rows on, rows with the same features and label are learned from together, in so
# many shares at most, each of which a tree may draw any number of times.
MANY_ROWS, SHARES = 1_000_000, 10

LABEL_INDEX = "labelIndex"
FEATURES = "features"


def forest_classifier(seed: int = DEFAULT_SEED, **overrides) -> RandomForestClassifier:
    settings = {**FOREST_SETTINGS, **overrides}
    return RandomForestClassifier(
        featuresCol=FEATURES,
        labelCol=LABEL_INDEX,
        predictionCol="prediction",
        seed=seed,
        **settings,
    )


def training_rows(prepared: DataFrame) -> DataFrame:
    """Rows the forest can learn from: a known label. Only the two needed columns."""
    return prepared.filter(F.col(LABEL_INDEX).isNotNull()).select(FEATURES, LABEL_INDEX)


def weighted_rows(rows: DataFrame, shares: int = SHARES) -> DataFrame:
    """Training rows with a ``weight``: up to ``shares`` equal rows stay as they are, more become shares of equal weight.

    The weights of equal rows add up to their number. There are at most as many
    different rows as the categories have combinations, however long the log is.
    """
    kinds = {c: rows.schema[c].metadata for c in rows.columns}
    number = F.least("count", F.lit(shares)).cast("int")
    counted = rows.groupBy(*rows.columns).count()
    dealt = counted.select(
        *(F.col(c).alias(c, metadata=m) for c, m in kinds.items()), F.explode(F.array_repeat(F.col("count") / number, number)).alias("weight"),
    )
    return materialize(dealt.repartition(4 * rows.sparkSession.sparkContext.defaultParallelism), "weighted-rows")


def train_forest(prepared: DataFrame, seed: int = DEFAULT_SEED, **overrides) -> RandomForestClassificationModel:
    """Fit the click forest on every prepared row with a known label.

    Fails when no row has a label. The class count comes from the labels seen:
    two when a click occurs, one when every label is false.

    There is a bin for every category, however many there are. The learner also
    wants at least as many rows as categories; where fewer are labelled, rows that
    weigh nothing make up the number, so every tree still draws a full-size
    sample of the labelled ones. Many rows are weighted first (see ``weighted_rows``).
    """
    rows, categories = training_rows(prepared), category_limit(prepared)
    settings = {"maxBins": max(FOREST_SETTINGS["maxBins"], categories), **overrides}
    if rows.count() >= MANY_ROWS:
        rows, settings["weightCol"] = weighted_rows(rows), "weight"
    known = rows.limit(categories).count()
    if 0 < known < categories:
        width = F.size(as_array(FEATURES))
        blank = rows.limit(1).select(
            array_to_vector(F.array_repeat(F.lit(0.0), width)).alias(FEATURES), F.lit(0.0).alias(LABEL_INDEX),
            F.explode(F.sequence(F.lit(1), F.lit(categories - known))).alias("weight"),
        ).withColumn("weight", F.lit(0.0))
        kinds = {c: rows.schema[c].metadata for c in (FEATURES, LABEL_INDEX)}
        rows = (rows if "weight" in rows.columns else rows.withColumn("weight", F.lit(1.0))).unionByName(blank)
        rows = rows.select(*(F.col(c).alias(c, metadata=m) for c, m in kinds.items()), "weight")
        settings["weightCol"] = "weight"
    return forest_classifier(seed, **settings).fit(rows)


def category_limit(prepared: DataFrame) -> int:
    """The largest number of categories of any feature, from the feature vector's metadata (0 if it has none)."""
    groups = prepared.schema[FEATURES].metadata.get("ml_attr", {}).get("attrs", {})
    return max((int(a.get("num_vals", 0)) for group in groups.values() for a in group), default=0)


def scored(model: RandomForestClassificationModel, df: DataFrame) -> DataFrame:
    """Apply the forest and add scalar score columns.

    raw_false, raw_true: per-class sums of the trees' leaf probabilities;
    click_probability: the averaged class-1 probability (0.0 for a forest that
    only saw false labels); prediction: 1.0 when the click class wins.
    """
    out = model.transform(df)
    raw = as_array("rawPrediction")
    prob = as_array("probability")
    return (
        out.withColumn("raw_false", F.get(raw, 0))
        .withColumn("raw_true", F.coalesce(F.get(raw, 1), F.lit(0.0)))
        .withColumn("click_probability", F.coalesce(F.get(prob, 1), F.lit(0.0)))
    )


def tree_summary(spark: SparkSession, model: RandomForestClassificationModel) -> DataFrame:
    """One row per tree: tree_id, depth, num_nodes, weight (a handful of rows)."""
    rows = [
        (i, int(t.depth), int(t.numNodes), float(w))
        for i, (t, w) in enumerate(zip(model.trees, model.treeWeights))
    ]
    return spark.createDataFrame(rows, "tree_id int, depth int, num_nodes int, weight double")


def model_summary(spark: SparkSession, model: RandomForestClassificationModel, training_count: int | None = None) -> DataFrame:
    """One row describing a forest: trees, features, classes, deepest tree."""
    depth = max((int(t.depth) for t in model.trees), default=0)
    row = (int(model.getNumTrees), int(model.numFeatures), int(model.numClasses), training_count, depth)
    return spark.createDataFrame(
        [row], "num_trees int, num_features int, num_classes int, training_rows bigint, max_depth int"
    )


def forest_nodes(spark: SparkSession, forest_path: str, dictionaries: DataFrame) -> DataFrame:
    """Every node of a stored forest as a row, readable without the model class.

    Columns: tree_id, node_id, left_child, right_child (-1 for leaves), is_leaf,
    split_feature, left_values (the categories sent left, as dictionary values,
    by index), prediction, click_probability (the node's share of clicks),
    training_rows, impurity, gain. Read from the model's own node table, so the
    work grows with the forest, not with the data.
    """
    from clickcast.schema import FEATURE_COLUMNS

    nodes = spark.read.parquet(f"{forest_path}/data").select("treeID", "nodeData.*")
    names = F.array(*[F.lit(c) for c in FEATURE_COLUMNS])
    stats = F.col("impurityStats")
    total = F.aggregate(stats, F.lit(0.0), lambda acc, x: acc + x)
    base = nodes.select(
        F.col("treeID").alias("tree_id"),
        F.col("id").alias("node_id"),
        F.col("leftChild").alias("left_child"),
        F.col("rightChild").alias("right_child"),
        (F.col("leftChild") < F.lit(0)).alias("is_leaf"),
        F.when(F.col("leftChild") >= 0, F.get(names, F.col("split.featureIndex"))).alias("split_feature"),
        F.when(F.col("leftChild") >= 0, F.col("split.leftCategoriesOrThreshold")).alias("_left"),
        F.col("prediction"),
        F.when(total > 0, F.coalesce(F.get(stats, 1), F.lit(0.0)) / total).alias("click_probability"),
        F.col("rawCount").alias("training_rows"),
        F.col("impurity"),
        F.col("gain"),
    )
    categories = base.select("tree_id", "node_id", "split_feature", F.explode("_left").alias("_index"))
    named = categories.join(
        dictionaries.select(
            F.col("column_name").alias("split_feature"), F.col("index").alias("_index"), "value"
        ),
        ["split_feature", "_index"],
        "left",
    )
    per_node = named.groupBy("tree_id", "node_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("_index", "value"))), lambda s: s["value"]
        ).alias("left_values")
    )
    return base.join(per_node, ["tree_id", "node_id"], "left").select(
        "tree_id",
        "node_id",
        "left_child",
        "right_child",
        "is_leaf",
        "split_feature",
        "left_values",
        "prediction",
        "click_probability",
        "training_rows",
        "impurity",
        "gain",
    )
