"""Connected components of link tables of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.sources.storage import materialize


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the links (a, b), and the smallest node that each one reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    parent = list(range(len(nodes)))
    half = len(a)
    for x, y in zip(ends[:half].tolist(), ends[half:].tolist(), strict=True):
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        while parent[y] != y:
            parent[y] = y = parent[parent[y]]
        if x < y:
            parent[y] = x
        elif y < x:
            parent[x] = y
    root = np.array(parent, np.int64)
    while (root[root] != root).any():
        root = root[root]
    return nodes, nodes[root]


def _within_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kept = [np.empty((0, 2), np.int64)]
    size = 0
    for batch in batches:
        kept.append(np.column_stack([c.to_numpy() for c in batch.columns]))
        size += len(batch)
        if size > 2_000_000:  # links within a component beyond one for each node carry nothing
            links = np.concatenate(kept)
            kept = [np.column_stack(smallest_reachable(links[:, 0], links[:, 1]))]
            size = 0
    links = np.concatenate(kept)
    if len(links):
        nodes, roots = smallest_reachable(links[:, 0], links[:, 1])
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(roots)], ["node", "root"])


def components(links: DataFrame) -> DataFrame:
    """For each node of the links (two long columns, no nulls): ``node`` and ``component``, its smallest reachable node.

    Every round joins the links within each partition first, so that only the
    partitions' own components are linked in the next round; a few rounds are
    enough for any graph, and no task holds more than its partition's nodes.
    """
    a, b = links.columns
    rounds = []
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b"))
    while True:
        local = materialize(links.mapInArrow(_within_partitions, "node long, root long"), "components")
        labels = local.groupBy("node").agg(F.min("root").alias("label"), F.max("root").alias("other"))
        labels = materialize(labels, "labels")
        rounds.append(labels.select("node", "label"))
        # a node that several partitions know links their components
        links = local.join(labels.where("label < other"), "node").where("root > label").select(
            F.col("root").alias("a"), F.col("label").alias("b")
        ).distinct()
        links = materialize(links, "links")
        if links.isEmpty():
            break
    found = rounds.pop()
    while rounds:
        upper = found.select(F.col("node").alias("label"), F.col("label").alias("component"))
        found = rounds.pop().join(upper, "label", "left").select("node", F.coalesce("component", "label").alias("label"))
    return found.withColumnRenamed("label", "component")
