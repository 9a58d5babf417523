"""Hard negatives for contrastive training: near misses of another label, found by angles.

Every vector keeps its angles to a few reference directions. By the triangle
inequality these bound its angle to any other vector, and with both norms its
score; rows are looked at in cells around the same reference, and a cell is
scored against an anchor only if its bounds overlap the wanted window of scores.
Scores are inner products of whole numbers and therefore exact.

Anchors and rows meet in blocks, each pair of blocks in a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcast.sources.storage import materialize

REFERENCES = 8
#: Vectors and anchors of which a task scores one block each, and anchors at a time within it.
ROWS, ANCHORS, AT_ONCE = 16384, 16384, 512
#: What rounding may change in a computed angle.
SLACK = 1e-5


def _matrix(column: pa.ChunkedArray | pa.Array, dtype: str) -> np.ndarray:
    """The vectors of a column of equally long byte strings."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def _angles(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1)
    return np.arccos(np.clip(vectors @ references.T / np.maximum(norms, 1e-300)[:, None], -1, 1))


def score_bounds(anchors: np.ndarray, norms: np.ndarray, low: np.ndarray, high: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest possible score of each anchor with the vectors of each cell.

    Anchors come with their angles to the references and their norms, cells with
    the ranges of their vectors' angles (``low`` to ``high``) and norms (``least`` to ``most``).
    """
    near, far = np.zeros((len(anchors), len(low))), np.full((len(anchors), len(low)), np.pi)
    for own, a, b in zip(anchors.T[:, :, None], low.T, high.T, strict=True):
        near = np.maximum(near, np.maximum(own - b, a - own))
        far = np.minimum(far, np.minimum(own + b, 2 * np.pi - own - a))
    top, bottom = np.cos(np.maximum(near - SLACK, 0)), np.cos(np.minimum(far + SLACK, np.pi))
    lowest = norms[:, None] * bottom * np.where(bottom > 0, least, most)
    highest = norms[:, None] * top * np.where(top > 0, most, least)
    slack = 1 + 1e-9 * norms[:, None] * most
    return lowest - slack, highest + slack


class _Block:
    """The rows of a block, in order of the given keys and then of ids; equal keys make a cell."""

    def __init__(self, table: pa.Table, *keys: str) -> None:
        columns = [table.column(k).to_numpy() for k in keys]
        ids = table.column("id").to_numpy()
        order = np.lexsort([ids, *columns[::-1]])
        self.ids, self.labels = ids[order], table.column("label").to_numpy()[order]
        vectors = _matrix(table.column("vector"), "<i4")[order]
        self.norms = np.linalg.norm(vectors.astype(float), axis=1)
        self.angles = _matrix(table.column("angles"), "<f4")[order].astype(float)
        self.vectors = vectors
        new = np.zeros(len(ids), bool)
        new[:1] = True
        for column in columns:
            new[1:] |= column[order][1:] != column[order][:-1]
        self.starts = np.flatnonzero(new)
        self.ends = np.append(self.starts[1:], len(ids))

    def ranges(self, cells: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, ...]:
        least, most = np.minimum.reduceat, np.maximum.reduceat
        return tuple(f(values, self.starts)[cells] for values in (self.angles, self.norms) for f in (least, most))


def _exact(anchors: _Block, rows: _Block) -> tuple[np.ndarray, np.ndarray]:
    """Both blocks' vectors in the smaller float type that holds all sums of their products exactly."""
    kind = np.float32 if anchors.norms.max() * rows.norms.max() < 2**24 else np.float64
    return anchors.vectors.astype(kind), rows.vectors.astype(kind)


def _best(anchor: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores of each anchor, smaller ids first among equal ones."""
    order = np.lexsort([ids, -score, anchor])
    ranked = anchor[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < count]


def _positives(count: int):
    def find(key: tuple, anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.empty((0, 3), np.int64)]
        if len(anchors) and len(rows):
            own, others = _Block(anchors, "label"), _Block(rows, "label", "cell")
            a, v = _exact(own, others)
            labels = others.labels[others.starts]
            for first, last in zip(own.starts.tolist(), own.ends.tolist(), strict=True):
                cells = slice(*np.searchsorted(labels, [own.labels[first], own.labels[first] + 1]))
                if cells.start == cells.stop:
                    continue
                low, high, least, most = others.ranges(cells)
                sizes = (others.ends - others.starts)[cells]
                for at in range(first, last, AT_ONCE):
                    part = slice(at, min(at + AT_ONCE, last))
                    lowest, highest = score_bounds(own.angles[part], own.norms[part], low, high, least, most)
                    # cells that surely hold enough better rows set the lowest score that can still count
                    order = np.argsort(-lowest, axis=1)
                    enough = np.cumsum(sizes[order], axis=1) > count
                    place = np.where(enough.any(axis=1), enough.argmax(axis=1), -1)
                    bound = np.where(place < 0, -np.inf, np.take_along_axis(lowest, np.take_along_axis(order, place[:, None], 1), 1)[:, 0])
                    parts = []
                    for cell in np.flatnonzero((highest >= bound[:, None]).any(axis=0)).tolist():
                        who = np.flatnonzero(highest[:, cell] >= bound)
                        inside = slice(others.starts[cells][cell], others.ends[cells][cell])
                        score = a[part][who] @ v[inside].T
                        score[own.ids[part][who][:, None] == others.ids[inside]] = -np.inf
                        if score.shape[1] > count:  # ties with the last one stay for now
                            least_kept = np.partition(score, -count, axis=1)[:, -count, None]
                            i, j = np.nonzero((score >= least_kept) & np.isfinite(score))
                        else:
                            i, j = np.nonzero(np.isfinite(score))
                        parts.append(np.column_stack([who[i], score[i, j].astype(np.int64), others.ids[inside][j]]))
                    if parts:
                        every = np.concatenate(parts)
                        every = every[_best(every[:, 0], every[:, 1], every[:, 2], count)]
                        every[:, 0] = own.ids[part][every[:, 0]]
                        found.append(every)
        anchor, score, ids = np.concatenate(found).T
        return pa.table({"anchor_id": anchor, "positive_id": ids, "positive_score": score})

    return find


def _negatives(count: int, low_percent: int, high_percent: int):
    def find(key: tuple, anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.empty((0, 4), np.int64)]
        if len(anchors) and len(rows):
            own, others = _Block(anchors, "id"), _Block(rows, "cell")
            order = np.argsort(anchors.column("id").to_numpy(), kind="stable")
            positives = anchors.column("positive_scores").to_pylist()
            positives = [positives[i] for i in order.tolist()]
            a, v = _exact(own, others)
            lowest = np.array([low_percent * min(p) / 100 for p in positives])
            highest = np.array([high_percent * max(p) / 100 for p in positives])
            ranges = others.ranges()
            for at in range(0, len(positives), AT_ONCE):
                part = slice(at, at + AT_ONCE)
                below, above = score_bounds(own.angles[part], own.norms[part], *ranges)
                overlap = (above >= lowest[part, None]) & (below <= highest[part, None])
                parts = [np.empty((0, 3), np.int64)]
                for cell in np.flatnonzero(overlap.any(axis=0)).tolist():
                    who = np.flatnonzero(overlap[:, cell])
                    inside = slice(others.starts[cell], others.ends[cell])
                    score = a[part][who] @ v[inside].T
                    i, j = np.nonzero(
                        (score >= lowest[part][who, None]) & (score <= highest[part][who, None])
                        & (own.labels[part][who, None] != others.labels[inside])
                    )
                    parts.append(np.column_stack([who[i], score[i, j].astype(np.int64), others.ids[inside][j]]))
                every = np.concatenate(parts)
                every = every[np.lexsort([every[:, 2], -every[:, 1], every[:, 0]])]
                edges = np.searchsorted(every[:, 0], np.arange(len(positives[part]) + 1))
                for i, scores in enumerate(positives[part]):
                    mine = every[edges[i] : edges[i + 1]]
                    for positive in set(scores):  # the highest scores within the window follow each other
                        first = np.searchsorted(-100 * mine[:, 1], -high_percent * positive)
                        best = mine[first : first + count]
                        best = best[100 * best[:, 1] >= low_percent * positive]
                        head = np.tile([own.ids[part][i], positive], (len(best), 1))
                        found.append(np.column_stack([head, best[:, 1:]]))
        anchor, positive, score, ids = np.concatenate(found).T
        return pa.table({"anchor_id": anchor, "positive_score": positive, "negative_id": ids, "negative_score": score})

    return find


def _prepared(vectors: DataFrame, dimensions: int, scale: int, references: np.ndarray) -> DataFrame:
    """Whole-number vectors with their angles to the references and the reference closest to them."""

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            column = batch.column("vector")
            sizes = np.diff(column.offsets.to_numpy())
            whole = np.zeros((len(batch), dimensions))
            place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            whole[np.repeat(np.arange(len(batch)), sizes), place] = column.flatten().to_numpy(zero_copy_only=False)
            whole = np.clip(np.floor(scale * whole), -(2**31), 2**31 - 1)
            angles = _angles(whole, references)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), batch.column("is_anchor"),
                 pa.array([row.tobytes() for row in whole.astype("<i4")], pa.binary()),
                 pa.array([row.tobytes() for row in angles.astype("<f4")], pa.binary()),
                 pa.array(angles.argmin(axis=1).astype(np.int32))],
                ["id", "label", "is_anchor", "vector", "angles", "cell"],
            )

    return vectors.mapInArrow(prepare, "id long, label long, is_anchor boolean, vector binary, angles binary, cell int")


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95,
    scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score less by a margin.

    A score is the inner product of two vectors whose components were multiplied
    by ``scale`` and rounded down. An anchor's positives are the other rows of
    its label with the highest scores. The negatives of a positive score from
    ``low_percent`` to ``high_percent`` of it. Equal scores go by smaller id.

    Ids and labels are whole numbers. Rows without an id or a label, and vectors that are
    null, empty or hold a null or non-finite component, take no part; shorter
    vectors count as if filled with zeros; components reach up to 2**31 / ``scale``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; no row for a positive without negatives.
    """
    usable = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), F.col(vector_column).cast("array<double>").alias("vector"),
    ).where("id is not null and label is not null and size(vector) > 0").where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    # some rows' own directions serve as references; which ones matters for speed alone
    chosen = [r.vector for r in usable.orderBy(F.xxhash64("id"), "id").limit(REFERENCES).select("vector").collect()]
    count, anchors, dimensions = usable.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    references = np.zeros((max(len(chosen), 1), dimensions or 1))
    for i, vector in enumerate(chosen):
        references[i, : len(vector)] = vector
    references /= np.maximum(np.linalg.norm(references, axis=1, keepdims=True), 1e-300)
    rows = materialize(_prepared(usable, dimensions or 1, scale, references), "angles")
    row_blocks, anchor_blocks = max(1, math.ceil(count / ROWS)), max(1, math.ceil(anchors / ANCHORS))

    def meet(anchors: DataFrame, task, schema: str) -> DataFrame:
        """Run ``task`` on every pair of a block of anchors and a block of rows."""
        every = F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)))
        own = [F.col(c).alias(c) for c in anchors.columns]  # new columns, as both sides come from the same table
        left = anchors.select(*own, F.pmod(F.xxhash64("id"), F.lit(anchor_blocks)).cast("int").alias("a"), every.alias("b"))
        every = F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1)))
        right = rows.select("*", every.alias("a"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(row_blocks)).cast("int").alias("b"))
        return left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(task, schema)

    asked = rows.where("is_anchor")
    near = meet(asked, _positives(positives), "anchor_id long, positive_id long, positive_score long")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    near = materialize(near.withColumn("place", place).where(F.col("place") <= positives).drop("place"), "positives")
    scores = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("positive_scores"))
    wanted = asked.join(scores, "id")
    schema = "anchor_id long, positive_score long, negative_id long, negative_score long"
    hard = meet(wanted, _negatives(negatives, low_percent, high_percent), schema)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id"))
    hard = hard.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return near.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
