"""Mined negatives equal those of comparing everything, and bounds by angles hold."""

import numpy as np
from pyspark.sql import functions as F

from clickcast.llm.hard_negatives import _angles, hard_negatives, score_bounds


def all_compared(rows) -> set[tuple[int, ...]]:
    usable = [(i, label, np.floor(256 * np.array(v))) for i, label, v in rows
              if i is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    longest, found = max(len(v) for _, _, v in usable), set()
    usable = [(i, label, np.pad(v, (0, longest - len(v)))) for i, label, v in usable]
    for i, label, vector in usable:
        if i % 3:
            continue
        scores = sorted((-int(v @ vector), j, other == label) for j, other, v in usable if j != i)
        for positive, p, _ in [s for s in scores if s[2]][:5]:
            window = [(-s, j) for s, j, same in scores if not same and 50 * -positive <= 100 * -s <= 95 * -positive]
            found |= {(i, p, rank, j, -positive, s) for rank, (s, j) in enumerate(window[:3], 1)}
    return found


def test_equal_to_comparing_everything(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 12))
    rows = [(i, int(draw.integers(4)), (centres[i % 6] + 0.4 * draw.normal(size=12)).tolist()) for i in range(300)]
    rows += [(300 + i, i % 2, rows[0][2]) for i in range(30)]  # equal scores
    rows += [(400, None, rows[1][2]), (401, 1, None), (402, 1, []), (403, 2, [float("nan")] * 12), (404, 2, [None, 1.0]),
             (405, 1, [0.0] * 12), (406, 3, [1.0, 2.0]), (None, 1, rows[2][2]), (408, 77, rows[3][2])]
    vectors = spark.createDataFrame([(*r, "own") for r in rows], "vec_id long, label int, embedding array<double>, rank string")
    found = hard_negatives(vectors.repartition(4), F.col("vec_id") % 3 == 0)
    assert {tuple(r) for r in found.collect()} == all_compared(rows)
    assert hard_negatives(vectors.limit(0), F.lit(True)).collect() == hard_negatives(vectors, F.lit(False)).collect() == []


def test_scores_lie_within_their_bounds():
    draw = np.random.default_rng(6)
    references = draw.normal(size=(5, 4))
    references /= np.linalg.norm(references, axis=1, keepdims=True)
    anchors, rows = (np.floor(256 * draw.normal(size=(200, 4)) * draw.exponential(size=(200, 1))) for _ in range(2))
    rows[0], rows[1], rows[2] = anchors[0], -anchors[0], 0
    angles, norms = _angles(rows, references), np.linalg.norm(rows, axis=1)
    low, high = score_bounds(_angles(anchors, references), np.linalg.norm(anchors, axis=1), angles, angles, norms, norms)
    scores = anchors @ rows.T
    assert (low <= scores).all() and (scores <= high).all()
    assert np.median(high - low) < np.median(np.linalg.norm(anchors, axis=1)[:, None] * norms)
