"""Quality scores learned from labelled documents: a kernel method over document statistics.

Random Fourier features approximate a Gaussian kernel, so that ridge regression
on them needs only sums over the rows, which partitions compute on their own.
An isotonic curve, fitted on labelled documents that the regression has not seen,
turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.llm.sums import partition_sums
from clickcast.llm.words import NOT_SPACE, Texts, text_slices
from clickcast.sources.storage import materialize

STATISTICS = (
    "words", "lines", "words_per_line", "bytes_per_word", "upper_case", "digits", "symbols", "marks",
    "beyond_ascii", "different_words", "repeats_of_the_last_word", "longest_word",
)
#: Width of the kernel in standard deviations, times the square root of the number of statistics.
WIDTH = 1.5
FEATURES = 256
RIDGE = 1e-3
BINS = 1000


def _classes() -> np.ndarray:
    """One row for each kind of byte that is counted."""
    text = bytes(range(256))
    kinds = [
        [65 <= b <= 90 for b in text], [48 <= b <= 57 for b in text], [b in b"#*$%&|<>" for b in text],
        [b in b"!?.,;:()[]{}'\"-/\\@^_~=+`" for b in text], [b >= 0xC0 for b in text],
    ]
    return np.array(kinds, np.uint8)


_KINDS = _classes()


def document_statistics(texts: Texts) -> np.ndarray:
    """A row of STATISTICS for each text; zeros for a text without words."""
    first, last, bounds = texts.words(NOT_SPACE)
    words = texts.hashes(first, last)
    n = np.diff(bounds)
    size = np.maximum(np.diff(texts.starts) - 1, 1)
    safe = np.maximum(n, 1)
    edges = texts.starts[:-1]
    lines = np.add.reduceat(texts.data == 10, edges, dtype=np.int64)
    shares = [np.add.reduceat(kind[texts.data], edges, dtype=np.int64) / size for kind in _KINDS]
    again = np.zeros(len(words) + 1, np.int64)
    np.cumsum(np.concatenate([[False], words[1:] == words[:-1]])[: len(words)], out=again[1:])
    different, longest = np.zeros(len(texts)), np.zeros(len(texts))
    lengths = last - first
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        if b > a:
            own = np.sort(words[a:b])
            different[i] = (1 + np.count_nonzero(own[1:] != own[:-1])) / (b - a) ** 0.8
            longest[i] = np.log1p(lengths[a:b].max())
    columns = [
        np.log1p(n), np.log1p(lines), np.log1p(n / lines), size / safe, *shares,
        different, (again[bounds[1:]] - again[bounds[:-1]]) / safe, longest,
    ]
    return np.where(n[:, None] > 0, np.column_stack(columns), 0)


def _waves(count: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(7)
    return random.normal(0, 1 / (WIDTH * np.sqrt(count)), (count, FEATURES - 1)), random.uniform(0, 2 * np.pi, FEATURES - 1)


def _fourier(statistics: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    weights, phases = _waves(statistics.shape[1])
    scaled = np.clip((statistics - mean) / spread, -8, 8)
    return np.column_stack([np.ones(len(scaled)), np.sqrt(2 / FEATURES) * np.cos(scaled @ weights + phases)])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(float)


def _rising(value: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The closest curve that never falls (pool adjacent violators)."""
    pools: list[list[float]] = []
    for v, w in zip(value, weight, strict=True):
        pools.append([v, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v2, w2, n2 = pools.pop()
            v1, w1, n1 = pools.pop()
            pools.append([(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2])
    return np.concatenate([np.full(int(n), v) for v, _, n in pools])


def quality_scores(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
) -> DataFrame:
    """The probability of label 1 for every document, learned from the documents in ``labels``.

    ``labels`` holds the id column and a label of 0 or 1; rows with a null, and
    ids without a document, teach nothing. Only the text enters a score; a null
    or empty text is scored as a text without words. If no or equal labels are
    left, every score is their share of ones, or 0.5.

    Returns the id column and ``score``, a row for each document row.
    """
    count = len(STATISTICS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                values = document_statistics(texts).astype(np.float32)
                ends = np.arange(len(values) + 1, dtype=np.int32) * count
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.row, len(texts)), pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))],
                    [id_column, "statistics"],
                )

    kind = documents.schema[id_column].dataType.simpleString()
    measured = materialize(
        documents.select(id_column, text_column).mapInArrow(measure, f"`{id_column}` {kind}, statistics array<float>"), "statistics"
    )
    label = F.col(label_column).cast("double").alias("label")
    known = measured.join(labels.select(id_column, label).where(F.col("label").isin(0.0, 1.0)), id_column)
    # one labelled document in five is kept for the calibration
    known = materialize(known.select("statistics", "label", (F.pmod(F.xxhash64(id_column), F.lit(5)) == 0).alias("later")), "labelled")

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        x = _matrix(batch.column(0))
        return np.array([np.full(count, len(x)), x.sum(0), (x * x).sum(0)])

    n, total, squares = partition_sums(known.select("statistics"), moments, (3, count))
    mean = total / np.maximum(n, 1)
    spread = np.sqrt(np.maximum(squares / np.maximum(n, 1) - mean**2, 1e-6))

    def equations(batch: pa.RecordBatch) -> np.ndarray:
        x, y = _fourier(_matrix(batch.column(0)), mean, spread), batch.column(1).to_numpy()
        return x.T @ np.column_stack([x, y])

    sums = partition_sums(known.where(~F.col("later")).select("statistics", "label"), equations, (FEATURES, FEATURES + 1))
    rows = max(sums[0, 0], 1)
    weights = np.linalg.solve(sums[:, :-1] / rows + RIDGE * np.diag([1e-6, *[1.0] * (FEATURES - 1)]) / FEATURES, sums[:, -1] / rows)

    def bins(x: np.ndarray) -> np.ndarray:
        """Outputs between -0.5 and 1.5, in steps."""
        return np.clip((_fourier(x, mean, spread) @ weights + 0.5) / 2, 0, 1) * (BINS - 1)

    def tally(batch: pa.RecordBatch) -> np.ndarray:
        at, y = np.rint(bins(_matrix(batch.column(0)))).astype(int), batch.column(1).to_numpy()
        return np.array([np.bincount(at, minlength=BINS), np.bincount(at, y, BINS)])

    seen, ones = partition_sums(known.where("later").select("statistics", "label"), tally, (2, BINS))
    share = (ones.sum() + sums[0, -1] + 0.5) / (seen.sum() + sums[0, 0] + 1)
    met = np.flatnonzero(seen)
    # a document's weight of the general share keeps the ends off 0 and 1
    curve = _rising((ones[met] + share / 10) / (seen[met] + 0.1), seen[met]) if len(met) else np.array([share])
    met = met if len(met) else np.array([0])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = bins(_matrix(batch.column(1)))
            # within a step of the curve, a higher output still ranks higher
            values = 0.999 * np.interp(at, met, curve) + 0.001 * at / (BINS - 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], [id_column, "score"])

    return measured.mapInArrow(score, f"`{id_column}` {kind}, score double")
