"""Quality rules over lines: a conditional random field tells content from boilerplate.

The field sees each line's statistics and its neighbours' labels; the likeliest
labels of all lines of a document are found together (Viterbi). A document stays if
enough of its words are in content lines.

No line carries a label to learn from, only documents do. Every line of a good
document is taken as content; lines of poor documents begin as boilerplate and are
labelled anew by the field itself, a few times over. The field learns from all labelled
documents: Spark adds up what their lines say about the weights, and only these few
sums reach the driver, which improves the weights with them, step by step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.llm.words import NOT_SPACE, Texts, text_slices
from clickcast.sources.storage import materialize

#: The field learns from sequences of up to so many lines; longer documents make several.
TAUGHT_LINES = 40
RELABELLINGS = 3

_KINDS = np.array(
    [[65 <= b <= 90 for b in range(256)], [b in b"#*$%&|<>" for b in range(256)], [b == 33 for b in range(256)],
     [48 <= b <= 57 for b in range(256)], [b in b".,;:?" for b in range(256)]], np.uint8,
)
LINE_STATISTICS = 2 + len(_KINDS) + 4


@dataclass
class Lines:
    """The lines with a word of some texts, in order."""

    first: np.ndarray  #: first byte
    last: np.ndarray  #: last byte plus one
    words: np.ndarray  #: number of words
    bounds: np.ndarray  #: each text's first line (one more at the end)


def find_lines(texts: Texts, first: np.ndarray) -> Lines:
    """Lines, split at line feeds, in which a word (given by its first byte) begins."""
    feeds = np.flatnonzero(texts.data == 10)
    start, end = feeds[:-1] + 1, feeds[1:]
    words = np.diff(np.searchsorted(first, feeds))
    full = words > 0
    start, end = start[full], end[full]
    return Lines(start, end, words[full], np.searchsorted(start, texts.starts))


def line_statistics(texts: Texts, lines: Lines, first: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A row of numbers between 0 and about 1 for each line, the first always 1."""
    if not len(lines.first):
        return np.zeros((0, LINE_STATISTICS), np.float32)
    size = lines.last - lines.first
    edges = np.column_stack([lines.first, lines.last]).ravel()
    columns = [np.ones(len(size)), np.log1p(lines.words) / 5]
    columns += [np.add.reduceat(kind[texts.data], edges, dtype=np.int64)[::2] / size for kind in _KINDS]
    word_edge = np.searchsorted(first, lines.first)
    again = np.zeros(len(words) + 1, np.int64)
    again[2:] = np.cumsum(words[1:] == words[:-1])
    ends = np.searchsorted(first, lines.last)
    columns += [
        (again[ends] - again[np.minimum(word_edge + 1, ends)]) / lines.words,
        np.minimum(size / lines.words / 20, 2),
        lines.words < 4,
        np.isin(texts.data[lines.last - 1], np.frombuffer(b".!?", np.uint8)),
    ]
    return np.column_stack(columns).astype(np.float32)


@dataclass
class Field:
    """Weights of a two-label linear chain: of the statistics (for content), and of label after label."""

    weights: np.ndarray
    chain: np.ndarray
    least_share: float = 0.5  #: of words in content lines, for a document to stay

    def labels(self, statistics: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The likeliest labels of each text's lines, 1 for content."""
        gain = (statistics @ self.weights).tolist()
        (t00, t01), (t10, t11) = self.chain.tolist()
        found = np.ones(len(gain), np.int8)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if a == b:
                continue
            poor, good, back = 0.0, gain[a], []
            for g in gain[a + 1 : b]:
                from0, from1 = poor + t00 >= good + t10, poor + t01 > good + t11
                back.append((from0, from1))
                poor, good = (poor + t00 if from0 else good + t10), (poor + t01 if from1 else good + t11) + g
            label = int(good >= poor)
            found[b - 1] = label
            for i in range(b - a - 2, -1, -1):
                label = 0 if back[i][label] else 1
                found[a + i] = label
        return found


def _line_sums(x: np.ndarray, sizes: np.ndarray, good: np.ndarray, weights: np.ndarray, chain: np.ndarray) -> np.ndarray:
    """What the lines ``x`` of documents of these sizes say about a field, in sums over all lines.

    These are their number, the logarithm of the sum over all labellings, the
    statistics of content lines and the label pairs that the field expects, and
    the same as found if good documents are all content and the field labels the others.
    """
    starts = np.flatnonzero((np.arange(len(x)) - np.repeat(np.cumsum(sizes) - sizes, sizes)) % TAUGHT_LINES == 0)
    length = np.diff(np.append(starts, len(x)))
    order = np.argsort(-length, kind="stable")
    # all first lines come first, then all second ones, and so on, each time in the same order of sequences
    running = np.searchsorted(-length[order], -np.arange(length.max()))
    edge = np.concatenate([[0], np.cumsum(running)])
    rank = np.arange(len(x)) - np.repeat(edge[:-1], running)
    place = starts[order][rank] + np.repeat(np.arange(len(running)), running)
    before = np.arange(running[0], len(x)) - np.repeat(running[:-1], running[1:])
    x, good = x[place], np.repeat(good, sizes)[place]
    own = np.column_stack([np.zeros(len(x)), x @ weights])
    ahead, behind = own.copy(), np.zeros_like(own)
    for t in range(1, len(running)):
        last = ahead[edge[t - 1] : edge[t - 1] + running[t]]
        ahead[edge[t] : edge[t + 1]] += np.logaddexp(last[:, :1] + chain[0], last[:, 1:] + chain[1])
    for t in range(len(running) - 1, 0, -1):
        after = own[edge[t] : edge[t + 1]] + behind[edge[t] : edge[t + 1]]
        behind[edge[t - 1] : edge[t - 1] + running[t]] = np.logaddexp(after[:, :1] + chain[:, 0], after[:, 1:] + chain[:, 1])
    both = ahead + behind
    whole = np.logaddexp(both[: running[0], 0], both[: running[0], 1])
    content = np.exp(both[:, 1] - whole[rank])
    pairs = np.exp(ahead[before][:, :, None] + chain + (own + behind)[running[0] :, None, :] - whole[rank[running[0] :], None, None])
    label = good | (content > 0.5)
    found = np.bincount(2 * label[before] + label[running[0] :], minlength=4)
    return np.concatenate([[len(x), whole.sum()], content @ x, pairs.sum(0).ravel(), label @ x, found])


def _fit(sums: Callable[[np.ndarray], np.ndarray], value: np.ndarray, found: np.ndarray, steps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest weights for the statistics and label pairs ``found``, and what the field itself finds with them (BFGS)."""

    def loss(value: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        lines, whole, *rest = sums(value)
        expected, again = np.split(np.array(rest), 2)
        return (whole - value @ found) / lines + 5e-5 * value @ value, (expected - found) / lines + 1e-4 * value, again

    size, slope, again = loss(value)
    inverse = np.eye(len(value))
    for _ in range(steps):
        if np.abs(slope).max() < 3e-4:
            break
        move = -inverse @ slope
        new = loss(value + move)
        while new[0] > size + 1e-4 * slope @ move and np.abs(move).max() > 1e-6:
            move /= 2
            new = loss(value + move)
        bend = new[1] - slope
        if (curve := bend @ move) > 1e-12:
            turn = np.eye(len(value)) - np.outer(move, bend) / curve
            inverse = turn @ inverse @ turn.T + np.outer(move, move) / curve
        value, (size, slope, again) = value + move, new
    return value, again


def _measured(column: pa.Array) -> Iterator[tuple[Texts, Lines, np.ndarray]]:
    for texts in text_slices(column):
        first, last, _ = texts.words(NOT_SPACE)
        lines = find_lines(texts, first)
        yield texts, lines, line_statistics(texts, lines, first, texts.hashes(first, last))


def content_shares(field: Field, lines: Lines, statistics: np.ndarray) -> np.ndarray:
    """Share of each text's words that lie in content lines; 0 without words."""
    total = np.concatenate([[0], np.cumsum(lines.words)])
    content = np.concatenate([[0], np.cumsum(lines.words * field.labels(statistics, lines.bounds))])
    a, b = lines.bounds[:-1], lines.bounds[1:]
    return (content[b] - content[a]) / np.maximum(total[b] - total[a], 1)


def _added_up(lines: DataFrame, count: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``count`` over all labelled documents, given many at once by their lines, sizes and labels."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.float32).reshape(-1, LINE_STATISTICS)
            sizes = pc.binary_length(batch.column(0)).to_numpy() // (4 * LINE_STATISTICS)
            total = total + count(x, sizes, batch.column(1).to_numpy(zero_copy_only=False).astype(bool))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(float)], pa.list_(pa.float64()))], ["sums"])

    return np.sum([row.sums for row in lines.mapInArrow(add, "sums array<double>").collect()], axis=0)


def train(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> Field:
    """Learn the field from all labelled documents.

    Labels are 0 and 1; nulls teach nothing. Unless there are documents of both
    labels, the field takes every line for content.
    """
    known = labels.where(F.col(label_column).isin(0, 1)).select(F.col(id_column).alias("id"), (F.col(label_column) == 1).alias("good"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, lines, statistics in _measured(batch.column(1)):
                parts = [statistics[a:b].tobytes() for a, b in zip(lines.bounds, lines.bounds[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.row, len(texts)), pa.array(parts, pa.binary())], ["id", "lines"])

    # measured before they meet their labels, as texts take far more room in a shuffle; both tables can be too large to broadcast
    kind = documents.schema[id_column].dataType.simpleString()
    measured = documents.select(F.col(id_column).alias("id"), text_column).mapInArrow(measure, f"id {kind}, lines binary")
    taught = measured.where("length(lines) > 0").join(known.distinct().hint("merge"), "id").select("lines", "good")
    taught = materialize(taught, "line-statistics")
    field = Field(np.eye(LINE_STATISTICS)[0], np.zeros((2, 2)))
    if taught.select("good").distinct().count() < 2:
        return field

    def sums(value: np.ndarray) -> np.ndarray:
        weights, chain = value[:-4], value[-4:].reshape(2, 2)
        return _added_up(taught, lambda x, sizes, good: _line_sums(x, sizes, good, weights, chain))

    # a field that takes every line for boilerplate gives the first labels
    value = -np.eye(LINE_STATISTICS + 4)[0]
    found = sums(value)[-len(value) :]
    for _ in range(1 + RELABELLINGS):
        value, found = _fit(sums, value, found)
    field = Field(value[:-4], value[-4:].reshape(2, 2))
    # the share of content from which on documents are rather good than poor
    steps = np.linspace(0.05, 0.95, 19)

    def shares(x: np.ndarray, sizes: np.ndarray, good: np.ndarray) -> np.ndarray:
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        words = np.expm1(x[:, 1] * 5)
        share = np.add.reduceat(words * field.labels(x, bounds), bounds[:-1]) / np.add.reduceat(words, bounds[:-1])
        return np.bincount(good * (len(steps) + 1) + np.searchsorted(steps, share, "right"), minlength=2 * len(steps) + 2)

    below = np.cumsum(_added_up(taught, shares).reshape(2, -1), axis=1)
    poor, good = below / below[:, -1:]
    wrong = good[:-1] + 1 - poor[:-1]
    best = np.flatnonzero(wrong <= wrong.min() + 1e-9)
    field.least_share = float(steps[best[len(best) // 2]])
    return field


def judge(documents: DataFrame, field: Field, id_column: str = "doc_id", text_column: str = "text", window: int = 5) -> DataFrame:
    """Line labels and word statistics of every document.

    Returns the id column and ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that
    equal an earlier line), ``n_repeat_words`` (words in runs of ``window`` words
    that occur again in the text), ``content_share`` (of the words, in lines
    labelled content) and ``is_content`` (that share is large enough). Nulls and
    texts without words have zeros and are no content.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                first, last, bounds = texts.words(NOT_SPACE)
                lines = find_lines(texts, first)
                statistics = line_statistics(texts, lines, first, texts.hashes(first, last))
                exact = texts.hashes(first, last, fold=False)
                shares = content_shares(field, lines, statistics)
                # characters: bytes that do not continue one; blanks in words do not exist
                begins = (texts.data & 0xC0) != 0x80
                characters = np.add.reduceat(begins & NOT_SPACE[texts.data], texts.starts[:-1], dtype=np.int64)
                symbols = np.add.reduceat(_KINDS[1][texts.data], texts.starts[:-1], dtype=np.int64)
                whole = texts.hashes(lines.first, lines.last, fold=False)
                same_lines = [b - a - len(np.unique(whole[a:b])) for a, b in zip(lines.bounds[:-1], lines.bounds[1:], strict=True)]
                repeated = [repeated_words(exact[a:b], window) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                columns = [np.diff(bounds), characters, symbols, same_lines, repeated]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.row, len(texts)), *(pa.array(c, pa.int64()) for c in columns), pa.array(shares), pa.array((shares >= field.least_share) & (np.diff(bounds) > 0))],
                    [id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_share", "is_content"],
                )

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, text_column).mapInArrow(
        measure,
        f"`{id_column}` {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content_share double, is_content boolean",
    )


def repeated_words(words: np.ndarray, window: int) -> int:
    """How many of a text's words lie in a run of ``window`` words found more than once."""
    runs = len(words) - window + 1
    if runs < 2:
        return 0
    key = np.zeros(runs, np.uint64)
    for i in range(window):
        key = key * np.uint64(0x9E3779B97F4A7C15) + words[i : i + runs]
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    if not same.any():
        return 0
    again = np.zeros(runs, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, np.flatnonzero(again), 1)
    np.add.at(cover, np.flatnonzero(again) + window, -1)
    return int(np.count_nonzero(np.cumsum(cover)[:-1]))
