"""An interpolated modified Kneser-Ney model of word pairs, for corpora of any size.

Spark counts the pairs. The counts lie in the shared folder as arrays sorted by hash,
cut into files of similar size, which every worker maps into memory: machines read
only the pages they need, and a machine's workers share them.

A pair's key begins with bits of its first word. The pairs of one word thus lie
together, in one file or, for a very frequent word, in several.
"""

from __future__ import annotations

import io
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.llm.words import NOT_SPACE, Texts, mix, text_slices
from clickcast.sources.storage import materialize, scratch_dir

#: Tokens that a task gathers before it passes their counts on.
COUNTED_AT_ONCE = 1 << 22
END, START = np.uint64(1), np.uint64(2)
_FIRST_WORD = np.uint64(0xFFFF << 48)
_PART = "shard int, kind int, keys binary, runs binary, words binary, counts binary"


def token_pairs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token of the texts after the one before it, and each text's first pair. A text's tokens
    are its words (A-Z as a-z) and an end; before the first stands a start."""
    first, last, bounds = texts.words(NOT_SPACE)
    words = texts.hashes(first, last)
    sizes = np.diff(bounds) + 1
    starts = np.concatenate([[0], np.cumsum(sizes)])
    after = np.full(starts[-1], END)
    before = np.full(starts[-1], START)
    place = np.arange(len(words)) + np.repeat(np.arange(len(sizes)), sizes - 1)
    after[place] = words
    before[place + 1] = words
    return before, after, starts[:-1]


def pair_keys(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return (before & _FIRST_WORD) | (mix(before * np.uint64(3) + after) >> np.uint64(16))


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different keys in order, the sums of their values, and where in ``keys`` each one stands first."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.add.reduceat(values[order], first, axis=0) if len(first) else values[:0], order[first]


def _row(shard: int, kind: int, keys=b"", runs=b"", words=b"", counts=b"") -> dict:
    return {"shard": shard, "kind": kind, **{n: bytes(v) if isinstance(v, bytes) else v.tobytes() for n, v in (("keys", keys), ("runs", runs), ("words", words), ("counts", counts))}}


_ROW_TYPE = pa.schema([("shard", pa.int32()), ("kind", pa.int32()), *((n, pa.binary()) for n in ("keys", "runs", "words", "counts"))])
WORDS, CONTEXTS, ENDINGS, TOTALS = range(4)


def _even(shards: int) -> np.ndarray:
    """The least hash of each shard but the first."""
    return np.array([((i << 32) // shards + 1) << 32 for i in range(1, shards)], np.uint64)


def _cut(keys: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The shards of sorted keys."""
    edges = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
    for shard, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
        if a < b:
            yield shard, slice(a, b)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    before, after, size = [], [], 0
    for batch in batches:
        for texts in text_slices(batch.column(0)):
            b, a, _ = token_pairs(texts)
            before.append(b)
            after.append(a)
            size += len(a)
            if size > COUNTED_AT_ONCE:
                yield np.concatenate(before), np.concatenate(after)
                before, after, size = [], [], 0
    if size:
        yield np.concatenate(before), np.concatenate(after)


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder[5:].lstrip("/")
    return (fs.LocalFileSystem(), folder) if folder.startswith("/") else fs.FileSystem.from_uri(folder)


def _save(folder: str, name: str, array: np.ndarray) -> None:
    """Write a file whole or not at all; a repeated task writes the same again."""
    system, path = _file_system(folder)
    data = io.BytesIO()
    np.save(data, array)
    with tempfile.TemporaryDirectory() as unique:
        part = f"{path}/_{name}-{unique.rpartition('/')[2]}"
    with system.open_output_stream(part) as file:
        file.write(data.getbuffer())
    system.move(part, f"{path}/{name}.npy")


def _load(folder: str, name: str) -> np.ndarray:
    """Map a file of the model; one that is not on a mounted file system is first copied to a nameless local file."""
    system, path = _file_system(folder)
    if isinstance(system, fs.LocalFileSystem):
        return np.load(f"{path}/{name}.npy", mmap_mode="r")
    with tempfile.NamedTemporaryFile(suffix=".npy") as copy, system.open_input_stream(f"{path}/{name}.npy") as file:
        while block := file.read(1 << 24):
            copy.write(block)
        copy.flush()
        return np.load(copy.name, mmap_mode="r")


def _discounts(n: np.ndarray) -> np.ndarray:
    """What to take from counts of 0, 1, 2 and more, given how many counts are 1, 2, 3 and 4."""
    if not n.all():
        return np.array([0, 0.5, 0.75, 0.9])
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([0, 1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]], 0, [0, 1, 2, 3])


_mapped: dict[str, list] = {}


@dataclass
class PairModel:
    """Where a trained model lies, and its totals."""

    folder: str
    shards: int
    bounds: np.ndarray  #: the least pair key of each file but the first
    tokens: int
    different_tokens: int
    pairs: int  #: different ones
    discounts: np.ndarray  #: of pair counts
    ending_discounts: np.ndarray  #: of the numbers of words that a word follows
    ending_mass: float  #: what the latter leave to unknown words, of 1

    def _files(self) -> list:
        if self.folder not in _mapped:
            _mapped.clear()
            system, path = _file_system(self.folder)
            there = {f.base_name[:-4] for f in system.get_file_info(fs.FileSelector(path)) if f.base_name.endswith(".npy")}
            _mapped[self.folder] = [
                {n: _load(self.folder, f"{n}-{i}") for n in ("words", "numbers", "once", "often", "counts") if f"{n}-{i}" in there}
                for i in range(self.shards)
            ]
        return _mapped[self.folder]

    def _look_up(self, keys: np.ndarray, bounds: np.ndarray, name: str, values: str | None, width: int) -> np.ndarray:
        """Rows of ``values`` (else 1) for sorted keys; 0 for keys that are not there."""
        found, files = np.zeros((len(keys), width)), self._files()
        for shard, part in _cut(keys, bounds):
            table = files[shard].get(name)
            if table is not None:
                at = np.minimum(np.searchsorted(table, keys[part]), len(table) - 1)
                there = table[at] == keys[part]
                found[part][there] = files[shard][values][at[there]].reshape(-1, width) if values else 1
        return found

    def chances(self, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each token after the one before it, and its own count."""
        words, place = np.unique(np.concatenate([before, after]), return_inverse=True)
        numbers = self._look_up(words, _even(self.shards), "words", "numbers", 5)
        ends = self._look_up(np.array([END]), _even(self.shards), "words", "numbers", 5)[0, 0]
        count, endings = numbers[:, 0], numbers[:, 1]
        general = self.ending_mass / (self.different_tokens + 1) + (
            endings - self.ending_discounts[np.minimum(endings, 3).astype(int)]
        ) / max(self.pairs, 1)
        follows = np.where(words == START, ends, count)
        left = np.where(follows > 0, numbers[:, 2:] @ self.discounts[1:] / np.maximum(follows, 1), 1)
        b, a = place[: len(before)], place[len(before) :]
        keys, pair = np.unique(pair_keys(before, after), return_inverse=True)
        times = (self._look_up(keys, self.bounds, "once", None, 1) + self._look_up(keys, self.bounds, "often", "counts", 1))[:, 0]
        times = (times - self.discounts[np.minimum(times, 3).astype(int)])[pair]
        return times / np.maximum(follows[b], 1) + left[b] * general[a], count[a]

    def score(self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """How likely each text is. A null counts as an empty text, which has only an end.

        Returns the id column, ``n_tokens``, ``n_known`` (tokens met in training),
        ``base_score`` (log10 probability by single tokens with one added to each
        count) and ``score`` (log10 probability by the model). A text's perplexity
        is 10 to the power of -score / n_tokens.
        """
        total = self.tokens + self.different_tokens + 1

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts in text_slices(batch.column(1), 4 << 20):
                    before, after, starts = token_pairs(texts)
                    chance, count = self.chances(before, after)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).slice(texts.row, len(texts)), pa.array(np.diff(np.append(starts, len(after)))),
                            pa.array(np.add.reduceat(count > 0, starts, dtype=np.int64)),
                            pa.array(np.add.reduceat(np.log10((count + 1) / total), starts)),
                            pa.array(np.add.reduceat(np.log10(chance), starts)),
                        ],
                        [id_column, "n_tokens", "n_known", "base_score", "score"],
                    )

        kind = documents.schema[id_column].dataType.simpleString()
        return documents.select(id_column, text_column).mapInArrow(
            measure, f"`{id_column}` {kind}, n_tokens long, n_known long, base_score double, score double"
        )


def train(documents: DataFrame, text_column: str = "text") -> PairModel:
    """Count the tokens and pairs of all texts, and store them in the shared folder.

    There are as many files as shuffle partitions. Nulls count as empty texts.
    """
    spark = documents.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder, even = scratch_dir(spark, "pairs"), _even(shards)
    texts = documents.select(text_column)
    # the folder appears with its first file
    spark.createDataFrame([(shards,)], "shards int").coalesce(1).write.json(folder)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, after in _gathered(batches):
            words, counts = np.unique(after, return_counts=True)
            rows = [_row(i, WORDS, keys=words[part], counts=counts[part]) for i, part in _cut(words, even)]
            yield pa.RecordBatch.from_pylist(rows, _ROW_TYPE)

    def numbers(table: pa.Table, name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

    def add_words(key: tuple, table: pa.Table) -> pa.Table:
        words, counts, _ = _summed(numbers(table, "keys", np.uint64), numbers(table, "counts", np.int64))
        # how the tokens spread over the leading bits of their hashes, to cut the pairs into even files
        bins, weights, _ = _summed(words >> np.uint64(48), counts)
        return pa.Table.from_pylist([_row(key[0].as_py(), WORDS, words, bins, weights, counts)], _ROW_TYPE)

    words = materialize(texts.mapInArrow(count_words, _PART).groupBy("shard").applyInArrow(add_words, _PART), "word-counts")
    weights, different = np.zeros(1 << 16), 0
    for row in words.select("runs", "words", (F.length("keys") / 8).cast("long").alias("n")).toLocalIterator():
        weights[np.frombuffer(row.runs, np.uint64).astype(int)] += np.frombuffer(row.words, np.int64)
        different += row.n
    tokens = int(weights.sum())
    upto = np.concatenate([[0], np.cumsum(weights)])
    wanted = np.arange(1, shards) * tokens / shards
    at = np.clip(np.searchsorted(upto, wanted, "right") - 1, 0, len(weights) - 1)
    within = (wanted - upto[at]) / np.maximum(weights[at], 1)
    bounds = (at.astype(np.uint64) << np.uint64(48)) + (np.clip(within, 0, 0.999) * 2**48).astype(np.uint64)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for before, after in _gathered(batches):
            keys, counts, first = _summed(pair_keys(before, after), np.ones(len(after), np.int32))
            before, after = before[first], after[first]
            rows = []
            for i, part in _cut(keys, bounds):
                order = np.argsort(before[part], kind="stable")
                contexts, runs = np.unique(before[part], return_counts=True)
                rows.append(_row(i, CONTEXTS, contexts, runs.astype(np.int32), after[part][order], counts[part][order].astype(np.int32)))
            yield pa.RecordBatch.from_pylist(rows, _ROW_TYPE)

    def add_pairs(key: tuple, table: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        before = np.repeat(numbers(table, "keys", np.uint64), numbers(table, "runs", np.int32))
        after = numbers(table, "words", np.uint64)
        keys, counts, first = _summed(pair_keys(before, after), numbers(table, "counts", np.int32).astype(np.int64))
        before, after = before[first], after[first]
        once = counts == 1
        _save(folder, f"once-{shard}", keys[once])
        if not once.all():
            _save(folder, f"often-{shard}", keys[~once])
            _save(folder, f"counts-{shard}", counts[~once])
        # for each word: how many different ones follow it once, twice and more often, and how many it follows
        seen = np.column_stack([counts == 1, counts == 2, counts > 2]).astype(np.int32)
        contexts, seen, _ = _summed(before, seen)
        endings, preceding = np.unique(after, return_counts=True)
        rows = [_row(i, CONTEXTS, contexts[part], counts=seen[part].astype(np.int32)) for i, part in _cut(contexts, even)]
        rows += [_row(i, ENDINGS, endings[part], counts=preceding[part].astype(np.int32)) for i, part in _cut(endings, even)]
        rows.append(_row(-1 - shard, TOTALS, counts=np.bincount(np.minimum(counts, 5), minlength=6)))
        return pa.Table.from_pylist(rows, _ROW_TYPE)

    def join_words(key: tuple, table: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        if shard < 0:
            return table.select(_ROW_TYPE.names)
        parts = []
        for kind, type_, columns in ((WORDS, np.int64, [0]), (ENDINGS, np.int32, [1]), (CONTEXTS, np.int32, [2, 3, 4])):
            own = table.filter(pa.compute.equal(table.column("kind"), kind))
            keys = numbers(own, "keys", np.uint64)
            values = np.zeros((len(keys), 5), np.int64)
            values[:, columns] = numbers(own, "counts", type_).reshape(len(keys), -1)
            parts.append((keys, values))
        keys, values, _ = _summed(np.concatenate([k for k, _ in parts]), np.concatenate([v for _, v in parts]))
        _save(folder, f"words-{shard}", keys)
        _save(folder, f"numbers-{shard}", values.astype(np.uint32) if values.max() < 2**32 else values)
        return pa.Table.from_pylist([_row(shard, ENDINGS, counts=np.bincount(np.minimum(values[:, 1], 5), minlength=6))], _ROW_TYPE)

    pairs = texts.mapInArrow(count_pairs, _PART).groupBy("shard").applyInArrow(add_pairs, _PART)
    plain = words.select("shard", "kind", "keys", F.lit(b"").alias("runs"), F.lit(b"").alias("words"), "counts")
    sums = {TOTALS: np.zeros(6), ENDINGS: np.zeros(6)}
    for row in pairs.union(plain).groupBy("shard").applyInArrow(join_words, _PART).select("kind", "counts").collect():
        sums[row.kind] += np.frombuffer(row.counts, np.int64)
    different_pairs = int(sums[TOTALS][1:].sum())
    discounts, endings = _discounts(sums[TOTALS][1:5]), _discounts(sums[ENDINGS][1:5])
    by_size = np.array([sums[ENDINGS][1], sums[ENDINGS][2], sums[ENDINGS][3:].sum()])
    mass = float(by_size @ endings[1:] / different_pairs) if different_pairs else 1.0
    return PairModel(folder, shards, bounds, tokens, different, different_pairs, discounts, endings, mass)
