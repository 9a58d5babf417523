"""Cut documents into token pieces and pack the pieces into training sequences.

Packing is best-fit in rounds. Each partition first packs its own pieces; nearly
full sequences are final. The underfull ones then become items themselves and are
merged with those of other partitions, again by best fit, until one round covers
all that is left or merging no longer helps. Only the underfull sequences (a few
per partition) move between machines in these rounds, never the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clickcast.llm.tokens import load_tokenizer
from clickcast.llm.words import text_lists
from clickcast.sources.storage import materialize

#: Items that one task packs at a time, and bytes that these may take with all their columns.
PACKED_AT_ONCE, PACKED_BYTES = 500_000, 64 << 20


def tokenize(
    documents: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 1,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Token ids of every document, closed by ``end_id`` and cut into pieces of at most ``length``.

    Returns the id column, ``piece`` (from 0), ``start`` (the document's ids
    before the piece), ``length`` and ``ids`` (little-endian unsigned 32-bit
    integers). A null or empty text gives one piece that holds only ``end_id``;
    repeated rows give repeated pieces. Other columns are left out.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition.value)
        for batch in batches:
            for first, texts in text_lists(batch.column(1)):
                rows: list[tuple[int, int, int, int, bytes]] = []
                for i, encoded in enumerate(tokenizer.encode(texts), first):
                    ids = encoded.tobytes() + end
                    for piece, at in enumerate(range(0, len(ids), 4 * length)):
                        part = ids[at : at + 4 * length]
                        rows.append((i, piece, at // 4, len(part) // 4, part))
                row, piece, start, size, ids = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(size, pa.int64()), pa.array(ids, pa.binary())],
                    [id_column, "piece", "start", "length", "ids"],
                )

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, text_column).mapInArrow(
        cut, f"`{id_column}` {kind}, piece int, start long, length long, ids binary"
    )


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each item's bin and place in it, and how full each bin is."""
    if len(sizes) and sizes.max() > capacity:
        raise ValueError(f"an item of size {sizes.max()} does not fit into {capacity}")
    bins, places, filled = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64), []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by free room
    rooms = 0  # bit i is set if a bin has i free
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            b, room = len(filled), capacity
            filled.append(0)
        bins[i], places[i] = b, filled[b]
        filled[b] += size
        with_room[room - size].append(b)
        rooms |= 1 << (room - size)
    return bins, places, np.array(filled, np.int64)


def _pack_partitions(items: DataFrame, capacity: int, size_column: str, names: tuple[str, str, str]) -> DataFrame:
    """Best fit within each partition; adds the bin's id, the item's place and the bin's size."""
    position = items.columns.index(size_column)

    def packed(batches: list[pa.RecordBatch], first: int) -> tuple[pa.Table, int]:
        table = pa.Table.from_batches(batches)
        sizes = table.column(position).fill_null(0).to_numpy().astype(np.int64)
        bins, places, filled = best_fit(sizes, capacity)
        for name, values in zip(names, (bins + first, places, filled[bins]), strict=True):
            table = table.append_column(name, pa.array(values, pa.int64()))
        return table, first + len(filled)

    def pack_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, waiting, rows, size = TaskContext.get().partitionId() << 36, [], 0, 0
        for batch in batches:
            waiting.append(batch)
            rows, size = rows + len(batch), size + batch.nbytes
            if rows >= PACKED_AT_ONCE or size >= PACKED_BYTES:
                table, first = packed(waiting, first)
                yield from table.to_batches()
                waiting, rows, size = [], 0, 0
        if rows:
            yield from packed(waiting, first)[0].to_batches()

    return items.mapInArrow(pack_all, StructType([*items.schema, *(StructField(n, LongType()) for n in names)]))


def pack(items: DataFrame, capacity: int = 4096, size_column: str = "length", full: float = 0.996) -> DataFrame:
    """Assign every item to a sequence of at most ``capacity``, in as few sequences as best fit finds.

    Adds ``sequence_id`` and ``offset`` (the item's place in its sequence,
    without gaps from 0) to the items' columns, replacing columns of these
    names. Sequences filled to the share ``full`` are not merged further. A null
    size counts as 0; a size above ``capacity`` is an error. No items give no rows.
    """
    names = [c for c in items.columns if c not in ("sequence_id", "offset")]
    # columns go by their numbers here, so that none can clash with those added
    items = items.select(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)))
    size_column = f"c{names.index(size_column)}"
    own = ("_bin", "_place", "_filled")
    placed = materialize(_pack_partitions(items, capacity, size_column, own), "packed")
    left = placed.where((F.col("_place") == 0) & (F.col("_filled") < full * capacity) & (F.col("_filled") > 0))
    # several items can lie at place 0 only if all but the last are empty
    left = left.groupBy(F.col("_bin").alias("_part")).agg(F.max("_filled").alias("_size"))
    moved = None  # where each underfull bin of the first round has gone so far
    left, count = materialize(left, "underfull"), None
    while True:
        before, count = count, left.count()
        if count < 2 or (before is not None and count > 0.98 * before):
            break
        groups = math.ceil(count / PACKED_AT_ONCE)
        step = _pack_partitions(left.repartition(groups), capacity, "_size", ("_into", "_shift", "_total"))
        # ids of merged bins are negative, apart from those of the rounds before
        level = 0 if moved is None else level + 1
        step = materialize(step.withColumn("_into", -1 - F.col("_into") - F.lit(level << 58)), "merged")
        if moved is None:
            moved = step.select("_part", "_into", "_shift")
        else:
            after = step.select(F.col("_part").alias("_into"), F.col("_into").alias("_next"), F.col("_shift").alias("_more"))
            moved = moved.join(after, "_into", "left").select(
                "_part", F.coalesce("_next", "_into").alias("_into"),
                (F.col("_shift") + F.coalesce("_more", F.lit(0))).alias("_shift"),
            )
        if groups == 1:
            break
        left = step.where(F.col("_total") < full * capacity).groupBy(F.col("_into").alias("_part")).agg(F.max("_total").alias("_size"))
        left = materialize(left, "underfull")
    given = [F.col(f"c{i}").alias(name) for i, name in enumerate(names)]
    if moved is None:
        return placed.select(*given, F.col("_bin").alias("sequence_id"), F.col("_place").alias("offset"))
    moved = moved.withColumnRenamed("_part", "_bin")
    return placed.join(moved, "_bin", "left").select(
        *given,
        F.coalesce("_into", "_bin").alias("sequence_id"),
        (F.col("_place") + F.coalesce("_shift", F.lit(0))).alias("offset"),
    )
