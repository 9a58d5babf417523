"""Passages that documents share, found by cutting texts where their content says so.

A rolling gear hash of the last 32 bytes ends a chunk wherever its top bits are
zero, so the same passage is cut in the same places in every text, whatever was
inserted before it. Equal chunks have equal digests; neighbouring chunks that also
occur elsewhere make up the shared passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.llm.words import LOWER, text_slices

#: One place in 2**CUT_BITS ends a chunk; shorter chunks than LEAST_BYTES grow on.
CUT_BITS, LEAST_BYTES, MOST_BYTES = 4, 16, 1024

_GEAR = np.random.default_rng(6).integers(0, 2**32, 256, dtype=np.uint32)[LOWER]


def chunk_ends(data: np.ndarray) -> list[int]:
    """Where the chunks of ``data`` end; none of these but the last depends on what lies over MOST_BYTES back."""
    rolling = _GEAR[data]
    for step in (1, 2, 4, 8, 16):  # after each, the hash covers twice as many bytes
        rolling[step:] = rolling[step:] + (rolling[:-step] << np.uint32(step))
    ends, last = [], 0
    for at in (np.flatnonzero(rolling >> np.uint32(32 - CUT_BITS) == 0) + 1).tolist():
        while at - last > MOST_BYTES:
            last += MOST_BYTES
            ends.append(last)
        if at - last >= LEAST_BYTES:
            ends.append(at)
            last = at
    while len(data) - last > MOST_BYTES:
        last += MOST_BYTES
        ends.append(last)
    if last < len(data):
        ends.append(len(data))
    return ends


def chunks(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The chunks of every text: ``id``, ``chunk`` (from 0), ``start`` and ``size`` in UTF-8 bytes, and ``digest``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                rows, first, last, number = [], [], [], []
                for i, (a, b) in enumerate(zip(texts.starts[:-1].tolist(), texts.starts[1:].tolist(), strict=True)):
                    if b - a > 1:
                        ends = chunk_ends(texts.data[a : b - 1])
                        rows += [i] * len(ends)
                        number += range(len(ends))
                        first += [a, *(a + e for e in ends[:-1])]
                        last += [a + e for e in ends]
                first, last, rows = np.array(first, np.int64), np.array(last, np.int64), np.array(rows, np.int64)
                digest = texts.hashes(first, last).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows + texts.row)), pa.array(number, pa.int32()),
                     pa.array(first - texts.starts[rows], pa.int32()), pa.array(last - first, pa.int32()), pa.array(digest)],
                    ["id", "chunk", "start", "size", "digest"],
                )

    return documents.select(F.col(id_column).cast("long").alias("id"), text_column).mapInArrow(
        cut, "id long, chunk int, start int, size int, digest long"
    )


def repeated_passages(
    documents: DataFrame, least_bytes: int = 150, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Passages of a document that an earlier document (by id), or an earlier place in it, already has.

    A-Z equal a-z. A shared passage shows without its ragged ends, some 30 bytes
    on average at either side, and counts from ``least_bytes`` on. ``id_column`` holds whole
    numbers; rows without an id or a text have no passages, and a repeated row
    repeats itself.

    Returns a row for each passage: the id column, ``start`` and ``size`` in UTF-8
    bytes, and ``first_ids``, the documents (perhaps the same one) where its chunks
    occur first. Taking all these passages out leaves one copy of each in the corpus.
    """
    cut = chunks(documents.where(F.col(id_column).isNotNull()), id_column, text_column)
    place = F.struct("id", "start")
    known = cut.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    again = cut.join(known.select("digest", "first"), "digest").where(place > F.col("first"))
    # chunks that follow each other without a gap form a passage
    listed = again.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("start", "size", F.col("first.id").alias("first_id")))).alias("found"))
    passage = "struct(c.start as start, c.size as size, array(c.first_id) as first_ids)"
    joined = F.expr(f"""aggregate(found, cast(array() as array<struct<start:int,size:int,first_ids:array<bigint>>>), (done, c) ->
        case when size(done) > 0 and element_at(done, -1).start + element_at(done, -1).size = c.start
        then concat(slice(done, 1, size(done) - 1), array(struct(element_at(done, -1).start as start,
            element_at(done, -1).size + c.size as size, array_union(element_at(done, -1).first_ids, array(c.first_id)) as first_ids)))
        else concat(done, array({passage})) end)""")
    return listed.select(F.col("id").alias(id_column), F.explode(joined).alias("p")).select(
        id_column, "p.start", "p.size", "p.first_ids"
    ).where(F.col("size") >= least_bytes)
