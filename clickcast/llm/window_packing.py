"""Pack whole documents into short training windows, cutting as few of them as can be.

Each window takes the documents, or ends of documents, whose lengths add up
closest to its capacity. They are found by dynamic programming over the lengths
that are left: the bits of an integer say which sums can be reached, and going
back through these integers gives how many items of each length to take. Only
where no choice fills a window is a document cut to close the gap.

Every partition packs its own documents, so nothing is shuffled; its last window
is cut into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from clickcast.llm.tokens import load_tokenizer
from clickcast.llm.words import text_lists

#: Tokens that wait in a task until their windows are chosen.
WAITING_TOKENS = 4_000_000

#: Row of the document in its batch's ids, its tokens, the place of the first id, and the ids' bytes.
Item = tuple[object, int, int, bytes]


def closest_lengths(left: dict[int, int], capacity: int) -> dict[int, int]:
    """Lengths to take, with how many of each, so that their sum comes closest to ``capacity`` from below.

    ``left`` holds how many items there are of each length. The longest one is
    always taken, as it becomes harder to place later; the sum is the largest
    that any choice with it reaches.
    """
    longest = max(left)
    room = capacity - longest
    reached, steps, within = 1, [], (1 << room + 1) - 1
    for length in sorted((n for n in left if n <= room), key=lambda n: (-left[n], n)):
        many = min(left[length] - (length == longest), room // length)
        taken = 1
        while many > 0:  # 1, 2, 4, ... items at a time make up any number of them
            taken = min(taken, many)
            steps.append((reached, length, taken))
            reached |= reached << length * taken & within
            many, taken = many - taken, 2 * taken
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, defaultdict(int, {longest: 1})
    for before, length, taken in reversed(steps):
        if not before >> total & 1:
            total -= length * taken
            chosen[length] += taken
    return dict(chosen)


def _windows(items: dict[int, list[Item]], capacity: int, last: bool) -> Iterator[list[Item]]:
    """Take items out of ``items`` (by length) window by window; unless ``last``, what fills none stays."""
    counts = {n: len(found) for n, found in items.items() if found}
    tokens = sum(n * count for n, count in counts.items())
    while tokens >= capacity or (last and tokens):
        chosen = closest_lengths(counts, capacity)
        size = sum(n * count for n, count in chosen.items())
        again = min(counts[n] // count for n, count in chosen.items()) if size == capacity else 1
        for _ in range(again):
            window = [items[n].pop() for n, count in chosen.items() for _ in range(count)]
            for n, count in chosen.items():
                counts[n] -= count
            if size < min(capacity, tokens):  # the shortest item that is too long for the gap closes it
                gap = capacity - size
                n = min(n for n, count in counts.items() if count and n > gap)
                document, total, start, ids = items[n].pop()
                window.append((document, total, start, ids[: 4 * gap]))
                items[n - gap].append((document, total, start + gap, ids[4 * gap :]))
                counts[n] -= 1
                counts[n - gap] = counts.get(n - gap, 0) + 1
            yield window
            tokens -= min(capacity, tokens)
        for n in [n for n, count in counts.items() if not count]:
            del counts[n]


def _power_parts(window: list[Item], size: int) -> Iterator[list[Item]]:
    """Cut a window of ``size`` tokens into parts whose lengths are falling powers of two."""
    waiting = window[::-1]
    while size:
        part, room = [], 1 << size.bit_length() - 1
        size -= room
        while room:
            document, total, start, ids = waiting.pop()
            n = min(room, len(ids) // 4)
            part.append((document, total, start, ids[: 4 * n]))
            if len(ids) > 4 * n:
                waiting.append((document, total, start + n, ids[4 * n :]))
            room -= n
        yield part


def pack_windows(
    documents: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 0,
    keep_ids: bool = True, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Token ids of every document, closed by ``end_id``, in windows of ``capacity`` tokens.

    Documents longer than a window fill as many as they can; their ends, and
    shorter documents, are combined. Every window is full but for the last of
    each partition, whose tokens go into sequences of 512, 256, ... tokens.

    Returns a row for each piece of a document: the id column, ``start`` (the
    document's ids before the piece), ``length``, ``ids_crc32`` and, with
    ``keep_ids``, ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``
    (of the whole document), ``sequence_id`` and ``offset`` (the piece's place
    in it, without gaps from 0). A null or empty text gives one piece that holds
    only ``end_id``; repeated rows give repeated pieces; other columns are left
    out. No documents give no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    end = int(end_id).to_bytes(4, "little")
    kind = documents.schema[id_column].dataType.simpleString()
    names = [id_column, "start", "length", "ids_crc32", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, sequence, rows = load_tokenizer(definition.value), TaskContext.get().partitionId() << 36, []
        items: dict[int, list[Item]] = defaultdict(list)
        id_type = None

        def place(window: list[Item]) -> None:
            nonlocal sequence
            offset = 0
            for document, total, start, ids in window:
                size = len(ids) // 4
                rows.append((document, start, size, crc32(ids), ids if keep_ids else None, total, sequence, offset))
                offset += size
            sequence += 1

        def written() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            rows.clear()
            types = [id_type, *[pa.int64()] * 3, pa.binary(), *[pa.int64()] * 3]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        waiting = 0
        for batch in batches:
            id_type = batch.column(0).type
            for first, texts in text_lists(batch.column(1)):
                owners = batch.column(0).slice(first, len(texts)).to_pylist()
                for owner, encoded in zip(owners, tokenizer.encode(texts), strict=True):
                    ids = encoded.tobytes() + end
                    total = len(ids) // 4
                    whole = total - total % capacity
                    for start in range(0, whole, capacity):
                        place([(owner, total, start, ids[4 * start : 4 * (start + capacity)])])
                    if whole < total:
                        items[total - whole].append((owner, total, whole, ids[4 * whole :]))
                        waiting += total - whole
                if waiting >= WAITING_TOKENS:
                    for window in _windows(items, capacity, last=False):
                        place(window)
                    waiting = sum(n * len(found) for n, found in items.items())
                if rows:
                    yield written()
        for window in _windows(items, capacity, last=True):
            size = sum(len(item[3]) // 4 for item in window)
            for part in [window] if size == capacity else _power_parts(window, size):
                place(part)
            if len(rows) >= 10_000:
                yield written()
        if rows:
            yield written()

    schema = f"`{id_column}` {kind}, start long, length long, ids_crc32 long, ids binary, doc_tokens long, sequence_id long, offset long"
    pieces = documents.select(id_column, text_column).mapInArrow(pack, schema)
    return pieces if keep_ids else pieces.drop("ids")
