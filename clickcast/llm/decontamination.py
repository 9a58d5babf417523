"""Find passages of benchmark items (test questions and answers) in documents.

A passage is a run of consecutive words that an item and a document share. One
Aho-Corasick automaton holds short blocks of item words, placed so that every
run of the wanted length covers a whole block; it reads each document once. The
few blocks it finds are extended to the full runs by comparing words.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickcast.llm.words import ALPHANUMERIC, LOWER
from clickcast.sources.storage import materialize

#: Bytes of item text in one automaton, which takes some 50 times as much memory.
AUTOMATON_BYTES = 8 << 20

#: A-Z in lower case, and a blank for each byte that belongs to no word.
_NORMAL = bytes(int(LOWER[b]) if ALPHANUMERIC[LOWER[b]] else 0x20 for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

FOUND = "n_words long, n_hit long, passages array<struct<item_id:string,first_word:int,n_words:int,start:int,end:int>>"


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMAL).split()


def _key(words: list[bytes]) -> str:
    """One character for each byte, so that places in the text are byte places."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def _automaton(items: list[list[bytes]], run: int) -> ahocorasick.Automaton:
    """For each block of item words, where it lies: (item, word). Items shorter than ``run`` are one block."""
    block = (run + 1) // 2
    automaton = ahocorasick.Automaton()
    for i, words in enumerate(items):
        starts = range(0, len(words) - block + 1, block) if len(words) >= run else [0]
        for at in starts:
            key = _key(words[at : at + block] if len(words) >= run else words)
            if key not in automaton:
                automaton.add_word(key, [])
            automaton.get(key).append((i, at))
    automaton.make_automaton()
    return automaton


def _runs(words: list[bytes], items: list[list[bytes]], automaton, run: int) -> list[tuple[int, int, int]]:
    """Every (item, first word, last word plus one) of a run in ``words``, longest runs only."""
    found, done, ends = [], {}, []
    for last, places in automaton.iter(_key(words)):
        if not ends:
            ends = [0, *accumulate(len(w) + 1 for w in words)]  # the blank before each word
        stop = bisect_right(ends, last) - 1
        for i, at in places:
            item = items[i]
            first = stop - min((run + 1) // 2 if len(item) >= run else len(item), len(item))
            line = (i, first - at)  # all blocks of one run lie on one line
            if done.get(line, -1) > first:
                continue
            a, b = first, first - at
            while a > max(0, b) and words[a - 1] == item[a - 1 - b]:
                a -= 1
            z = stop
            while z < min(len(words), b + len(item)) and words[z] == item[z - b]:
                z += 1
            done[line] = z
            if z - a >= min(run, len(item)):
                found.append((i, a, z))
    return found


def _blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items with words, in lists of bounded size."""
    block, size = [], 0
    for name, text in benchmark.select(F.col(id_column).cast("string"), text_column).where(
        F.col(id_column).isNotNull() & F.col(text_column).isNotNull()
    ).toLocalIterator():
        if words := _words(text):
            block.append((name, words))
            size += len(text)
        if size >= AUTOMATON_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(
    documents: DataFrame, benchmark: DataFrame, run: int = 10, text_column: str = "text",
    item_id_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """Mark the passages that each document shares with benchmark items.

    A word is a run of ASCII letters and digits and of characters beyond ASCII;
    A-Z equal a-z. A passage has at least ``run`` words, or is a whole shorter item.

    Adds to the documents' columns, replacing columns of these names: ``n_words``,
    ``n_hit`` (words within passages) and ``passages``, each with the item, its
    first word and number of words, and its place in the original text in characters.
    Nulls and empty texts have no words. Items without a text, without words or
    without an id are not searched; items that share an id count as one.

    The documents are read once for each ``AUTOMATON_BYTES`` of benchmark text.
    """
    spark = documents.sparkSession
    found = documents.drop("n_words", "n_hit", "passages")
    text_at, width = found.columns.index(text_column), len(found.columns)
    schema = StructType([*found.schema, *StructType.fromDDL(FOUND)])
    passages_type = pa.list_(pa.struct([("item_id", pa.string()), *((n, pa.int32()) for n in ("first_word", "n_words", "start", "end"))]))
    blocks = _blocks(benchmark, item_id_column, item_text_column)
    block = next(blocks, [])
    while True:
        names, items = [name for name, _ in block], [words for _, words in block]
        shared = spark.sparkContext.broadcast((names, items, _automaton(items, run) if items else None))

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            names, items, automaton = shared.value
            for batch in batches:
                n_words, n_hit, passages = [], [], []
                earlier = batch.column(width + 2).to_pylist() if batch.num_columns > width else None
                for row, value in enumerate(batch.column(text_at)):
                    text = value.as_py()
                    words = _words(text)
                    own = list(earlier[row]) if earlier else []
                    if automaton is not None and (runs := _runs(words, items, automaton, run)):
                        spans = [m.span() for m in _WORD.finditer(text)]
                        own += [
                            {"item_id": names[i], "first_word": a, "n_words": z - a, "start": spans[a][0], "end": spans[z - 1][1]}
                            for i, a, z in runs
                        ]
                    hit, upto = 0, 0
                    for a, n in sorted((p["first_word"], p["n_words"]) for p in own):
                        hit += max(0, a + n - max(a, upto))
                        upto = max(upto, a + n)
                    n_words.append(len(words))
                    n_hit.append(hit)
                    passages.append(own)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:width], pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(passages, passages_type)],
                    schema.names,
                )

        found = found.mapInArrow(scan, schema)
        if not (block := next(blocks, [])):
            return found
        found = materialize(found, "passages")  # one automaton at a time in a worker's memory
