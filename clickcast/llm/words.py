"""Words of text columns as numpy arrays, straight from the UTF-8 bytes of Arrow batches.

Both word definitions used by the operators split on ASCII characters only, so
words can be found and hashed on bytes, many texts at a time. A word's 64-bit
hash depends on its bytes alone (by default with A-Z taken as a-z), never on its place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are looked at in slices of about so many bytes, whose arrays fit a core's cache.
SLICE_BYTES = 1 << 18


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Everything but blanks and the control characters from tab to carriage return.
NOT_SPACE = ~_byte_set((0x20, 0x20), (0x09, 0x0D))
#: ASCII digits and lower-case letters, and everything beyond ASCII.
ALPHANUMERIC = _byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15
_EXACT_VALUE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED_VALUE = _EXACT_VALUE[LOWER]  # A-Z hash like a-z
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < size:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            table = np.full(max(size, SLICE_BYTES + 4096), base, np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, so that sums and minima of them behave as random."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@dataclass
class Texts:
    """Some consecutive texts of a batch, joined with line feeds before, between and after them."""

    row: int  #: the first text's row in the batch
    data: np.ndarray  #: uint8
    starts: np.ndarray  #: where each text starts in ``data``; one more for the end

    def __len__(self) -> int:
        return len(self.starts) - 1

    def words(self, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and last-plus-one byte of each word, and each text's first word (one more at the end)."""
        inside = is_word[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        first, last = edges[::2], edges[1::2]
        return first, last, np.searchsorted(first, self.starts)

    def hashes(self, first: np.ndarray, last: np.ndarray, fold: bool = True, digits: bool = True) -> np.ndarray:
        """64-bit hash of the bytes of each (non-empty) span; with ``fold``, A-Z are taken as a-z, without ``digits``, 1-9 as 0."""
        values = _FOLDED_VALUE if fold else _EXACT_VALUE
        if not digits:
            values = values.copy()
            values[0x31:0x3A] = values[0x30]
        out = np.empty(len(first), np.uint64)
        done = 0
        while done < len(first):  # in steps, so that a long text needs no long table of powers
            base = int(first[done]) - 1
            upto = max(done + 1, int(np.searchsorted(last, base + SLICE_BYTES)))
            chunk = self.data[base : int(last[upto - 1])]
            power, inverse = _power_tables(len(chunk))
            total = np.cumsum(values[chunk] * power[: len(chunk)], dtype=np.uint64)
            a, b = first[done:upto] - base, last[done:upto] - base
            out[done:upto] = (total[b - 1] - total[a - 1]) * inverse[a]
            done = upto
        return mix(out)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Consecutive texts of about ``limit`` bytes together; a null is an empty text, a long text stays whole."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_pylist()
    row = 0
    while row < len(sizes):
        end, size = row, 0
        while end < len(sizes) and (end == row or size + sizes[end] <= limit):
            size += sizes[end] + 1
            end += 1
        part = column.slice(row, end - row).cast(pa.binary() if column.type != pa.large_string() else pa.large_binary())
        part = part.fill_null(b"").to_pylist()
        starts = np.zeros(len(part) + 1, np.int64)
        np.cumsum([len(x) + 1 for x in part], out=starts[1:])
        yield Texts(row, np.frombuffer(b"\n" + b"\n".join(part) + b"\n", np.uint8), starts + 1)
        row = end


def text_lists(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about ``limit`` characters together, with the first one's row; a null is an empty text."""
    texts, size, first = [], 0, 0
    for row, value in enumerate(column):
        texts.append(value.as_py() or "")
        size += len(texts[-1])
        if size >= limit:
            yield first, texts
            texts, size, first = [], 0, row + 1
    if texts:
        yield first, texts
