"""Words and word hashes of whole Arrow text columns, computed with numpy over the UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed at once. A task's working arrays take some forty times as much.
_BLOCK = 1 << 17
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, bounds): the UTF-8 bytes of all texts end to end, and where each text begins. NULL is empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or bounds[-1] == bounds[0]:
        return np.empty(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The batch in row ranges whose texts hold about ``max_bytes``, so that numpy's working arrays stay small.
    One text that is longer makes a range of its own."""
    if batch.num_rows == 0:
        return
    _, bounds = text_buffer(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


class Words(NamedTuple):
    """Words of a run of texts. Text i has the words bounds[i] to bounds[i + 1]; begin and end are byte positions."""

    begin: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class WordHasher:
    """Finds words (runs of the given bytes) and hashes each to 64 bits.

    ``fold`` maps bytes before hashing (such as A-Z to a-z), ``in_word`` marks the bytes that belong to a word.
    The hash of a word is a polynomial of its bytes modulo 2^64, taken from running sums over a whole block of
    text, then mixed; it depends on the word alone.
    """

    def __init__(self, in_word: np.ndarray, fold: np.ndarray | None = None):
        fold = np.arange(256) if fold is None else fold
        self.in_word = in_word[fold]
        values = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.values = values[fold]
        self.powers = _powers(_BASE, _BLOCK)
        self.inverse = _powers(np.uint64(pow(int(_BASE), -1, 1 << 64)), _BLOCK)

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> Words:
        inside = self.in_word[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        breaks = bounds[(bounds > 0) & (bounds < len(data))]
        first[breaks] = inside[breaks]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        last[breaks - 1] = inside[breaks - 1]
        begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        hashes = np.empty(len(begin), np.uint64)
        done = 0
        while done < len(begin):
            origin = begin[done]
            upto = max(int(np.searchsorted(end, origin + _BLOCK, "right")), done + 1)
            b, e = begin[done:upto] - origin, end[done:upto] - origin
            if e[-1] > _BLOCK:  # one word longer than a block
                sums = self._long(data[origin : origin + e[-1]])
            else:
                terms = self.values[data[origin : origin + e[-1]]] * self.powers[: e[-1]]
                total = np.cumsum(terms, dtype=np.uint64)
                sums = (total[e - 1] - total[b] + terms[b]) * self.inverse[b]
            hashes[done:upto] = sums
            done = upto
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(32)
        return Words(begin, end, hashes, np.searchsorted(begin, bounds))

    def _long(self, word: np.ndarray) -> np.ndarray:
        """The same polynomial for a word of any length, block by block from its end."""
        total, step = 0, pow(int(_BASE), _BLOCK, 1 << 64)
        for at in range((len(word) - 1) // _BLOCK * _BLOCK, -1, -_BLOCK):
            part = word[at : at + _BLOCK]
            own = int(np.sum(self.values[part] * self.powers[: len(part)], dtype=np.uint64))
            total = (total * step + own) % (1 << 64)
        return np.array([total], np.uint64)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that marks the bytes within the given ranges, ends included."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


def ascii_lower() -> np.ndarray:
    """A byte table that maps A-Z to a-z."""
    table = np.arange(256)
    table[65:91] += 32
    return table
