"""Packs tokenized documents into training sequences of one length, balanced by attention cost.

A piece of n tokens costs ``n + n * n / quadratic_at``: a linear part for the dense layers and a quadratic part for
attention within the piece. Within a block of consecutive documents, pieces are taken in descending length, and
each goes to the lowest-cost sequence that still has room for it; when none has room for all of it, the sequence
with the most room is filled and the rest of the piece waits its turn.

Each block opens as many full sequences as its tokens fill, and shorter ones whose lengths are powers of two for
what remains, so every sequence is full and nothing is padded. Blocks are packed as the rows stream by, so a task
holds one block at a time and nothing is shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.arrow_text import slices
from ledgerlake.llm.tokens import WordTokenizer

PACKED = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def assign(lengths: list[int], capacity: int, quadratic_at: float) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Assigns documents of the given lengths. Returns pieces (document, start, length, sequence, offset) and the
    number of sequences."""
    total = sum(lengths)
    rest = total % capacity
    room = np.array(
        [capacity] * (total // capacity) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1], np.int64
    )
    cost, used = np.zeros(len(room)), np.zeros(len(room), np.int64)
    waiting = []
    for doc, n in enumerate(lengths):
        waiting += [(-min(capacity, n - at), doc, at) for at in range(0, n, capacity)]
    heapq.heapify(waiting)
    pieces = []
    while waiting:
        n, doc, start = heapq.heappop(waiting)
        n = -n
        open_ = np.flatnonzero(room >= n)
        if len(open_):
            at = int(open_[np.argmin(cost[open_])])
        else:
            at = int(np.argmax(room))
            heapq.heappush(waiting, (int(room[at]) - n, doc, start + int(room[at])))
            n = int(room[at])
        pieces.append((doc, start, n, at, int(used[at])))
        room[at] -= n
        used[at] += n
        cost[at] += n + n * n / quadratic_at
    return pieces, len(room)


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    quadratic_at: float = 1024.0,
    block_tokens: int = 1 << 21,
) -> DataFrame:
    """One row per piece: ``doc_id``, ``start`` (tokens of the document before the piece), ``length``, ``ids``
    (32-bit little-endian), ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence.

    ``docs`` has ``doc_id`` and ``text``; each document's ids are followed by ``end_id``, so a NULL or empty text is
    one token. Repeated rows are packed as often as they occur, NULL ids are carried along, other columns are
    ignored, and an empty table gives an empty result. Sequence numbers are unique, not consecutive.
    """

    def flush(rows: list[tuple[int | None, np.ndarray]], first: int) -> tuple[pa.RecordBatch, int]:
        pieces, n = assign([len(ids) for _, ids in rows], capacity, quadratic_at)
        columns = zip(
            *((rows[d][0], s, k, rows[d][1][s : s + k].tobytes(), len(rows[d][1]), first + q, o) for d, s, k, q, o in pieces),
            strict=True,
        )
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in PACKED.split(", ")]), first + n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = WordTokenizer(tokenizer_path), np.array([end_id], "<u4")
        rows, held, sequence = [], 0, TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch, "text", 1 << 19):
                texts = tokenizer.encode(part.column("text"))
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), texts, strict=True):
                    ids = np.concatenate([ids, end])
                    rows.append((doc_id, ids))
                    held += len(ids)
                    if held >= block_tokens:
                        out, sequence = flush(rows, sequence)
                        yield out
                        rows, held = [], 0
        if rows:
            yield flush(rows, sequence)[0]

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PACKED)
