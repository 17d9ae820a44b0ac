"""Benchmark decontamination over a distributed positional inverted index.

The corpus is indexed once: each segment of the index covers a run of documents and lists, for every term, the
positions where it stands. Segments are stored as a table in the shared folder, so no term's postings meet in one
task, however common the term, and a lost executor reads them again. Test items are searched as windows of
consecutive words. Within a segment a window starts from its rarest term and intersects the other terms' postings,
each shifted by the term's place in the window; windows with an absent term are skipped before any list is read.

What matches in full is an exact phrase; what has every term within ``slop`` places of where it should stand is a
proximity match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledgerlake.llm.arrow_text import WordHasher, ascii_lower, byte_set, slices, text_buffer
from ledgerlake.llm.tables import small_batches, stored
from ledgerlake.session import run_folder

WINDOW_WORDS = 10
# Windows that a task writes as one row, and that are sent to all tasks at once (some tens of megabytes).
WINDOWS_PER_PIECE = 1 << 15
WINDOWS_PER_BLOCK = 1 << 18
# Free places between the documents of a segment, so that no match runs from one into the next.
GAP = 256
SEGMENT = "doc_ids array<long>, n_words binary, terms binary, counts binary, positions binary"


def word_hasher() -> WordHasher:
    """Words are runs of ASCII digits and letters, A-Z lower-cased, and of all characters beyond ASCII."""
    return WordHasher(byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)), ascii_lower())


def index_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per segment: the documents, their numbers of words, and the terms with their counts and positions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = word_hasher()
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                words = hasher(*text_buffer(part.column("text")))
                n_words = np.diff(words.bounds)
                places = np.arange(len(words.hashes)) + np.repeat(np.arange(len(n_words)) * GAP, n_words)
                order = np.argsort(words.hashes, kind="stable")
                terms, counts = np.unique(words.hashes[order], return_counts=True)
                columns = {
                    "doc_ids": pa.array([part.column("id").to_pylist()], pa.list_(pa.int64())),
                    "n_words": [n_words.astype("<i4").tobytes()],
                    "terms": [terms.tobytes()],
                    "counts": [counts.astype("<i4").tobytes()],
                    "positions": [places[order].astype("<i4").tobytes()],
                }
                yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, SEGMENT).withColumn("segment", F.monotonically_increasing_id())


FOUND = "segment long, doc_no long, id long, n_words long, hits array<long>, items array<string>, near_items array<string>"
PIECE = "ids array<string>, owners binary, lengths binary, words binary"


def cut_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The windows of all test items, in pieces of up to ``WINDOWS_PER_PIECE``: the items' ids, and for each window the
    item it belongs to, its number of words and their hashes. A very long item spreads over several pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = word_hasher()
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                words, ids = hasher(*text_buffer(part.column("text"))), part.column("item_id")
                n_words = np.diff(words.bounds)
                ends = np.cumsum(np.where(n_words > 0, np.maximum(n_words - size, 0) + 1, 0))
                for low in range(0, int(ends[-1]), WINDOWS_PER_PIECE):
                    window = np.arange(low, min(low + WINDOWS_PER_PIECE, int(ends[-1])))
                    item = np.searchsorted(ends, window, "right")
                    first = words.bounds[item] + window - np.where(item > 0, ends[item - 1], 0)
                    own = np.minimum(first[:, None] + np.arange(size), len(words.hashes) - 1)
                    columns = {
                        "ids": pa.array([ids.slice(item[0], item[-1] - item[0] + 1).to_pylist()], pa.list_(pa.string())),
                        "owners": [(item - item[0]).astype("<i4").tobytes()],
                        "lengths": [np.minimum(n_words[item], size).astype("<i4").tobytes()],
                        "words": [words.hashes[own].tobytes()],
                    }
                    yield pa.RecordBatch.from_pydict(columns)

    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    return items.mapInArrow(run, PIECE)


class Windows:
    """A block of windows as term numbers: ``terms`` are the sorted distinct word hashes, ``rows`` holds one window per row
    (-1 beyond a short item's end) and ``items`` the item each belongs to, as its place in ``ids``."""

    def __init__(self, pieces: Sequence[Row], size: int = WINDOW_WORDS):
        join = lambda column, kind: np.concatenate([np.empty(0, kind), *[np.frombuffer(p[column], kind) for p in pieces]])
        before = np.cumsum([0, *[len(p["ids"]) for p in pieces]])
        self.ids = [i for p in pieces for i in p["ids"]]
        self.items = join("owners", "<i4") + np.repeat(before[:-1], [len(p["owners"]) // 4 for p in pieces])
        self.terms, numbers = np.unique(join("words", np.uint64), return_inverse=True)
        used = np.arange(size) < join("lengths", "<i4")[:, None]
        self.rows = np.where(used, numbers.reshape(-1, size), -1).astype(np.int32)


def window_blocks(pieces: Iterable[Row], size: int = WINDOW_WORDS) -> Iterator[Windows]:
    """Pieces of windows put together to blocks of up to ``WINDOWS_PER_BLOCK``, so that few blocks cover them all; one
    block without windows if there are no pieces."""
    block, held = [], 0
    for piece in pieces:
        n = len(piece["owners"]) // 4
        if block and held + n > WINDOWS_PER_BLOCK:
            yield Windows(block, size)
            block, held = [], 0
        block.append(piece)
        held += n
    yield Windows(block, size)


def _nearest(places: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Distance of each wanted place to the nearest of the sorted places."""
    at = np.searchsorted(places, wanted)
    right = np.abs(places[np.minimum(at, len(places) - 1)] - wanted)
    return np.minimum(right, np.abs(places[np.maximum(at, 1) - 1] - wanted))


def _search(windows: Windows | SimpleNamespace, terms: np.ndarray, counts: np.ndarray, places: np.ndarray, slop: int) -> Iterator[tuple]:
    """(item, first place, words, is exact, place of the rarest word) of each match in one segment."""
    if not len(terms) or not len(windows.rows):
        return
    ends = np.cumsum(counts)
    at = np.minimum(np.searchsorted(terms, windows.terms), len(terms) - 1)
    held = np.where(terms[at] == windows.terms, counts[at], 0).astype(np.int64)
    used = windows.rows >= 0
    frequency = np.where(used, held[windows.rows], np.iinfo(np.int64).max)
    for w in np.flatnonzero(frequency.min(axis=1) > 0):
        n = int(used[w].sum())
        start, exact, anchor = None, None, None
        for i in np.argsort(frequency[w, :n], kind="stable"):
            term = at[windows.rows[w, i]]
            own = places[ends[term] - counts[term] : ends[term]]
            if start is None:
                start, exact, anchor = own.astype(np.int64) - i, np.ones(len(own), bool), own
                continue
            far = _nearest(own, start + i)
            start, exact, anchor = start[far <= slop], (exact & (far == 0))[far <= slop], anchor[far <= slop]
            if not len(start):
                break
        for first, whole, place in zip(start.tolist(), exact.tolist(), anchor.tolist(), strict=True):
            yield int(windows.items[w]), first, n, whole, place


def search(index: DataFrame, windows: Windows, slop: int = 2) -> DataFrame:
    """One row per indexed document: ``segment`` and ``doc_no`` (its place in the index), ``id``, ``n_words``, ``hits`` (the numbers of
    its words inside exact matches), ``items`` and ``near_items`` (ids of items with exact and with only proximity
    matches)."""
    block = index.sparkSession.sparkContext.broadcast(vars(windows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = SimpleNamespace(**block.value)
        for batch in batches:
            for seg in batch.to_pylist():
                n_words = np.frombuffer(seg["n_words"], "<i4").astype(np.int64)
                terms, counts = np.frombuffer(seg["terms"], np.uint64), np.frombuffer(seg["counts"], "<i4")
                places = np.frombuffer(seg["positions"], "<i4")
                first = np.cumsum(n_words + GAP) - n_words - GAP
                hits, exact, near = {}, {}, {}
                for item, at, n, whole, place in _search(windows, terms, counts, places, slop):
                    # A match with missing words can begin before its document does, but its rarest word stands in it.
                    doc = int(np.searchsorted(first, place, "right")) - 1
                    (exact if whole else near).setdefault(doc, set()).add(windows.ids[item])
                    if whole:
                        hits.setdefault(doc, set()).update(range(at - int(first[doc]), at - int(first[doc]) + n))
                docs = range(len(n_words))
                columns = {
                    "segment": pa.array([seg["segment"]] * len(docs), pa.int64()),
                    "doc_no": pa.array(docs, pa.int64()),
                    "id": pa.array(seg["doc_ids"], pa.int64()),
                    "n_words": pa.array(n_words),
                    "hits": pa.array([sorted(hits.get(i, ())) for i in docs], pa.list_(pa.int64())),
                    "items": pa.array([sorted(exact.get(i, ())) for i in docs], pa.list_(pa.string())),
                    "near_items": pa.array([sorted(near.get(i, set()) - exact.get(i, set())) for i in docs], pa.list_(pa.string())),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return index.mapInArrow(run, FOUND)


def _union(arrays: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_list(arrays)))


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = WINDOW_WORDS,
    slop: int = 2,
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``n_hit`` (words inside an exact match of a window),
    ``items`` (ids of test items with an exactly matching window, sorted as text) and ``near_items`` (ids of items
    that only match in proximity).

    ``benchmark`` has ``item_id`` and ``text``. Its windows are ``size`` consecutive words, or the whole item where
    it is shorter; items without words match nothing, and an item with a NULL id is reported as ''. Tasks cut the
    windows, which are then searched in the whole index in blocks of bounded size. NULL and empty documents have no words.
    Repeated rows are reported each, other columns are ignored, and empty tables are allowed on both sides.
    """
    if size + slop >= GAP:
        raise ValueError(f"window and slop must stay below {GAP} words")
    spark = docs.sparkSession
    path = run_folder(spark, "positional-index")
    with small_batches(spark):
        index_documents(docs, id_col, text_col).write.parquet(path)
    index = spark.read.parquet(path)
    folder = run_folder(spark, "benchmark-windows")
    pieces = stored(cut_windows(benchmark, size), folder, "pieces").toLocalIterator()
    # Only one block at a time is held outside the tasks: its matches are stored before the next one is read.
    found = [stored(search(index, block, slop), folder, f"found-{i}") for i, block in enumerate(window_blocks(pieces, size))]
    merged = reduce(DataFrame.unionByName, found).groupBy("segment", "doc_no", "id", "n_words").agg(
        F.size(_union("hits")).cast("long").alias("n_hit"),
        F.array_sort(_union("items")).alias("items"),
        _union("near_items").alias("near"),
    )
    return merged.select(
        F.col("id").alias(id_col), "n_words", "n_hit", "items", F.array_except("near", "items").alias("near_items")
    )
