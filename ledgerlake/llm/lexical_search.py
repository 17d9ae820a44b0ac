"""Ranked search: the best documents for each item of a query set, by weighted term frequencies.

Only terms of the query set matter, so each document becomes a restricted term vector: those of its terms that some item
has, with their frequencies. A task puts the vectors it reads into frequency-ordered prefix trees (FP-trees): the
commonest terms come first, so documents share the paths that begin with them. Every subtree knows the highest frequency
of each term in it and the smallest length measure ``m`` of its documents. Together they bound the score that any of
its documents can have, and the search for an item leaves out the subtrees that cannot reach its best documents so far.

The query set is taken in blocks of bounded size; each block searches all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.arrow_text import WordHasher, ascii_lower, byte_set, slices, text_buffer
from ledgerlake.llm.tables import stored
from ledgerlake.session import run_folder

TOP = 10
# Terms of all items of a query block, repeats between items included: what the tasks hold in memory.
BLOCK_TERMS = 1_000_000
# Terms of the items that share a tree.
TREE_TERMS = 8192
LEAF_DOCS = 128
# Documents in a tree.
TREE_DOCS = 4096
# Stands for a missing document id, which comes after all others of equal score.
NO_ID = (1 << 63) - 1


def term_hasher() -> WordHasher:
    """Terms are runs of ASCII letters, digits and characters beyond ASCII; A-Z are lower-cased."""
    return WordHasher(byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)), ascii_lower())


def item_terms(items: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """(item, terms): the distinct terms of every item that has some, as hashes. Rows of one item are taken together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = term_hasher()
        for batch in batches:
            for part in slices(batch, "text"):
                found = hasher(*text_buffer(part.column("text")))
                owner = np.repeat(np.arange(part.num_rows), np.diff(found.bounds))
                columns = [part.column("item").take(pa.array(owner)), pa.array(found.hashes.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["item", "term"])

    rows = items.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "item long, term long").groupBy("item").agg(F.collect_set("term").alias("terms"))


def term_vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(id, n, terms, counts) of ``docs`` (id, text): every document's number of terms and its restricted term vector. ``terms`` are places in
    the sorted ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, known = term_hasher(), shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                found = hasher(*text_buffer(part.column("text")))
                owner = np.repeat(np.arange(part.num_rows), np.diff(found.bounds))
                at = np.minimum(np.searchsorted(known, found.hashes), len(known) - 1)
                held = known[at] == found.hashes
                pairs, counts = np.unique(owner[held] * len(known) + at[held], return_counts=True)
                bounds = pa.array(np.searchsorted(pairs, np.arange(part.num_rows + 1) * len(known)), pa.int32())
                terms = pa.ListArray.from_arrays(bounds, pa.array(pairs % len(known), pa.int32()))
                lists = [terms, pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int64()))]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.diff(found.bounds)), *lists], ["id", "n", "terms", "counts"])

    return docs.mapInArrow(run, "id long, n long, terms array<int>, counts array<long>")


class Vectors(NamedTuple):
    """Term vectors in the order of their tree: ``counts`` has a row for each document and a column for each term."""

    ids: np.ndarray
    m: np.ndarray
    counts: np.ndarray


class Tree(NamedTuple):
    """Subtrees as runs of documents, the root first. ``children`` is empty where the run's documents are scored one by
    one. ``most`` has the highest count of each term, ``m`` and ``ids`` the smallest values."""

    begin: list[int]
    end: list[int]
    children: list[np.ndarray]
    most: np.ndarray
    m: np.ndarray
    ids: np.ndarray


def lay_out(ids: np.ndarray, m: np.ndarray, owner: np.ndarray, terms: np.ndarray, counts: np.ndarray, width: int) -> tuple[Vectors, np.ndarray]:
    """Documents in the order in which a tree of their term sequences visits them, and how many first terms each shares
    with the one before it. A term's number is its rank by frequency."""
    order = np.lexsort((terms, owner))
    owner, terms, counts = owner[order], terms[order], counts[order]
    bounds = np.searchsorted(owner, np.arange(len(ids) + 1))
    path = terms.astype(">u4").tobytes()
    paths = [path[4 * a : 4 * b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    visit = np.array(sorted(range(len(ids)), key=paths.__getitem__), np.int64)
    shared = np.zeros(len(ids), np.int64)
    for i in range(1, len(ids)):
        (a, b), (c, d) = bounds[visit[i - 1] : visit[i - 1] + 2], bounds[visit[i] : visit[i] + 2]
        n = min(b - a, d - c)
        differ = terms[a : a + n] != terms[c : c + n]
        shared[i] = differ.argmax() if differ.any() else n
    place = np.empty_like(visit)
    place[visit] = np.arange(len(visit))
    table = np.zeros((len(ids), width), np.int32)
    table[place[owner], terms] = counts
    return Vectors(ids[visit], m[visit], table), shared


def grow(docs: Vectors, shared: np.ndarray) -> Tree:
    """The tree over documents in visiting order. Neighbouring branches of few documents are kept as one run."""
    begin, end, children, todo = [0], [len(docs.ids)], [np.empty(0, np.int64)], [0]
    while todo:
        node = todo.pop()
        a, b = begin[node], end[node]
        if b - a <= LEAF_DOCS:
            continue
        inside = shared[a + 1 : b]
        cuts = [a, *(np.flatnonzero(inside == inside.min()) + a + 1).tolist(), b]
        runs = [a]
        for left, right in zip(cuts[1:-1], cuts[2:], strict=True):
            if right - runs[-1] > LEAF_DOCS:
                runs.append(left)
        runs.append(b)
        own = range(len(begin), len(begin) + len(runs) - 1)
        begin += runs[:-1]
        end += runs[1:]
        children += [np.empty(0, np.int64)] * len(own)
        children[node] = np.array(own)
        todo += own
    most = np.zeros((len(begin), docs.counts.shape[1]), np.int32)
    m, ids = np.empty(len(begin), np.int64), np.empty(len(begin), np.int64)
    for node in reversed(range(len(begin))):
        a, b = begin[node], end[node]
        m[node], ids[node] = docs.m[a:b].min(initial=1 << 62), docs.ids[a:b].min(initial=(1 << 63) - 1)
        most[node] = (most[children[node]] if len(children[node]) else docs.counts[a:b]).max(axis=0, initial=0)
    return Tree(begin, end, children, most, m, ids)


def scores(weights: np.ndarray, counts: np.ndarray, m: np.ndarray) -> np.ndarray:
    """The scores of documents (rows of ``counts``, a column for each term). They rise with each count and fall with m."""
    counts = counts.astype(np.int64)
    return (weights * (1_000_000_000 * counts // np.maximum(1000 * counts + 8 * m[:, None], 1))).sum(axis=1)


class Best:
    """The documents with the highest scores so far; of equal scores the smallest ids."""

    def __init__(self, size: int):
        self.size, self.scores, self.ids = size, np.empty(0, np.int64), np.empty(0, np.int64)
        self.last = (0, NO_ID)

    def may_enter(self, score: int, id_: int) -> bool:
        """Whether a document of this score and id would be among the best. A score of 0 never is."""
        return score > self.last[0] or (score == self.last[0] > 0 and id_ < self.last[1])

    def add(self, score: np.ndarray, ids: np.ndarray) -> None:
        some = score >= max(self.last[0], 1)
        if some.any():
            score, ids = np.concatenate([self.scores, score[some]]), np.concatenate([self.ids, ids[some]])
            order = np.lexsort((ids, -score))[: self.size]
            self.scores, self.ids = score[order], ids[order]
            if len(order) == self.size:
                self.last = (int(self.scores[-1]), int(self.ids[-1]))


def search(tree: Tree, docs: Vectors, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Adds to ``best`` what the tree's documents have for an item. Goes depth-first, the most promising branch first,
    and leaves out branches whose bound shows that they hold none of the best."""
    most = tree.most[:, terms]
    todo = [(int(scores(weights, most[:1], tree.m[:1])[0]), int(tree.ids[0]), 0)]
    while todo:
        bound, least_id, node = todo.pop()
        if not best.may_enter(bound, least_id):
            continue
        below = tree.children[node]
        if len(below):
            bounds = scores(weights, most[below], tree.m[below])
            todo += sorted(zip(bounds.tolist(), tree.ids[below].tolist(), below.tolist(), strict=True))
        else:
            own = slice(tree.begin[node], tree.end[node])
            best.add(scores(weights, docs.counts[own][:, terms], docs.m[own]), docs.ids[own])


def _search_block(docs: DataFrame, items: list[tuple[int | None, list[int]]], top: int, folder: str) -> DataFrame:
    """(item, id, score): what each task finds best for the items of a block. ``docs`` has id and text."""
    items = sorted(items, key=lambda x: (x[0] is not None, x[0] or 0))
    hashes = np.array([t for _, own in items for t in own], np.int64)
    vocabulary, terms = np.unique(hashes.view(np.uint64), return_inverse=True)
    vectors = stored(term_vectors(docs, vocabulary), folder, "vectors")
    n_docs, n_terms = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(vocabulary), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    rank = np.empty(len(df), np.int64)
    rank[np.lexsort((np.arange(len(df)), -df))] = np.arange(len(df))
    bounds = np.cumsum([0, *[len(own) for _, own in items]])
    # Items side by side share a tree until their terms fill it.
    groups = np.split(np.arange(len(items)), np.flatnonzero(np.diff(bounds[:-1] // TREE_TERMS)) + 1)
    names = [name for name, _ in items]
    shared = docs.sparkSession.sparkContext.broadcast((names, bounds, rank[terms], weights[terms], rank, groups))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, bounds, terms, weights, rank, groups = shared.value
        best = [Best(top) for _ in names]
        for batch in (b.slice(at, TREE_DOCS) for b in batches for at in range(0, b.num_rows, TREE_DOCS)):
            ids = batch.column("id").fill_null(NO_ID).to_numpy()
            m = 10 + 90 * batch.column("n").to_numpy() * n_docs // max(n_terms, 1)
            counts = batch.column("counts").flatten().to_numpy()
            owner = np.repeat(np.arange(len(ids)), batch.column("terms").value_lengths().to_numpy())
            held = rank[batch.column("terms").flatten().to_numpy()]
            for group in groups:
                own = np.unique(terms[bounds[group[0]] : bounds[group[-1] + 1]])
                at = np.minimum(np.searchsorted(own, held), len(own) - 1)
                some = own[at] == held
                vectors, same = lay_out(ids, m, owner[some], at[some], counts[some], len(own))
                tree = grow(vectors, same)
                for i in group:
                    part = slice(bounds[i], bounds[i + 1])
                    search(tree, vectors, np.searchsorted(own, terms[part]), weights[part], best[i])
        item = [name for name, b in zip(names, best, strict=True) for _ in b.ids]
        ids = np.concatenate([b.ids for b in best])
        columns = [pa.array(item, pa.int64()), pa.array(ids, mask=ids == NO_ID), pa.array(np.concatenate([b.scores for b in best]))]
        yield pa.RecordBatch.from_arrays(columns, ["item", "id", "score"])

    return vectors.mapInArrow(run, "item long, id long, score long")


def search_documents(
    docs: DataFrame, items: DataFrame, item_col: str = "item_id", id_col: str = "doc_id", text_col: str = "text", top: int = TOP
) -> DataFrame:
    """The ``top`` documents for every item: item, ``rank`` from 1, document id and ``score``.

    A term that stands in df of N documents weighs w = floor(1000 ln((2N + 2) / (2df + 1))). A document's score sums, over
    the item's terms, w * (10^9 tf div (1000 tf + 8m)), where tf counts the term in the document and m = 10 + (90 n N div L)
    compares its n terms with the L of all. Documents that score 0 are left out; equal scores go by ascending id, those
    without an id last. NULL texts have no terms. Rows with one item id are one item; an item without terms, and an empty
    table of either kind, give no rows. Other columns are ignored.
    """
    folder = run_folder(docs.sparkSession, "lexical-search")
    wanted = stored(item_terms(items, item_col, text_col), folder, "items")
    total = wanted.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0]
    blocks = 1 + total // BLOCK_TERMS
    found = docs.sparkSession.createDataFrame([], "item long, id long, score long")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    for block in range(blocks):
        own = wanted.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        if own:
            found = found.union(_search_block(rows, [tuple(x) for x in own], top, f"{folder}/block-{block}"))
    # First among a part of each item's documents, so that no task takes what all tasks found.
    order = [F.desc("score"), F.asc_nulls_last("id")]
    for part in ([F.pmod(F.xxhash64("id"), F.lit(64))], []):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item", *part).orderBy(*order))).filter(F.col("rank") <= top)
    return found.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
