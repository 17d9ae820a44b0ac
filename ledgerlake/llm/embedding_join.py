"""Near-duplicate embeddings: all pairs of vectors whose cosine reaches a limit, by an epsilon grid order join.

Two vectors of length one have a cosine of at least c exactly if they lie at most e = sqrt(2 - 2c) apart. The vectors are
turned to their principal axes, a grid of cells of width e is laid over the leading ones, and the vectors are sorted by
cell. Then intervals of this sequence are joined with each other, recursively: a pair of intervals whose boxes lie more
than e apart holds no links and is left out; one whose vectors must all lie within e of each other is all links; any
other is split, until the vectors themselves are compared.

The upper part of the recursion runs on a table of intervals' boxes, which finds the pairs of blocks that must meet; the
lower part runs in the tasks that get these pairs. A task returns no pairs of vectors, but each vector's number of links
and as many links as connect what is connected. So a group of copies costs as many rows as it has members in each block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import sampled, small, stored
from ledgerlake.operators.components import connected_components
from ledgerlake.operators.ranking import ranked
from ledgerlake.session import run_folder

SIMILAR = 0.9
# Vectors, taken evenly over the table, that the principal axes are fitted to. Links do not depend on the axes.
AXIS_SAMPLE = 20_000
AXES = 8
BLOCK = 4096
FAN_OUT = 16
TILE = 512


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """Orthonormal columns, the directions in which the vectors spread most first."""
    return np.linalg.eigh(np.cov(vectors, rowvar=False, bias=True).reshape(vectors.shape[1], -1))[1][:, ::-1]


def unit_vectors(batch: pa.Array, size: int) -> np.ndarray:
    """Lists of numbers as rows of length one; shorter lists count as ended with zeros."""
    sizes = batch.value_lengths().to_numpy()
    out = np.zeros((len(batch), size))
    out[np.repeat(np.arange(len(batch)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = batch.flatten().to_numpy()
    out /= np.abs(out).max(axis=1, keepdims=True, initial=1e-300)  # so that squares neither overflow nor vanish
    return out / np.linalg.norm(out, axis=1, keepdims=True)


class Interval:
    """A run of the sequence: unit vectors (turned to the axes), how many rows each stands for, and a ball around them."""

    def __init__(self, vectors: np.ndarray, weights: np.ndarray, begin: int):
        self.vectors, self.weights, self.begin = vectors, weights, begin
        self.low, self.high = vectors[:, :AXES].min(axis=0), vectors[:, :AXES].max(axis=0)
        self.centre = vectors.mean(axis=0)
        self.radius = float(np.sqrt(((vectors - self.centre) ** 2).sum(axis=1).max()))
        half = len(vectors) // 2
        self.halves = [] if len(vectors) <= TILE else [Interval(vectors[:half], weights[:half], begin), Interval(vectors[half:], weights[half:], begin + half)]


class Links:
    """Links between two blocks: the number of each vector's links, and enough links to connect what they connect."""

    def __init__(self, left: int, right: int, limit: float, same: bool):
        own = np.zeros(left, np.int64)
        self.n = [own, own if same else np.zeros(right, np.int64)]
        self.limit, self.reach, self.edges = limit, math.sqrt(2 - 2 * limit), []

    def join(self, a: Interval, b: Interval, same: bool) -> None:
        """Finds the links between two intervals, or within one (``same``)."""
        gap = np.maximum(0, np.maximum(a.low - b.high, b.low - a.high))
        if np.sqrt((gap**2).sum()) > self.reach + 1e-9:
            return
        widest = np.linalg.norm(a.centre - b.centre) + 2 * max(a.radius, b.radius)
        if widest < self.reach - 1e-9:
            self._all(a, b, same)
        elif a.halves or b.halves:
            for i, x in enumerate(a.halves or [a]):
                for y in (a.halves[i:] if same else b.halves or [b]):
                    self.join(x, y, x is y)
        else:
            self._compare(a, b, same)

    def _all(self, a: Interval, b: Interval, same: bool) -> None:
        self.n[0][a.begin : a.begin + len(a.weights)] += b.weights.sum()
        if same:
            self.edges += [(a.begin, a.begin + i) for i in range(1, len(a.weights))]
        else:
            self.n[1][b.begin : b.begin + len(b.weights)] += a.weights.sum()
            self.edges.append((a.begin, b.begin))  # each interval is connected within itself by its own join

    def _compare(self, a: Interval, b: Interval, same: bool) -> None:
        cosines = a.vectors.astype(np.float32) @ b.vectors.astype(np.float32).T
        near = cosines >= self.limit - 1e-5
        if not near.any():
            return
        i, j = np.nonzero(near)
        unsure = np.flatnonzero(cosines[i, j] < self.limit + 1e-5)
        if len(unsure):
            exact = np.einsum("ij,ij->i", a.vectors[i[unsure]], b.vectors[j[unsure]])
            near[i[unsure], j[unsure]] = exact >= self.limit
        self.n[0][a.begin : a.begin + len(a.weights)] += near @ b.weights
        if not same:
            self.n[1][b.begin : b.begin + len(b.weights)] += a.weights @ near
        self.edges += [(a.begin + x, b.begin + y) for x, y in _forest(near)]


def _forest(near: np.ndarray) -> list[tuple[int, int]]:
    """As few of the links in a table of (row, column) as connect all that it connects."""
    rows, columns = near.any(axis=1), near.any(axis=0)
    edges: list[tuple[int, int]] = []
    while rows.any():
        todo = [int(rows.argmax())]
        rows[todo] = False
        while todo and columns.any():
            i = todo.pop()
            new = np.flatnonzero(near[i] & columns)
            if len(new):
                columns[new] = False
                edges += [(i, j) for j in new.tolist()]
                reached = np.flatnonzero(near[:, new].any(axis=1) & rows)
                rows[reached] = False
                edges += zip(reached.tolist(), new[near[np.ix_(reached, new)].argmax(axis=1)].tolist(), strict=True)
                todo += reached.tolist()
    return edges


def _boxes(blocks: DataFrame, width: int) -> DataFrame:
    """The boxes of intervals of ``width`` blocks."""
    sides = [f(F.col(side)[k]) for side, f in (("low", F.min), ("high", F.max)) for k in range(AXES)]
    low, high = F.array(*sides[:AXES]).alias("low"), F.array(*sides[AXES:]).alias("high")
    return blocks.groupBy(F.floor(F.col("block") / width).alias("block")).agg(low, high)


def meeting_blocks(blocks: DataFrame, n: int, reach: float, folder: str) -> DataFrame:
    """(i, j), i <= j: the pairs among ``n`` blocks whose boxes come within ``reach`` of each other. Pairs of wide
    intervals are split level by level, so distant parts of the sequence are left out together."""
    width = FAN_OUT ** max(0, math.ceil(math.log(max(n, 1), FAN_OUT)))
    pairs = blocks.sparkSession.createDataFrame([(0, 0)], "i long, j long")
    while width > 1:
        width //= FAN_OUT
        boxes = stored(_boxes(blocks, width), folder, f"boxes-{width}")
        split = lambda c: F.explode(F.sequence(F.col(c) * FAN_OUT, F.col(c) * FAN_OUT + FAN_OUT - 1)).alias(c)
        pairs = pairs.select(split("i"), "j").select("i", split("j")).filter("i <= j")
        for side in ("i", "j"):
            pairs = pairs.join(boxes.select(F.col("block").alias(side), F.struct("low", "high").alias(f"box_{side}")), side)
        apart = lambda k: F.greatest(F.lit(0.0), F.col("box_i.low")[k] - F.col("box_j.high")[k], F.col("box_j.low")[k] - F.col("box_i.high")[k])
        gap = sum((apart(k) * apart(k) for k in range(AXES)), F.lit(0.0))
        pairs = stored(pairs.filter(gap <= (reach + 1e-9) ** 2).select("i", "j"), folder, f"pairs-{width}")
    return pairs


def link_vectors(distinct: DataFrame, similar: float, folder: str) -> tuple[DataFrame, DataFrame]:
    """Two tables: (a, b, n) with either the number of rows that vector a is similar to, itself included (b is NULL; the
    number comes in parts), or a link, enough of them to connect all similar vectors; and (key, rank), which names them.
    ``distinct`` has key, vector (an array of finite numbers, not all 0) and n_rows."""
    reach = math.sqrt(2 - 2 * similar)
    total, size = distinct.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    size = max(size or 1, AXES)
    kind = distinct.schema["vector"].dataType.elementType.simpleString()
    dtype = {"float": "<f4"}.get(kind, "<f8")
    sample = distinct.filter(sampled(AXIS_SAMPLE / max(total, 1), "key")).select("vector").toArrow()["vector"].combine_chunks()
    axes = principal_axes(unit_vectors(sample, size)) if len(sample) > 1 else np.eye(size)
    shared = distinct.sparkSession.sparkContext.broadcast(axes)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds the key of each vector's cell, followed by that of its place in the cell."""
        for batch in batches:
            turned = (unit_vectors(batch.column("vector"), size) @ shared.value)[:, :AXES]
            cells = [np.clip(np.floor(turned / width) + 128, 0, 255).astype(np.uint8) for width in (reach, reach / 8)]
            cells = [x.tobytes() for x in np.concatenate(cells, axis=1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.binary())], ["key", "n_rows", "vector", "cell"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks with their box and with the vectors' own numbers as bytes."""
        for batch in batches:
            for block, rows in zip(batch.column("block"), batch.column("rows"), strict=True):
                rows = rows.values.take(pa.array(np.argsort(rows.values.field("rank").to_numpy())))
                turned = (unit_vectors(rows.field("vector"), size) @ shared.value)[:, :AXES]
                own = np.zeros((len(rows), size), dtype)
                sizes = rows.field("vector").value_lengths().to_numpy()
                own[np.arange(size) < sizes[:, None]] = rows.field("vector").flatten().to_numpy()
                n_rows = rows.field("n_rows").to_numpy().astype("<i8")
                values = [block.as_py(), n_rows.tobytes(), own.tobytes(), turned.min(axis=0).tolist(), turned.max(axis=0).tolist()]
                types = [pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.float64()), pa.list_(pa.float64())]
                columns = [pa.array([v], t) for v, t in zip(values, types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["block", "n_rows", "vectors", "low", "high"])

    def interval(n_rows: pa.Scalar, vectors: pa.Scalar) -> Interval:
        weights = np.frombuffer(n_rows.as_buffer(), "<i8")
        own = np.frombuffer(vectors.as_buffer(), dtype).reshape(len(weights), size).astype(np.float64)
        own /= np.abs(own).max(axis=1, keepdims=True)
        return Interval(own / np.linalg.norm(own, axis=1, keepdims=True) @ shared.value, weights, 0)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, left, right in zip(*[batch.column(c) for c in ("i", "j", "left", "right")], strict=True):
                i, j = i.as_py(), j.as_py()
                a = interval(*left.values())
                b = a if i == j else interval(*right.values())
                links = Links(len(a.weights), len(b.weights), similar, i == j)
                links.join(a, b, i == j)
                found = [(i, links.n[0])] if i == j else [(i, links.n[0]), (j, links.n[1])]
                some = [np.flatnonzero(n) for _, n in found]
                counted = [at + block * BLOCK for at, (block, _) in zip(some, found, strict=True)]
                edges = np.array(links.edges, np.int64).reshape(-1, 2) + [i * BLOCK, j * BLOCK]
                edges = edges[edges[:, 0] != edges[:, 1]]
                first = np.concatenate([*counted, edges[:, 0]])
                n = np.concatenate([*[n[at] for at, (_, n) in zip(some, found, strict=True)], np.zeros(len(edges), np.int64)])
                second = pa.array(np.concatenate([np.zeros(len(first) - len(edges), np.int64), edges[:, 1]]), mask=np.arange(len(first)) < len(first) - len(edges))
                yield pa.RecordBatch.from_arrays([pa.array(first), second, pa.array(n)], ["a", "b", "n"])

    cells = distinct.select("key", "n_rows", "vector").mapInArrow(place, f"key {distinct.schema['key'].dataType.simpleString()}, n_rows long, vector array<{kind}>, cell binary")
    sequence = ranked(cells.withColumn("all", F.lit(0)), "all", ["cell", "key"])
    listed = sequence.groupBy(F.floor(F.col("rank") / BLOCK).alias("block")).agg(F.collect_list(F.struct("rank", "n_rows", "vector")).alias("rows"))
    blocks = stored(listed.mapInArrow(pack, "block long, n_rows binary, vectors binary, low array<double>, high array<double>"), folder, "blocks")
    pairs = meeting_blocks(blocks.select("block", "low", "high"), -(-total // BLOCK), reach, folder)
    parts = min(max(pairs.count(), 1), 100_000)
    # Both blocks of a pair meet in one row; a block goes only to the pairs that it is part of.
    needed = pairs.select("i", "j", F.explode(F.array_distinct(F.array("i", "j"))).alias("block"))
    sent = needed.join(blocks.select("block", F.struct("n_rows", "vectors").alias("own")), "block").repartition(parts, "i", "j")
    side = lambda c: F.first(F.when(F.col("block") == F.col(c), F.col("own")), ignorenulls=True)
    met = sent.groupBy("i", "j").agg(side("i").alias("left"), side("j").alias("right"))
    return stored(met.mapInArrow(compare, "a long, b long, n long"), folder, "links"), sequence.select("key", "rank")


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", similar: float = SIMILAR) -> DataFrame:
    """One row per input row: its id, ``n_links`` (other rows whose vector has a cosine of at least ``similar``),
    ``component_id`` (the smallest id that can be reached over links, its own included) and ``kept`` (whether that is its
    own).

    Vectors that are NULL, have length 0, or hold a NULL, infinite or missing number link with nothing. Shorter vectors
    count as ended with zeros. Rows with equal vectors link with each other; they are compared as one. Rows without an id
    count as links, but name no component. Other columns are ignored. An empty table gives an empty result.
    """
    folder = run_folder(vectors.sparkSession, "vector-links")
    usable = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector_col, lambda x: x != 0)
    # Two hashes of a vector name it, so that its numbers need not be moved to find its copies.
    name = F.when(usable, F.struct(F.xxhash64(vector_col).alias("x"), F.xxhash64(F.lit("again"), F.col(vector_col)).alias("y")))
    rows = vectors.select(F.col(id_col).alias("id"), name.alias("key"), F.col(vector_col).alias("vector"))
    copies = rows.filter("key is not null").groupBy("key").agg(
        F.min("id").alias("least"), F.count(F.lit(1)).alias("n_rows"), F.first("vector").alias("vector")
    )
    distinct = stored(copies, folder, "distinct")
    found, keys = link_vectors(distinct, similar, folder)
    counts = found.filter("b is null").groupBy("a").agg(F.sum("n").alias("n")).filter("n > 1")
    groups = connected_components(found.filter("b is not null"), "a", "b")
    linked = keys.join(distinct.select("key", "least"), "key").join(counts, F.col("rank") == F.col("a"))
    linked = stored(linked.join(groups, F.col("rank") == F.col("node"), "left").select("key", "least", "n", F.coalesce("component", "rank").alias("component")), folder, "linked")
    smallest = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    named = small(stored(linked.join(smallest, "component").select("key", "n", "component_id"), folder, "named"))
    component = F.coalesce("component_id", "id")
    return rows.select("id", "key").join(named, "key", "left").select(
        F.col("id").alias(id_col), (F.coalesce("n", F.lit(1)) - 1).alias("n_links"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )
