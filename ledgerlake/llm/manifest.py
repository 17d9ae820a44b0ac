"""A Merkle manifest of a dataset: one digest for all rows, and for each row a short proof that it belongs to it.

The rows of each group are the leaves of a binary tree of SHA-256 digests; the groups' roots are the leaves of a last
tree, whose root stands for the dataset. A node is labelled with the interval of leaf ranks that it covers. So its
ancestors are the nodes whose intervals contain its own, and its sibling covers what its own interval leaves of its
parent's.

Levels are handled in buckets of ten. Within one, a tree falls into intervals of at most 1,024 nodes that know nothing
of each other: each is hashed by a task on its own, first upwards, to get the digests that the next levels start from,
then downwards, where a containment join attaches the proof of the interval's top node. A tree of a billion leaves takes
three such turns, and no group of rows is larger than an interval.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored
from ledgerlake.operators.ranking import ranked
from ledgerlake.session import run_folder

LEVELS = 10
WIDTH = 1 << LEVELS
STEPS = "array<struct<left: boolean, digest: string>>"


def leaf(*columns: Column | str) -> Column:
    """The digest of a row, from the text of its columns: each as its length in UTF-8 bytes, a colon and the text, or a
    hyphen where it is NULL."""

    def field(column: Column | str) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[field(c) for c in columns]).cast("binary"), 256)


def folded(digest: Column | str, proof: Column | str = "proof") -> Column:
    """The root that a leaf digest and its proof lead to. It equals the dataset's root if the row is as it was."""

    def up(below: Column, step: Column) -> Column:
        run = F.when(step["left"], F.concat(step["digest"], below)).otherwise(F.concat(below, F.coalesce(step["digest"], F.lit(""))))
        return F.sha2(run.cast("binary"), 256)

    return F.aggregate(proof, F.col(digest) if isinstance(digest, str) else digest, up)


def _climb(digests: list[str], levels: int) -> tuple[str, list[list[tuple[bool, str | None]]]]:
    """The digest of the top node over an interval, and each node's steps to it: on which side the sibling stands, and
    its digest (None where the parent covers the node alone)."""
    steps: list[list[tuple[bool, str | None]]] = [[] for _ in digests]
    nodes = [(i, i + 1, d) for i, d in enumerate(digests)]
    for _ in range(levels):
        parents = []
        for i in range(0, len(nodes), 2):
            run = nodes[i : i + 2]
            begin, end = run[0][0], run[-1][1]
            for low, high, _ in run:
                # What the node's interval leaves of its parent's: the part before it, or the part after it, or nothing.
                other = next((d for a, b, d in run if (a, b) != (low, high)), None)
                for at in range(low, high):
                    steps[at].append((low > begin, other))
            parents.append((begin, end, sha256("".join(d for *_, d in run).encode()).hexdigest()))
        nodes = parents
    return nodes[0][2], steps


def _levels(nodes: int) -> int:
    """How many levels of an interval are left to climb in a tree that has so many nodes at the interval's foot."""
    return min(LEVELS, (nodes - 1).bit_length())


def _in_order(listed: pa.StructArray) -> pa.StructArray:
    return listed.take(pa.array(np.argsort(listed.field("rank").to_numpy())))


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each interval's top node."""
    for batch in batches:
        top = []
        for n, nodes in zip(batch.column("group_rows"), batch.column("nodes"), strict=True):
            top.append(_climb(_in_order(nodes.values).field("digest").to_pylist(), _levels(n.as_py()))[0])
        columns = [batch.column("tree"), batch.column("interval"), batch.column("group_rows"), pa.array(top, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["tree", "interval", "group_rows", "digest"])


def _proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes at the foot of each interval, with their steps to the dataset's root."""
    for batch in batches:
        for i in range(batch.num_rows):
            tree, n, subroot, root = (batch.column(c)[i].as_py() for c in ("tree", "group_rows", "subroot", "root"))
            above = [(x["left"], x["digest"]) for x in batch.column("above")[i].as_py()]
            nodes = _in_order(batch.column("nodes")[i].values)
            _, steps = _climb(nodes.field("digest").to_pylist(), _levels(n))
            every = [x for own in steps for x in (*own, *above)]
            bounds = pa.array(np.cumsum([0, *[len(own) + len(above) for own in steps]]), pa.int32())
            sides = [pa.array([x[0] for x in every], pa.bool_()), pa.array([x[1] for x in every], pa.string())]
            proof = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(sides, ["left", "digest"]))
            same = [pa.array([x] * len(nodes), pa.string()) for x in (tree, subroot, root)]
            columns = [same[0], *nodes.flatten(), proof, *same[1:]]
            yield pa.RecordBatch.from_arrays(columns, ["tree", "rank", "digest", "row", "proof", "subroot", "root"])


def _ascend(nodes: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """(intervals of each bucket of levels, from the leaves up; the root of each tree). ``nodes`` has tree, group_rows,
    rank, digest and row."""
    buckets = []
    while True:
        interval = F.floor(F.col("rank") / WIDTH).alias("interval")
        listed = F.collect_list(F.struct("rank", "digest", "row")).alias("nodes")
        intervals = stored(nodes.groupBy("tree", "group_rows", interval).agg(listed), folder, f"levels-{len(buckets)}")
        buckets.append(intervals)
        tops = intervals.mapInArrow(_tops, "tree string, interval long, group_rows long, digest string")
        tops = tops.select("tree", F.col("interval").alias("rank"), F.ceil(F.col("group_rows") / WIDTH).alias("group_rows"), "digest")
        nodes = stored(tops, folder, f"tops-{len(buckets)}").withColumn("row", F.struct("rank"))
        if (nodes.agg(F.max("group_rows")).first()[0] or 1) == 1:
            return buckets, nodes.select("tree", "digest")


def _descend(buckets: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf's row and proof. ``above`` has for each tree the proof of its root: tree, rank 0, proof, subroot, root."""
    for intervals in reversed(buckets):
        # The interval's top node is the node of the next bucket that its rows go on from.
        tops = above.select("tree", F.col("rank").alias("interval"), F.col("proof").alias("above"), "subroot", "root")
        row = intervals.schema["nodes"].dataType.elementType["row"].dataType.simpleString()
        above = intervals.join(tops, ["tree", "interval"]).mapInArrow(
            _proofs, f"tree string, rank long, digest string, row {row}, proof {STEPS}, subroot string, root string"
        )
    return above


def prove(rows: DataFrame, group: str, order: str, digest: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot``, the root of their group's tree, ``root``, that of the whole dataset, and ``proof``, the
    steps from the row's digest to the root.

    Each group's leaves stand in ascending ``order``, NULL first, then by digest. At each level every two consecutive
    nodes become the digest of their digests; a last node without a partner becomes the digest of its own. The groups'
    roots, in ascending order of the group's name (NULL first, then by UTF-8 bytes), are the leaves of the last tree.
    Repeated rows are leaves of their own. Columns of the three names are replaced, all others kept. An empty table
    gives an empty result.
    """
    folder = run_folder(rows.sparkSession, "manifest")
    kept = rows.select(*[c for c in rows.columns if c.lower() not in ("subroot", "root", "proof")])
    # The prefix tells an empty name from NULL and leaves the order as it is.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    leaves = kept.select(tree, F.col(order).alias("order"), F.col(digest).alias("digest"), F.struct(*kept.columns).alias("row"))
    buckets, subroots = _ascend(ranked(leaves, "tree", ["order", "digest"]), f"{folder}/groups")
    last = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("order"), "digest", F.struct("tree").alias("row"))
    top_buckets, root = _ascend(ranked(last, "tree", ["order"]), f"{folder}/top")
    whole = F.col("digest")
    begin = root.select("tree", F.lit(0).cast("long").alias("rank"), F.array().cast(STEPS).alias("proof"), whole.alias("subroot"), whole.alias("root"))
    tops = _descend(top_buckets, begin).select("row.tree", F.lit(0).cast("long").alias("rank"), "proof", F.col("digest").alias("subroot"), "root")
    return _descend(buckets, stored(tops, folder, "tops")).select("row.*", "subroot", "root", "proof")
