"""Connected components of a graph given as edges, for graphs of any size and shape.

The method alternates two rewiring steps until every node points at the smallest node of its component: in the
large-star step a node links its larger neighbours to the smallest neighbour it knows, in the small-star step it
links its smaller neighbours and itself to that smallest one. The number of rounds grows with the logarithm of
the longest chain. Each step is one aggregate (which combines map-side) and one equi-join, so a node with very
many neighbours is a skewed join that adaptive execution splits, never a group gathered in one task. The edges
are checkpointed to the shared checkpoint folder each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import work_root


def _smallest(edges: DataFrame) -> DataFrame:
    """(u, m): the smallest node among u and its listed neighbours."""
    return edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component): for each node that occurs in ``edges``, the smallest node it can reach.

    ``left`` and ``right`` name the two node columns, of one type that can be compared. Edges have no direction;
    repeated edges and self-links are allowed, edges with a NULL end are ignored. A node that only links to
    itself forms its own component. An empty graph gives an empty result.
    """
    work_root(edges.sparkSession)
    ends = edges.select(F.col(left).alias("u"), F.col(right).alias("v")).filter("u is not null and v is not null")
    nodes = ends.select("u").union(ends.select("v")).distinct()
    links = (
        ends.filter("u <> v")
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        both = links.union(links.select("v", "u"))
        larger = both.join(_smallest(both), "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.distinct()
        least = _smallest(larger)
        smaller = larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least)
        links = smaller.filter("u <> v").distinct().checkpoint()
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return nodes.join(links, "u", "left").select(F.col("u").alias("node"), F.coalesce("v", "u").alias("component"))
