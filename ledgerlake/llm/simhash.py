"""Near-duplicate documents by SimHash fingerprints, found through a byte-position inverted index.

A fingerprint has 64 bits: a bit is 1 when it is set in more than half of the hashes of the text's three-word
shingles. Two documents are linked when their fingerprints differ in at most three bits. Three differing bits
touch at most three of the eight bytes, so linked fingerprints agree in at least five positional bytes. Any five
positions include three of the first four or three of the last four, so the index lists fingerprints under the
eight triples of positions within one half, with the bytes found there. Fingerprints that meet in a list are
compared by count filtering: the shared positional bytes of the pair are tallied, pairs with fewer than five are
dropped, and the rest are verified by their bit distance.

Copies share a fingerprint and enter the index once. A list longer than a block is split into blocks, and every
two blocks are compared under a key of their own. A first comparison keeps only one link of each fingerprint, a
second one adds what still connects different groups, so a large group of near copies gives links in proportion to
its size, not all pairs.

Everything that runs on tables is DataFrame expressions; ``fingerprint`` and ``_forest`` state the same for values at
hand.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.components import connected_components
from ledgerlake.session import work_root

SHINGLE_WORDS = 3
MAX_BITS = 3
LIST_BLOCK = 1024
_SHINGLES_AT_ONCE = 1 << 16
# Position triples within one half of the fingerprint's eight bytes.
TRIPLES = [t for half in ((0, 1, 2, 3), (4, 5, 6, 7)) for t in combinations(half, 3)]


def _long(bits: int) -> Column:
    """64 bits, given as an unsigned number, as a signed long."""
    return F.lit(bits - (1 << 64) if bits >= 1 << 63 else bits).cast("long")


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text; a text without words has fingerprint zero."""
    tokens = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[min(words, len(tokens)) - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(stops), _SHINGLES_AT_ONCE):
        part = range(at, min(at + _SHINGLES_AT_ONCE, len(stops)))
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[starts[i] : stops[i]], 42) for i in part), ">u8", len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(stops)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fp): the fingerprint of every row's whole text as a signed long."""
    plain = F.translate(F.coalesce(F.col(text_col), F.lit("")), ascii_uppercase + "\t\n\v\f\r", ascii_lowercase + " " * 5)
    tokens = F.array_remove(F.split(plain, " "), "").alias("tokens")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), tokens)
    starts = F.sequence(F.lit(1), F.greatest(F.size("tokens") - (words - 1), F.lit(1)))
    shingle = F.concat_ws(" ", F.slice("tokens", F.col("start"), words))
    hashed = F.when(F.size("tokens") > 0, F.xxhash64(shingle)).otherwise(_long(0)).alias("hash")
    hashes = rows.select("row", "id", "tokens", F.explode(starts).alias("start")).select("row", "id", hashed)
    # Each sum counts two bits, one in either half of the number; no text has enough shingles to overflow a half.
    ones = [F.sum(F.shiftrightunsigned("hash", b).bitwiseAND(_long(1 << 32 | 1))).alias(f"ones_{b}") for b in range(32)]
    counts = hashes.groupBy("row", "id").agg(F.count(F.lit(1)).alias("n"), *ones)
    low = [F.col(f"ones_{b}").bitwiseAND(_long((1 << 32) - 1)) for b in range(32)]
    high = [F.shiftrightunsigned(f"ones_{b}", 32) for b in range(32)]
    bit = lambda ones: F.when(2 * ones > F.col("n"), _long(1)).otherwise(_long(0))
    fp = F.aggregate(F.array(*reversed(low + high)), _long(0), lambda bits, ones: F.shiftleft(bits, 1).bitwiseOR(bit(ones)))
    return counts.select("id", fp.alias("fp"))


def _forest(left: np.ndarray, right: np.ndarray | None, max_bits: int) -> tuple[list[int], list[int]]:
    """Links that connect what is within ``max_bits`` (in one block, or between two), at most one for each node.

    Grows components outward from one fingerprint after another; a fingerprint that was reached is not compared
    again, so a dense group costs far fewer comparisons than its pairs.
    """
    nodes = (left if right is None else np.concatenate([left, right])).view(np.uint64)
    side = np.zeros(len(nodes), bool)
    side[len(left) :] = True
    need = 8 - max_bits
    a, b, todo, open_ = [], [], [], np.arange(len(nodes))
    while len(open_) or todo:
        if not todo:
            todo.append(int(open_[0]))
            open_ = open_[1:]
        at = todo.pop()
        if not len(open_):
            break
        differing = nodes[open_] ^ nodes[at]
        shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)  # the tally of positional bytes
        near = (shared >= need) & (np.bitwise_count(differing) <= max_bits)
        if right is not None:
            near &= side[open_] != side[at]
        reached = open_[near]
        a += [at] * len(reached)
        b += reached.tolist()
        todo += reached.tolist()
        open_ = open_[~near]
    signed = nodes.view(np.int64)
    return [int(signed[i]) for i in a], [int(signed[i]) for i in b]


def near_groups(members: DataFrame, max_bits: int, block: int) -> DataFrame:
    """(a, b): every two groups of which a fingerprint each differ in few bits, once for each place where these meet.
    ``members`` has distinct fingerprints (fp) and their ``group``."""
    masks = [sum(0xFF << (8 * p) for p in t) for t in TRIPLES]
    keys = F.array(*[F.struct(F.lit(i).alias("t"), F.col("fp").bitwiseAND(_long(m)).alias("bytes")) for i, m in enumerate(masks)])
    postings = members.select("fp", "group", F.inline(keys))
    lists = postings.groupBy("t", "bytes").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    met = postings.join(lists, ["t", "bytes"]).withColumn("blocks", blocks).withColumn("own", own).checkpoint()
    # A fingerprint goes to the comparison of its block with itself and with each other block.
    dealt = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    place = ["t", "bytes", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")]
    left = dealt.filter("own <= other").select(*place, F.col("fp").alias("x"), F.col("group").alias("a"))
    right = dealt.filter("own >= other").select(*place, F.col("fp").alias("y"), F.col("group").alias("b"))
    differing = F.col("x").bitwiseXOR(F.col("y"))
    shared = [F.when(differing.bitwiseAND(_long(0xFF << 8 * p)) == 0, 1).otherwise(0) for p in range(8)]
    near = (reduce(Column.__add__, shared) >= 8 - max_bits) & (F.bit_count(differing) <= max_bits)
    pairs = left.join(right, ["t", "bytes", "i", "j"]).filter("a <> b and (i < j or x < y)")
    return pairs.filter(near).select("a", "b")


def links(distinct: DataFrame, max_bits: int = MAX_BITS, block: int = LIST_BLOCK) -> DataFrame:
    """(a, b): links among distinct fingerprints (column fp) that connect all that differ in few bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the index guarantees links of at most three differing bits")
    both = F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    met = near_groups(distinct.select("fp", F.col("fp").alias("group")), max_bits, block).select(both)
    nearest = met.groupBy("a").agg(F.min("b").alias("b")).checkpoint()
    groups = connected_components(nearest, "a", "b").select(F.col("node").alias("fp"), F.col("component").alias("group"))
    return nearest.union(near_groups(groups.checkpoint(), max_bits, block).distinct())


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per input row: its id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id that
    can be reached over links of at most ``max_bits`` differing bits.

    NULL and empty texts have fingerprint zero and are linked like any other. Rows with a NULL id keep their row;
    a group of such rows alone has a NULL component. Other columns of ``docs`` are ignored. An empty table gives
    an empty result.
    """
    work_root(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, words).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("id").alias("least")).checkpoint()
    groups = connected_components(links(distinct.select("fp"), max_bits), "a", "b")
    grouped = distinct.join(groups, distinct["fp"] == groups["node"], "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("component")
    ).checkpoint()
    smallest = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(smallest, "component").select("fp", "component_id")
    return prints.join(named, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
