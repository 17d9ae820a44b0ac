"""Removal of lines that repeat, exactly or within a few edits, across a corpus.

Similar lines are found by a segment-partition edit join. A line within k edits of another keeps at least one of the
other's k + 1 segments whole, shifted by at most k places. So each line is listed under its own segments, and probes
the segments of lines that are as long as itself or up to k characters shorter, at the few positions that the edits
allow. Lines that meet are compared by letter counts, then verified by a banded bit-parallel edit distance.

Everything is DataFrame expressions. Only hashes of segments are shuffled: a first pass finds the segments under
which different lines meet, and only the lines behind those are read again with their text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import BROADCAST_ROWS, free_name, quoted, small, stored
from ledgerlake.operators.components import connected_components
from ledgerlake.session import run_folder

# Only lines of so many characters are compared by edits; equal lines are found at any length.
MIN_CHARS = 40
MAX_EDITS = 2
# A letter or a digit. Blank lines, rules and lone brackets have none: they lay out a text and may repeat.
WORD = r"[\p{L}\p{N}]"
# An edit changes the counts of at most two letters by one each.
COUNTED = "etaoinsrhldcumfpgwybvk"


def corpus_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, line_no, line, line_hash) of every line that holds a letter or digit and has at least ``min_chars``
    characters."""
    lines = docs.filter("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.filter((F.length("line") >= min_chars) & F.col("line").rlike(WORD)).withColumn("line_hash", F.xxhash64("line"))


def line_places(docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, place, line_hash) of every line with a letter or digit, stored. The place is the line's number, then a
    check of its text, so that rows that share an id do not lose each other's lines."""
    place = F.shiftleft(F.col("line_no").cast("long"), 32) + F.crc32(F.col("line").cast("binary"))
    return stored(corpus_lines(docs, 1).select("doc_id", place.alias("place"), "line_hash"), folder, "places")


def segment_keys(edits: int) -> Column:
    """For a line: the hashes of its own segments (``own``) and of the substrings that may equal a segment of a line
    that is ``shorter`` characters shorter."""
    keys = []
    for shorter in range(edits + 1):
        length = F.length("line") - shorter
        for i in range(edits + 1):
            begin, end = (F.floor(length * j / (edits + 1)).cast("int") for j in (i, i + 1))
            for shift in range(-i, i + 1):
                if abs(shift - shorter) <= edits - i:
                    part = F.substring("line", begin + shift + 1, end - begin)
                    own = F.lit(shorter == 0 and shift == 0)
                    keys.append(F.struct(F.xxhash64(F.lit(i), length, part).alias("key"), own.alias("own")))
    return F.array(*keys)


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether two texts are at most ``edits`` (0 to 4) edits apart, by a bit-parallel automaton on a band of diagonals.

    The state is one number with a field of bits for each count of edits e. Bit d of field e is set when the characters
    of ``b`` so far can be turned into as many characters of ``a``, plus d - ``edits``, with at most e edits. Each
    character of ``b`` updates all fields and diagonals at once.
    """
    if not 0 <= edits <= 4:
        raise ValueError("the automaton's state holds 0 to 4 edits")
    width, fields = 2 * edits + 1, edits + 1
    number = lambda n: F.lit(n).cast("long")
    every = sum(1 << e * width for e in range(fields))
    whole = (1 << fields * width) - 1

    def same(a_chars: Column, char: Column, at: Column) -> Column:
        """The diagonals on which the character of ``b`` equals that of ``a``."""
        bits = [F.when(F.get(a_chars, at + d - edits) == char, number(1 << d)).otherwise(number(0)) for d in range(width)]
        return reduce(Column.__add__, bits)

    def skip(state: Column) -> Column:
        """Adds what is reached by passing over characters of ``a``: one more edit and one diagonal up for each."""
        steps = [F.shiftleft(state, i * (width + 1)).bitwiseAND(number(whole - every * ((1 << i) - 1))) for i in range(1, fields)]
        return reduce(Column.bitwiseOR, steps, state)

    def read(state: Column, equal: Column) -> Column:
        """Reads a character of ``b``: an equal one keeps its place, a replaced or an added one costs an edit."""
        added = F.shiftright(state, 1).bitwiseAND(number(whole - (every << width - 1)))
        edited = F.shiftleft(state.bitwiseOR(added), width).bitwiseAND(number(whole))
        return state.bitwiseAND(equal * number(every)).bitwiseOR(edited)

    # The one-element array names the characters of ``a``, so that they are split once and not for each comparison.
    equal = F.transform(F.array(F.split(a, "")), lambda chars: F.transform(F.split(b, ""), lambda c, at: same(chars, c, at)))[0]
    start = number(sum(1 << edits + e * width for e in range(fields)))
    end = F.aggregate(equal, start, lambda state, bits: read(skip(state), bits), skip)
    longer = F.length(a) - F.length(b)
    return F.when(F.abs(longer) <= edits, F.getbit(end, longer + edits + edits * width) == 1).otherwise(False)


def similar_lines(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS, places: DataFrame | None = None) -> DataFrame:
    """(a, b): hashes of different lines that are at most ``edits`` edits apart, each pair once. ``places`` has the
    ``line_places`` of ``docs``, if they are known already."""
    folder = run_folder(docs.sparkSession, "similar-lines")
    places = places or line_places(docs, folder)
    lines = corpus_lines(docs, min_chars)
    listed = lines.select("line_hash", F.inline(segment_keys(edits)))
    met = listed.groupBy("key").agg(F.min("line_hash").alias("a"), F.max("line_hash").alias("b"), F.max("own").alias("own"))
    keys = small(stored(met.filter("a <> b and own").select("key"), folder, "keys"))
    members = stored(listed.join(keys, "key").distinct(), folder, "members")
    hashes = small(stored(members.select("line_hash").distinct(), folder, "hashes"))
    # One document for each of these lines is read again.
    holders = places.join(hashes, "line_hash").groupBy("line_hash").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct()
    held = corpus_lines(docs.select("doc_id", "text").join(small(stored(holders, folder, "holders")), "doc_id", "left_semi"), min_chars)
    texts = held.join(hashes, "line_hash").groupBy("line_hash").agg(F.first("line").alias("line"))
    counts = F.array(*[F.length("line") - F.length(F.replace("line", F.lit(c), F.lit(""))) for c in COUNTED])
    texts = stored(texts.withColumn("counts", counts), folder, "texts")
    known = members.join(texts.select("line_hash", "counts"), "line_hash")
    left = known.filter("own").select("key", F.col("line_hash").alias("a"), F.col("counts").alias("a_counts"))
    right = known.select("key", F.col("line_hash").alias("b"), F.col("counts").alias("b_counts"))
    apart = reduce(Column.__add__, [F.abs(F.col("a_counts")[i] - F.col("b_counts")[i]) for i in range(len(COUNTED))])
    near = left.join(right, (left["key"] == right["key"]) & (F.col("a") != F.col("b")) & (apart <= 2 * edits))
    pairs = near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("line_hash").alias(side), F.col("line").alias(f"{side}_line")), side)
    return pairs.filter(within_edits(F.col("a_line"), F.col("b_line"), edits)).select("a", "b")


def dedup_lines(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with every repeated line removed from ``text`` but for its first occurrence, and the number of lines
    removed (``lines_removed``).

    Lines form classes: equal lines, and lines of at least ``min_chars`` characters connected by steps of at most
    ``edits`` edits. The occurrence with the smallest doc_id, then the smallest line number, stays. Lines without a letter
    or digit, such as blank ones and rules, stay everywhere. A NULL text stays NULL, and a text whose lines all go becomes
    empty. Rows without doc_id are not compared and stay as they are; rows that share a doc_id and a line at the same
    place keep or lose it together. All other columns are kept, but for an earlier ``lines_removed``. An empty table gives
    an empty result.
    """
    folder = run_folder(docs.sparkSession, "line-classes")
    places = line_places(docs, folder)
    groups = connected_components(similar_lines(docs, edits, min_chars, places), "a", "b")
    groups = small(stored(groups.withColumnsRenamed({"node": "line_hash", "component": "group"}), folder, "groups"))
    lines = places.join(groups, "line_hash", "left").select("doc_id", "place", F.coalesce("group", "line_hash").alias("line_class"))
    first = lines.groupBy("line_class").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = small(stored(first.filter("n > 1").select("line_class", "first.*"), folder, "repeated"))
    repeated = repeated.withColumnsRenamed({"doc_id": "first_doc", "place": "first_place"})
    gone = lines.join(repeated, "line_class").filter("doc_id <> first_doc or place <> first_place")
    places_gone, own_id = free_name(docs, "removed_places"), free_name(docs, "removed_from")
    removed = gone.groupBy(F.col("doc_id").alias(own_id)).agg(F.collect_set("place").alias(places_gone))
    removed = stored(removed, folder, "removed")
    # The texts need not be shuffled as long as every task can hold the places that lose their lines.
    if removed.agg(F.coalesce(F.sum(F.size(places_gone)), F.lit(0))).first()[0] <= BROADCAST_ROWS:
        removed = F.broadcast(removed)

    def without_removed(text_lines: Column) -> Column:
        places = F.transform(text_lines, lambda x, i: F.shiftleft(i.cast("long"), 32) + F.crc32(x.cast("binary")))
        kept = F.array_except(places, places_gone)
        text = F.array_join(F.transform(kept, lambda p: F.get(text_lines, F.shiftright(p, 32).cast("int"))), "\n")
        return F.struct(text.alias("text"), (F.size(text_lines) - F.size(kept)).cast("long").alias("n"))

    # As above, the one-element array lets a text be split once, not once for each of its lines.
    left = F.transform(F.array(F.split("text", "\n")), without_removed)[0]
    cut = F.when(F.col(places_gone).isNotNull() & F.col("text").isNotNull(), left)
    others = [c for c in docs.columns if c.lower() != "lines_removed"]
    return docs.join(removed, F.col("doc_id") == F.col(own_id), "left").select(
        *[F.coalesce(cut["text"], "text").alias("text") if c == "text" else F.col(quoted(c)) for c in others],
        F.coalesce(cut["n"], F.lit(0)).cast("long").alias("lines_removed"),
    )
