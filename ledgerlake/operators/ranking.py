"""Places of rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import written


def ranked(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``df`` with ``rank``, the place from 0 of each row within its group, and ``group_rows``, the size of the group.

    Rows are dealt by ranges of (group, order), so no group is sorted in one task: a row's place is its place within its
    range, plus the rows of the group in earlier ranges. NULL is a group like any other, and NULLs come first in
    ``order``; rows that it leaves tied are ranked in any order. The sorted rows are written to the shared folder, as a
    range that is lost and dealt anew could hold other rows; written tables also have a known size, by which Spark
    chooses the join with the (mostly few) ranges.
    """
    dealt = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    dealt = written(dealt.withColumn("at", F.monotonically_increasing_id()), "ranked").withColumn("part", F.shiftright("at", 33))
    ranges = dealt.groupBy(group, "part").agg(F.min("at").alias("begin"), F.count(F.lit(1)).alias("n"))
    own = Window.partitionBy(group)
    before = F.coalesce(F.sum("n").over(own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.select(
        F.col(group).alias("range_group"), F.col("part").alias("range_part"), (before - F.col("begin")).alias("shift"), F.sum("n").over(own).alias("group_rows")
    )
    placed = dealt.join(written(ranges, "ranges"), (F.col("part") == F.col("range_part")) & F.col(group).eqNullSafe(F.col("range_group")))
    return placed.select(*df.columns, (F.col("at") + F.col("shift")).alias("rank"), "group_rows")
