"""Intermediate tables in the shared folder, and joins with those that are small."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows of one to three numbers that every task may hold in memory (tens of megabytes).
BROADCAST_ROWS = 1_000_000
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` written to ``folder`` and read back: later steps start from the files, and Spark knows their size."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Lets texts cross into Python in batches of a few megabytes, however long they are; each batch lies in memory on both
    sides. The setting is read when a plan runs, so what runs under it has to be an action."""
    before = spark.conf.get(ARROW_BATCH_BYTES)
    spark.conf.set(ARROW_BATCH_BYTES, size)
    try:
        yield
    finally:
        spark.conf.set(ARROW_BATCH_BYTES, before)


def small(df: DataFrame) -> DataFrame:
    """A stored table of narrow rows, marked for broadcast where its number of rows allows; else a join shuffles."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def quoted(name: str) -> str:
    """A column name as ``F.col`` takes it, whatever characters it has."""
    return f"`{name.replace('`', '``')}`"


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as make it no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def sampled(share: Column | float, *key: str) -> Column:
    """Whether a row belongs to a sample of the given share of all rows, chosen by the hash of its key: the same rows on
    every run, spread evenly over the table, however small the share."""
    return F.xxhash64(*key, F.lit("sample")) / F.lit(2.0**64) + 0.5 < share
