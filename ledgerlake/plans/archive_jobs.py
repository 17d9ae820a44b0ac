"""Named jobs over downloaded archives and directory listings: each takes ``(spark, data_dir)``."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import cleaning, model
from ledgerlake.plans.store import store_table
from ledgerlake.session import written
from ledgerlake.sources import archives as zips
from ledgerlake.sources import listings
from ledgerlake.sources.tables import ARCHIVES, LISTINGS, read_table

ARCHIVES_PER_ROOT = 3
ARROW_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def one_archive_at_a_time(spark: SparkSession) -> Iterator[None]:
    """Lets each archive's bytes cross into Python in an Arrow batch of its own, so that a task holds one archive in memory
    however many it unpacks. The setting is read when a plan runs, so what runs under it has to be an action."""
    before = spark.conf.get(ARROW_BATCH_ROWS)
    spark.conf.set(ARROW_BATCH_ROWS, "1")
    try:
        yield
    finally:
        spark.conf.set(ARROW_BATCH_ROWS, before)


@dataclass
class ArchiveIngest:
    """Lazy frames of the archive ingest over a set of downloaded archives."""

    archives: DataFrame

    @cached_property
    def lines(self) -> DataFrame:
        """Member lines plus error rows of unreadable archives (the only Python step), written to the shared folder.

        Separator detection, parsing and the quarantine all read these lines; so every archive is unpacked
        once, and a lost executor later recomputes from the written lines, not from the ZIP bytes.
        """
        spark = self.archives.sparkSession
        # One task unpacks one archive; the lines are then dealt round-robin over the shuffle partitions, so a
        # large archive does not leave its parsing to a single task.
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        with one_archive_at_a_time(spark):
            return written(zips.archive_lines(self.archives).repartition(partitions), "archive-lines")

    @cached_property
    def member_lines(self) -> DataFrame:
        """Lines of archives that unpacked without error; an archive that failed midway contributes nothing."""
        failed = written(self.lines.filter(F.col("error").isNotNull()).select("archive_id").distinct(), "failed-archives")
        return self.lines.filter(F.col("error").isNull()).drop("error").join(failed, "archive_id", "left_anti")

    @cached_property
    def delimiters(self) -> DataFrame:
        """One row for each member, written so that its size shows and lines need not be shuffled by member."""
        return written(zips.detect_delimiter(self.member_lines), "member-headers")

    @cached_property
    def tolerant(self) -> DataFrame:
        return zips.read_tolerant_csv(self.member_lines, self.delimiters)

    @cached_property
    def quarantine(self) -> DataFrame:
        return zips.quarantine_archives(self.archives, self.lines, self.delimiters)

    @cached_property
    def stacked(self) -> DataFrame:
        return zips.stack_members(self.tolerant, self.delimiters, self.archives)

    @cached_property
    def canonical_lines(self) -> DataFrame:
        return zips.archive_canonical_lines(self.stacked)

    @cached_property
    def facts(self) -> DataFrame:
        return model.consolidate_periods(cleaning.clean_canonical_lines(self.canonical_lines))


def _ingest(spark: SparkSession, data_dir: str) -> ArchiveIngest:
    return ArchiveIngest(read_table(spark, data_dir, ARCHIVES))


def read_zip_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir).member_lines


def detect_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir).delimiters


def read_tolerant_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir).tolerant


def quarantine_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir).quarantine


def stack_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir).stacked.drop("carries_tax_id", "carries_name")


def ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts from every downloaded archive, stored as the archive facts table."""
    return store_table(spark, _ingest(spark, data_dir).facts, "archive_facts")


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.extract_links(read_table(spark, data_dir, LISTINGS))


def latest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.latest_archives(read_table(spark, data_dir, LISTINGS), ARCHIVES_PER_ROOT)


def archives_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked archives still to be downloaded, or again, because no copy so far can be opened."""
    archives = read_table(spark, data_dir, ARCHIVES)
    with one_archive_at_a_time(spark):
        unreadable = written(zips.archive_lines(archives).filter("error is not null").select("archive_id"), "unreadable-archives")
    return listings.archives_to_fetch(read_table(spark, data_dir, LISTINGS), archives, unreadable)


def chosen_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downloaded archives whose URL a root listing chose, selected before their bytes are read.

    The chosen ids are at most three per root listing, so they are gathered and pushed into the Parquet
    scan as an IN filter; row groups of other archives are skipped by their statistics.
    """
    chosen = listings.latest_archives(read_table(spark, data_dir, LISTINGS), ARCHIVES_PER_ROOT)
    ids = (
        read_table(spark, data_dir, ARCHIVES)
        .select("archive_id", "url")
        .join(chosen.select(F.col("archive_url").alias("url")).distinct(), "url")
        .select("archive_id")
        .distinct()
    )
    wanted = [row.archive_id for row in ids.collect()]
    return read_table(spark, data_dir, ARCHIVES).filter(F.col("archive_id").isin(wanted))


def ingest_latest_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of the three latest archives of each mirror listing, stored as the latest-quarters facts."""
    return store_table(spark, ArchiveIngest(chosen_archives(spark, data_dir)).facts, "latest_facts")
