"""Continuous ingest of ledger lines and downloaded archives into the period-partitioned facts table.

Both streams run ``foreachBatch`` and keep *partial facts*: what each ledger member, or each micro-batch of archives,
adds to the facts. A micro-batch

1. lands its ledger lines under the run folder, partitioned by member and micro-batch id. A micro-batch that is replayed
   after a restart carries the same id and the same rows, and overwrites only its own partitions, so no line is counted
   twice and none is lost;
2. replaces the partial facts of the members it touched as a whole, from all their landed lines, because the name repair
   looks at a whole member and a member's lines may arrive in several batches. Archives are whole in one batch, so their
   partial facts belong to the batch;
3. merges the partial facts of the periods it touched into the facts table and replaces exactly those partitions
   (dynamic partition overwrite).

So a batch reads and cleans the lines of its own members only, however many its periods have. The members and periods
of one micro-batch are files and quarters that it brought, so their names are gathered on the driver and pushed into the
Parquet scans as partition filters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerlake.functions.periods import quarter_from_name, year_from_name
from ledgerlake.operators import cleaning, model
from ledgerlake.plans.store import FACTS_PARTITIONS

# Partition columns of landed rows: the period of the archive name, the ledger member and the micro-batch id.
YEAR, QUARTER, MEMBER, BATCH = "p_year", "p_quarter", "p_member", "p_batch"


def _replace(rows: DataFrame, path: str, partition_by: list[str]) -> None:
    """Writes ``rows`` in place of the partitions that they fall into."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def _read(spark: SparkSession, path: str, schema: StructType, partition_by: list[str]) -> DataFrame:
    full = StructType(list(schema.fields))
    for name in partition_by:
        full = full.add(name, "string")
    return spark.read.schema(full).parquet(path)


def _merge_periods(spark: SparkSession, root: str, schema: StructType, owner: str, periods: list[tuple[str, str]]) -> None:
    """Sums the partial facts of the given periods into the facts table."""
    partial = _read(spark, f"{root}/partial_facts", schema, [YEAR, QUARTER, owner])
    named = F.lit(False)
    for year, quarter in periods:
        named = named | ((F.col(YEAR) == year) & (F.col(QUARTER) == quarter))
    _replace(model.merge_partial_facts(partial.filter(named)), f"{root}/facts", FACTS_PARTITIONS)


def ledger_batch_writer(root: str) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of the ledger stream, keeping ``<root>/facts`` up to date."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        member = F.md5(F.concat_ws("/", F.length("archive"), "archive", "member").cast("binary"))
        staged = batch.withColumn(MEMBER, member)
        _replace(staged.withColumn(BATCH, F.lit(batch_id)), f"{root}/landed_lines", [MEMBER, BATCH])
        periods = [year_from_name(F.col("archive")), quarter_from_name(F.col("archive"))]
        touched = staged.select(MEMBER, periods[0].alias(YEAR), periods[1].alias(QUARTER)).distinct().collect()
        if not touched:
            return
        landed = _read(spark, f"{root}/landed_lines", batch.schema, [MEMBER, BATCH])
        lines = landed.filter(F.col(MEMBER).isin([row[MEMBER] for row in touched])).select(*batch.columns)
        clean = cleaning.clean_canonical_lines(cleaning.ledger_canonical_lines(lines))
        partial = model.partial_facts(clean, ["archive", "member"])
        own = partial.withColumns({YEAR: F.col("Ano"), QUARTER: F.col("Trimestre"), MEMBER: member})
        _replace(own, f"{root}/partial_facts", [YEAR, QUARTER, MEMBER])
        _merge_periods(spark, root, partial.schema, MEMBER, sorted({(row[YEAR], row[QUARTER]) for row in touched}))

    return apply


def archive_batch_writer(root: str) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of the archive stream, keeping ``<root>/facts`` and the quarantine."""
    from ledgerlake.plans.archive_jobs import ArchiveIngest

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ingest = ArchiveIngest(batch)  # unpacks the batch's archives once (checkpointed lines)
        _replace(ingest.quarantine.withColumn(BATCH, F.lit(batch_id)), f"{root}/quarantine", [BATCH])
        partial = model.partial_facts(cleaning.clean_canonical_lines(ingest.canonical_lines), []).checkpoint()
        own = partial.withColumns({YEAR: F.col("Ano"), QUARTER: F.col("Trimestre"), BATCH: F.lit(batch_id)})
        _replace(own, f"{root}/partial_facts", [YEAR, QUARTER, BATCH])
        touched = partial.select("Ano", "Trimestre").distinct().collect()
        if touched:
            _merge_periods(spark, root, partial.schema, BATCH, [tuple(row) for row in touched])

    return apply


def start_stream(
    source: DataFrame, writer: Callable[[DataFrame, int], None], root: str, available_now: bool = True
) -> StreamingQuery:
    """Starts ``source`` into ``writer`` with its progress saved under ``<root>/progress``."""
    stream = source.writeStream.foreachBatch(writer).option("checkpointLocation", f"{root}/progress")
    stream = stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime="1 minute")
    return stream.start()


def _landed_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # no micro-batch has brought a row yet
        return spark.createDataFrame([], schema)


def read_facts(spark: SparkSession, root: str) -> DataFrame:
    return _landed_or_empty(spark, f"{root}/facts", model.FACTS_SCHEMA).select(*model.FACT_COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    schema = f"archive_id long, file_name string, member string, reason string, {BATCH} long"
    return _landed_or_empty(spark, f"{root}/quarantine", schema).drop(BATCH)
