"""Landed tables: one Parquet dataset per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LEDGER = "ledger_entries"
REGISTRY = "operator_registry"
ARCHIVES = "filing_archives"
LISTINGS = "listing_pages"
EXPORT = "result_export"
REQUESTS = "api_requests"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads ``<data_dir>/<name>.parquet``. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Reads ``<data_dir>/<name>.parquet`` as a file stream with the landed table's schema.

    The path is given as a one-alternative glob, so the table may be a single file or a folder of files; new
    files that arrive in a folder are picked up by later micro-batches.
    """
    schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{data_dir.rstrip('/')}/{{{name}.parquet}}")
