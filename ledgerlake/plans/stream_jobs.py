"""Streaming jobs over a data folder; each takes ``(spark, data_dir)``, runs its stream over everything that has arrived
since its last run (``availableNow``), and returns the stream's stored output.

Progress and output of each job and data folder lie in a folder of their own that outlives the application, so a job that
is started again, by whichever application, goes on where the last committed micro-batch ended.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import requests as api
from ledgerlake.operators import serving
from ledgerlake.session import lasting_root
from ledgerlake.sources.tables import ARCHIVES, EXPORT, LEDGER, REQUESTS, read_table, stream_table
from ledgerlake.streaming import ingest
from ledgerlake.streaming import requests as request_streams


def stream_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where a job keeps its progress and output for a data folder."""
    return f"{lasting_root(spark)}/streams/{job}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def run_ledger_stream(spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    source = stream_table(spark, data_dir, LEDGER, max_files_per_trigger)
    ingest.start_stream(source, ingest.ledger_batch_writer(root), root).awaitTermination()
    return ingest.read_facts(spark, root)


def run_archive_stream(spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    source = stream_table(spark, data_dir, ARCHIVES, max_files_per_trigger)
    ingest.start_stream(source, ingest.archive_batch_writer(root), root).awaitTermination()
    return ingest.read_facts(spark, root)


def stream_ingest_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts maintained by the ledger stream after every available line has been processed."""
    return run_ledger_stream(spark, data_dir, stream_folder(spark, "stream_ingest_ledger", data_dir))


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts maintained by the archive stream after every available archive has been processed."""
    return run_archive_stream(spark, data_dir, stream_folder(spark, "stream_archive_ingest", data_dir))


def run_request_counts(spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    source = stream_table(spark, data_dir, REQUESTS, max_files_per_trigger)
    ingest.start_stream(source, request_streams.counts_batch_writer(root), root).awaitTermination()
    return request_streams.read_counts(spark, root)


def stream_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly request counts per route after the whole log has streamed in."""
    return run_request_counts(spark, data_dir, stream_folder(spark, "stream_request_counts", data_dir))


def stream_answer_list_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to every valid list request of the log, answered micro-batch by micro-batch."""
    root = stream_folder(spark, "stream_answer_list_requests", data_dir)
    served = serving.load_serving_table(read_table(spark, data_dir, EXPORT))
    writer = request_streams.list_answers_batch_writer(served, root)
    source = stream_table(spark, data_dir, REQUESTS)
    ingest.start_stream(source, writer, root).awaitTermination()
    empty = api.answer_list_requests(read_table(spark, data_dir, REQUESTS).limit(0), served)
    return request_streams.read_landed(spark, f"{root}/answers", empty)
