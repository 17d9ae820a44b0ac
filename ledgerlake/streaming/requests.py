"""Streaming jobs over the API request log: hourly counts per route, and answers to list requests.

Hourly counts are kept as partial counts per micro-batch and summed when read. A request counts however late it
arrives, no state grows with the log, and a replayed micro-batch overwrites its own partial counts.

List requests are answered per micro-batch against the fixed served table; answers and invalid requests are
landed under the micro-batch id, so a replayed batch overwrites its own rows instead of adding them again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.operators import requests as api

BATCH = "p_batch"


def hourly_route_counts(requests: DataFrame) -> DataFrame:
    """Requests per (hour of requested_at, route)."""
    return (
        requests.filter("requested_at is not null")
        .groupBy(F.date_trunc("hour", "requested_at").alias("window_start"), api.route_of(F.col("path")).alias("route"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def _land(rows: DataFrame, path: str, batch_id: int) -> None:
    (
        rows.withColumn(BATCH, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def counts_batch_writer(root: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that lands the partial counts of a micro-batch."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        _land(hourly_route_counts(batch), f"{root}/counts", batch_id)

    return apply


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per hour and route over all micro-batches."""
    landed = spark.read.schema(f"window_start timestamp, route string, requests long, {BATCH} long").parquet(f"{root}/counts")
    return landed.groupBy("window_start", "route").agg(F.sum("requests").alias("requests"))


def list_answers_batch_writer(served: DataFrame, root: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that answers the list requests of a micro-batch and lands the answers."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        answers = api.answer_list_requests(batch, served)
        invalid = api.invalid_list_requests(batch)
        for frame, name in ((answers, "answers"), (invalid, "invalid")):
            _land(frame, f"{root}/{name}", batch_id)

    return apply


def read_landed(spark: SparkSession, path: str, empty: DataFrame) -> DataFrame:
    """Rows landed at ``path`` with the columns of ``empty``; ``empty`` itself when nothing was landed."""
    schema = StructType(list(empty.schema.fields)).add(BATCH, "long")
    try:
        return spark.read.schema(schema).parquet(path).select(*empty.columns)
    except AnalysisException:
        return empty
