"""Session helpers: a sensible local session and the shared folder that jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on; a cluster deployment sets the same keys in its own configuration.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Checkpoint files of a job are removed once the job no longer references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(cores: str = "*", shuffle_partitions: int = 8, app_name: str = "ledgerlake") -> SparkSession:
    """A local session for development and tests; on a cluster use the cluster's own session."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("LEDGERLAKE_DRIVER_MEMORY", "8g"))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and streaming state.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a local session without that setting
    gets a fresh folder of its own, set as the checkpoint folder so that later calls agree; a cluster session
    without it is refused, since a driver-local folder cannot be shared with the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the driver and all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlake-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work root for one run of a job that keeps per-run state."""
    return f"{work_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new file in the work root and read back.

    Spark knows the size of a written table, so it sends a small one to all tasks instead of shuffling what is joined
    with it; and a lost task starts again from the file.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lasting_root(spark: SparkSession) -> str:
    """The shared folder for what later applications go on with: stored tables and the progress of streams.

    It stands beside the application's own checkpoint folder, which Spark names anew for every application.
    """
    own = work_root(spark)
    return f"{own.rsplit('/', 1)[0] if spark.sparkContext.getCheckpointDir() else own}/ledgerlake"
