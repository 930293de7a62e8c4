"""Session settings and the shared storage root for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Source timestamps are zone-less UTC values, so
# the session zone is pinned to UTC and timestamps are never shifted.  Rows go
# to Python in batches of a few megabytes, so long texts need little memory.
# Tables have a folder for each day: even a small one is written by several
# tasks, and a task lists many folders.  Cleaning makes dozens of columns at
# once: the JVM compiles only methods of up to 8,000 bytes, so larger generated
# ones would be interpreted row by row.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the job settings to an existing session and return it."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(app_name: str = "boroughlens", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs.

    The Spark UI stays off, and a checkpoint folder is set only when the
    environment has not named one already.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not _checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="boroughlens-ckpt-"))
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def storage_root(spark: SparkSession) -> str:
    """The shared folder under which jobs write their tables.

    This is the folder the cluster names in ``spark.checkpoint.dir``.  Only a
    local-mode session without that setting gets a fresh folder of its own,
    which is then also registered as its checkpoint folder.
    """
    root = _checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    try:
        master = spark.sparkContext.master
    except Exception:
        master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="boroughlens-lake-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def parallelism(spark: SparkSession) -> int:
    """Task slots of the cluster (default parallelism), or the shuffle
    partition count where the session exposes no SparkContext."""
    try:
        return int(spark.sparkContext.defaultParallelism)
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the storage root for one job run."""
    return os.path.join(storage_root(spark), "boroughlens", f"{label}-{uuid.uuid4().hex[:12]}")
