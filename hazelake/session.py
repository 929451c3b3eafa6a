"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: timestamps are read and bucketed in UTC, and
# adaptive execution re-plans joins and splits skewed partitions at runtime.
SESSION_SETTINGS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Sorted readings take a few bytes each in a file and over a hundred in memory:
    # a task that reads and sorts 16 MB of them doesn't spill.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Python tasks get this much text at once; parsed into fields it takes some twenty times more.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Tables have one folder per month: a few hundred folders are listed
    # faster by the driver than by a distributed listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is read from `spark.checkpoint.dir`. Only a local-mode session without
    that setting gets a fresh private folder, because on a cluster a
    machine-local folder would not be visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="hazelake-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def lake_root(spark: SparkSession, data_dir: str) -> str:
    """Folder holding the tables built from the inputs in `data_dir`.

    Keyed by the input folder, so that builds over different inputs never
    overwrite each other, while a rebuild over the same input replaces its
    own tables in place.
    """
    key = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/hazelake/{key}"
