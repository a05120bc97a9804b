"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Defaults for a session this package builds itself (the command line). A session
# handed in by the caller is used as it is; cluster settings win.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Adaptive execution: coalesce small shuffle partitions, split skewed ones,
    # switch joins to broadcast when a side turns out small at run time.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Stream state (de-duplication, windows, sliding counts) in RocksDB, off the
    # JVM heap, with changelog checkpoints so each commit writes only changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "postpulse", master: str | None = None) -> SparkSession:
    """Return the active session, or build one with this package's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    # Timestamps are read and written in UTC throughout the package.
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir``. A job that has to cut
    lineage or keep stream state writes below it, so an executor lost mid-job
    does not lose the work.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        found = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(found)
    return found


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder below the shared folder for one run of ``job``."""
    path = os.path.join(shared_dir(spark), "postpulse", job, uuid.uuid4().hex)
    return path
