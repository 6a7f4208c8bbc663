"""Spark session construction and the shared working folder.

Jobs that keep state or cut lineage (incremental merges, landing, graph
iterations) write into the folder the cluster names in
``spark.checkpoint.dir``.  It must be storage every executor can reach
(HDFS, S3, ABFS, ...).  The library never invents one; only local tools and
tests set it when it is missing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Size coalesced shuffle partitions by bytes, not by the widest parallelism.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Streaming state (running aggregates, seen events) lives in RocksDB on local
    # disk with changelog checkpoints, not on the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "shopflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide working folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required.  A ``local[...]`` session runs on one
    machine, where a local folder is shared by every task; there, and only
    there, a fresh folder is created when the setting is missing.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at storage shared by all executors")
        configured = tempfile.mkdtemp(prefix="shopflow-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_subdir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared working folder."""
    return f"{shared_dir(spark)}/shopflow/{purpose}-{uuid.uuid4().hex}"
