"""Where jobs put what they write when the caller names no location.

Outputs go under the session's ``spark.checkpoint.dir``, the folder the
cluster shares between the driver and every executor; each run takes a new
sub-folder so retries and concurrent runs never collide.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from the session's checkpoint setting."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at storage every executor can reach")
    return d.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/farebox/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def files_kept_open(spark: SparkSession, most: int = 100) -> Iterator[None]:
    """Partitioned writes in this block keep up to ``most`` files open per task and write rows as they come.

    Otherwise a task first sorts all of its rows by partition, in memory.  With more
    partitions than ``most``, only the rows that are left are sorted.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(most))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared folder if it is not yet set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")


# Settings these jobs are written for on a cluster; pass them to the session builder.
# Adaptive execution re-plans joins and aggregates from runtime sizes, splits
# skewed shuffle partitions (a hot pickup zone) and merges small ones; reads
# split files into 256 MiB tasks.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_cluster_settings(builder):
    """Add :data:`CLUSTER_SETTINGS` to a ``SparkSession.builder``."""
    for key, value in CLUSTER_SETTINGS.items():
        builder = builder.config(key, value)
    return builder
