"""Where a job keeps the files it writes when the caller names no folder.

Jobs write under the cluster's shared checkpoint folder
(spark.checkpoint.dir, or the SparkContext checkpoint directory), so that
every executor sees them and they survive the loss of any one machine. A
machine-local temporary folder is never used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session; raises if none is configured."""
    root = None
    try:
        root = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        root = None
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a "
                           "folder shared by the cluster, or pass an output folder")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/ledgerlake/{job}-{uuid.uuid4().hex[:12]}"


# Settings the jobs are designed for. Adaptive execution coalesces small
# shuffle partitions, splits skewed join partitions (a key holding a large
# share of rows is read by several tasks) and turns a join into a broadcast
# once a side is measured small at run time.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
}


def shuffle_partitions_for(input_bytes: int, target_partition_bytes: int = 128 << 20,
                           minimum: int = 8) -> int:
    """A starting shuffle partition count: input size over the per-task target."""
    return max(minimum, -(-input_bytes // target_partition_bytes))


def apply_recommended_conf(spark: SparkSession, overrides: dict[str, str] | None = None) -> None:
    """Set the recommended SQL settings on a session (runtime-settable ones only)."""
    for key, value in {**RECOMMENDED_SQL_CONF, **(overrides or {})}.items():
        spark.conf.set(key, value)
