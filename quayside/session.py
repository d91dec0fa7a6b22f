"""Where jobs keep the files they write.

Jobs that write (runs, curated partitions, bookmarks, stream checkpoints)
put their output below the shared folder the cluster names in
``spark.checkpoint.dir``. A machine-local temporary folder would vanish with
an executor, so no fallback to one is made here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared root for one job run."""
    return f"{shared_root(spark)}/quayside/{purpose}/{uuid.uuid4().hex}"


# Target bytes per scan split and per post-shuffle partition.
PARTITION_BYTES = 256 * 1024 * 1024


def scale_settings(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Runtime SQL settings sized for an input of ``input_bytes`` on
    ``total_cores`` executor cores: ~256 MB scan splits, as many initial
    shuffle partitions as the input needs at that size (at least two per
    core), adaptive coalescing and skew-join splitting."""
    partitions = max(2 * total_cores, -(-input_bytes // PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
    }


def apply_scale_settings(spark: SparkSession, input_bytes: int, total_cores: int) -> dict[str, str]:
    """Set :func:`scale_settings` on the session and return them."""
    settings = scale_settings(input_bytes, total_cores)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
