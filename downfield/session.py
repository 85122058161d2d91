"""Session settings for running the jobs at scale.

Spark's defaults suit small data. For large inputs the settings that matter are the shuffle
partition count (sized so each shuffle partition holds a few hundred megabytes), adaptive
execution with skew handling and partition coalescing, the input split size, and a shared
checkpoint folder. ``scaled_conf`` derives them from the input size; ``build_session`` applies
them to a new session.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

# Target bytes per shuffle partition and per input split.
SHUFFLE_PARTITION_BYTES = 256 * 1024 * 1024
INPUT_SPLIT_BYTES = 256 * 1024 * 1024
ADVISORY_PARTITION_BYTES = 128 * 1024 * 1024


def scaled_conf(input_bytes: int, cores: int) -> dict[str, str]:
    """Settings for a job reading about ``input_bytes`` of Parquet on ``cores`` task slots.
    Parquet expands several-fold in memory and across shuffles, so partitions are sized on three
    times the input; at least two waves of tasks keep every core busy."""
    partitions = max(2 * cores, math.ceil(3 * input_bytes / SHUFFLE_PARTITION_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(INPUT_SPLIT_BYTES),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.compression.codec": "snappy",
    }


def build_session(app_name: str, input_bytes: int, cores: int, checkpoint_dir: str | None = None) -> SparkSession:
    """A session with ``scaled_conf`` applied; ``checkpoint_dir`` must be shared storage on a
    cluster (it holds written tables and stream checkpoints)."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in scaled_conf(input_bytes, cores).items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()
