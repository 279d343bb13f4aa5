"""Session settings for running the jobs at scale.

The jobs rely on adaptive query execution: shuffle partitions are planned high and
coalesced at runtime, skewed join partitions are split, and sort-merge joins turn
into broadcasts only when a side is measured below the broadcast threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

SPLIT_BYTES = 512 * 1024 * 1024
INPUT_BYTES_PER_REDUCER = 2 * 1024 * 1024 * 1024


def scale_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """Settings sized for ``input_bytes`` of raw Parquet read by ``cores`` executor cores.

    Scans split the input into 512 MB tasks. The jobs shuffle partial aggregates
    (per key, per drop), which are much smaller than the raw rows, so reducers are
    planned at one per 2 GB of input, at least two waves and at most four waves of
    the cluster's cores; that keeps the count of shuffle blocks (map tasks times
    reducers) manageable. Adaptive execution then coalesces reducers to about
    128 MB each and splits skewed join partitions. Streaming aggregations keep one
    state entry per (country, day) without a watermark, so their state lives in
    RocksDB on local disk (with changelog checkpoints) rather than on the heap.
    """
    wanted = math.ceil(input_bytes / INPUT_BYTES_PER_REDUCER)
    partitions = max(2 * cores, min(wanted, 4 * cores))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Apply runtime SQL settings to an existing session."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    return spark
