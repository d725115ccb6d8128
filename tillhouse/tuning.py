"""Size estimates and session settings for choosing execution plans. They never affect query results."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer setting that can be overridden in the Spark session config."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)
# Maximum number of rows in a group that a single task may sort.
ROWS_PER_SLICE = IntSetting("spark.tillhouse.sliceRows", 50_000)
# Maximum number of changes whose 8-byte key hashes a merge may broadcast.
MAX_BROADCAST_KEYS = IntSetting("spark.tillhouse.broadcastKeys", 2_000_000)
# Minimum number of hash buckets for a new keyed table.
MIN_BUCKETS = IntSetting("spark.tillhouse.minBuckets", 8)
# A fact table is compacted once any of its sections has more partitions than this.
MAX_UNCOMPACTED_WRITES = IntSetting("spark.tillhouse.unfoldedWrites", 40)
# Below this input size, optimizing the plan costs more than it can save.
SMALL_TABLE_BYTES = IntSetting("spark.tillhouse.smallBytes", 2**20)
# Target compressed input size for a task that keeps an in-memory entry per row.
BYTES_PER_TASK = IntSetting("spark.tillhouse.taskBytes", 4 * 2**20)
# Maximum on-disk size (all columns) per shuffle partition for the build side of a hash join.
MAX_HASH_JOIN_BYTES = IntSetting("spark.tillhouse.hashedBytes", 128 * 2**20)

# A task that only streams rows to a shuffle can handle this multiple of ``BYTES_PER_TASK``.
_JOIN_TASK_SIZE_FACTOR = 8
# Above this task count, tracking shuffle blocks costs more than spilling.
_MAX_TASKS = 20_000
# The size Spark reports for a table without statistics.
_UNKNOWN_BYTES = 2**63 - 1


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's file-based size estimate without running a job. Tends to overestimate after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame) -> bool:
    return estimate_size_bytes(df) < SMALL_TABLE_BYTES.of(df)


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark would broadcast ``df`` in a join without a hint."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def get_largest_input_bytes(df: DataFrame) -> int:
    """Return the size of the largest source table of ``df``, or 0 if no size is known. Does not run a job."""
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )
    return max((size for size in sizes if size < _UNKNOWN_BYTES), default=0)


def compute_task_count(df: DataFrame, memory_factor: float = 1) -> int:
    """Compute a task count that uses every core and keeps the input per task constant as ``df`` grows.

    ``memory_factor`` scales the count for operations that need that multiple of the usual memory per row.
    """
    required_tasks = math.ceil(
        memory_factor * get_largest_input_bytes(df) / BYTES_PER_TASK.of(df)
    )
    return max(
        df.sparkSession.sparkContext.defaultParallelism, min(required_tasks, _MAX_TASKS)
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` into ``compute_task_count`` partitions before aggregating by high-cardinality ``keys``.

    By default, Spark partially aggregates each input split or join partition, which for such keys
    holds nearly all of it in memory, and then sizes downstream tasks by compressed bytes. That is
    harmless for input that fits in one task, so such input is returned unchanged.
    """
    if 0 < get_largest_input_bytes(df) <= BYTES_PER_TASK.of(df):
        return df
    return df.repartition(compute_task_count(df), *keys)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping any keys already set in the session."""
    applied_defaults = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in applied_defaults.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in applied_defaults:
            spark.conf.unset(key)


def exceeds_join_task_size(df: DataFrame) -> bool:
    """Return whether the largest input of ``df`` exceeds the task size used by ``bounded_joins``."""
    return get_largest_input_bytes(df) > _JOIN_TASK_SIZE_FACTOR * BYTES_PER_TASK.of(df)


def bounded_joins(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that bounds scan and join task sizes for ``df``, regardless of key skew.

    A task that writes to hundreds of shuffle partitions buffers its output in memory. By default, Spark splits
    a skewed join partition only above 256 MB and five times the median, which means gigabytes of buffered output.
    """
    if not exceeds_join_task_size(df):
        return nullcontext()
    partition_bytes = str(_JOIN_TASK_SIZE_FACTOR * BYTES_PER_TASK.of(df))
    # Rows are about twice as large in a shuffle as in storage.
    num_partitions = max(
        SHUFFLE_PARTITIONS.of(df), compute_task_count(df, 2 / _JOIN_TASK_SIZE_FACTOR)
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": partition_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": partition_bytes,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    }
    return default_settings(df.sparkSession, settings)
