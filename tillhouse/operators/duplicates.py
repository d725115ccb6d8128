"""Deduplicate rows in a table or across the micro-batches of a stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, struct, xxhash64

from tillhouse.operators.ordered import find_skewed_keys
from tillhouse.tuning import spread


def deduplicate_with_counts(
    df: DataFrame, dedup_cols: Sequence[str], first_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``dedup_cols``, keeping the minimum ``first_by`` and the row count as ``copies``.

    Most rows are unique, so they are first shuffled into partitions of bounded size. Keys with too many
    duplicates for one task are detected by sampling and aggregated map-side instead.
    """

    def deduplicate(subset_df: DataFrame) -> DataFrame:
        # This is a sort-based aggregation. Putting the hash first avoids most string comparisons.
        grouped = subset_df.groupBy("_hash", *dedup_cols)
        deduplicated_df = grouped.agg(
            F.min(struct(*first_by)).alias("_first"), count("*").alias("copies")
        )
        return deduplicated_df.select(*dedup_cols, "_first.*", "copies")

    df = df.withColumn("_hash", xxhash64(*dedup_cols))
    skewed_keys_df, _ = find_skewed_keys(df, ["_hash"])
    if skewed_keys_df is None:
        return deduplicate(spread(df, "_hash"))
    non_skewed_df = spread(df.join(skewed_keys_df, "_hash", "left_anti"), "_hash")
    return deduplicate(non_skewed_df).unionByName(
        deduplicate(df.join(skewed_keys_df, "_hash", "left_semi"))
    )


def deduplicate_stream(stream_df: DataFrame, first_seen_col: str) -> DataFrame:
    """Emit each distinct row once, with its micro-batch timestamp in ``first_seen_col``. Use update output mode.

    ``dropDuplicates`` would shuffle every duplicate to the row's state partition. An aggregation keeps
    the same state but combines duplicates before the shuffle; a row is new when its first-seen and
    last-seen timestamps are equal. There is no watermark, so duplicates are dropped however late they arrive.
    """
    seen_times_df = (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg(
            F.min("_batch_time").alias(first_seen_col),
            F.max("_batch_time").alias("_last_seen_at"),
        )
    )
    return seen_times_df.where(f"{first_seen_col} = _last_seen_at").drop(
        "_last_seen_at"
    )
