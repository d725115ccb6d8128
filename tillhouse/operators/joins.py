"""Equi-joins that tolerate skewed join keys on the left side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.text import normalize_name, quoted_name
from tillhouse.tuning import (
    MAX_HASH_JOIN_BYTES,
    SHUFFLE_PARTITIONS,
    get_largest_input_bytes,
    is_auto_broadcastable,
)


def hint_hash_join(df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to the smaller side of a join, so the other side is streamed without sorting.

    A sort-merge join would sort all rows of a skewed key in one task. It remains the fallback when a
    partition of ``df`` might not fit in memory, since only a sort can spill to disk.
    """
    fits_in_memory = (
        0
        < get_largest_input_bytes(df)
        <= MAX_HASH_JOIN_BYTES.of(df) * SHUFFLE_PARTITIONS.of(df)
    )
    return (
        df.hint("shuffle_hash")
        if fits_in_memory and not is_auto_broadcastable(df)
        else df
    )


def lookup(
    left_df: DataFrame, right_df: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join on ``join_key`` so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. That fails in the most common case, a right side
    aggregated by the same key. Joining on an equivalent expression that the optimizer does not
    recognize as the key satisfies both conditions.
    """
    right_key = f"_right_{join_key}"
    join_condition = expr(
        f"greatest({join_key}, {join_key}) = greatest({right_key}, {right_key})"
    )
    return left_df.join(
        right_df.withColumnRenamed(join_key, right_key), join_condition, how
    ).drop(right_key)


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``join_keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in join_keys}
    join_condition = " AND ".join(
        f"{quoted_name(key)} <=> {quoted_name(right_key)}"
        for key, right_key in right_keys.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_keys), expr(join_condition), how
    ).drop(*right_keys.values())


def join_on_name(
    left_df: DataFrame,
    right_df: DataFrame,
    left_col: str,
    right_col: str,
    how: str = "left",
) -> DataFrame:
    """Join on two name columns, ignoring case and leading or trailing spaces. Null names never match."""
    return left_df.join(
        right_df, expr(f"{normalize_name(left_col)} = {normalize_name(right_col)}"), how
    )
