"""Compute running values over ordered groups, with handling for skewed keys.

A standard window processes each group in a single task. This module samples the input to detect
groups that are too large for that and range-partitions them into slices. The window runs per slice,
and one summary row per slice carries values across slice boundaries. Without skewed groups, this
reduces to a single standard window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tillhouse.operators.joins import join_null_safe
from tillhouse.scratch import materialize
from tillhouse.tuning import SHUFFLE_PARTITIONS, ROWS_PER_SLICE, is_small

_SAMPLED_ROWS_PER_SLICE = 200
_SLICE = "_slice"
_UNSLICED = -1


@dataclass(frozen=True)
class RunningValue:
    """A window calculation and the functions needed to carry its result across slices."""

    value: str
    over: Callable[[Column, WindowSpec], Column]
    per_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous_value(value_expr: str) -> RunningValue:
    """Return the last non-null value in the preceding rows. Wrap the value in a struct to include nulls."""
    return RunningValue(
        value_expr,
        over=lambda column, window: last(column, ignorenulls=True).over(
            _preceding_rows_window(window)
        ),
        per_slice=lambda column, sort_key: max_by(
            column, when(column.isNotNull(), sort_key)
        ),
        combine=coalesce,
    )


def next_value(value_expr: str) -> RunningValue:
    """Return the next row's value, or null for a group's last row. Input values must not be null."""
    return RunningValue(
        value_expr,
        over=lambda column, window: lead(column).over(window),
        per_slice=min_by,
        combine=coalesce,
    )


def max_before(value_expr: str) -> RunningValue:
    """Return the maximum over the preceding rows, or null for a group's first row."""
    return RunningValue(
        value_expr,
        over=lambda column, window: F.max(column).over(_preceding_rows_window(window)),
        per_slice=lambda column, _: F.max(column),
        combine=greatest,
    )


def sum_before(value_expr: str) -> RunningValue:
    """Return the sum over the preceding rows, or 0 for a group's first row."""
    return RunningValue(
        value_expr,
        over=lambda column, window: zeroifnull(
            F.sum(column).over(_preceding_rows_window(window))
        ),
        per_slice=lambda column, _: F.sum(column),
        combine=lambda slice_sum, offset: slice_sum + zeroifnull(offset),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key, in ascending order within each group. Create with ``order_within_groups``."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _sliced: bool

    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE)

    def where(self, condition: str) -> OrderedGroups:
        """Filter the rows. Later steps reuse the partitioning and sort order without another shuffle."""
        return replace(self, _rows=self._rows.where(condition))

    def add(self, **columns: RunningValue) -> OrderedGroups:
        """Add one column per running value."""
        partition_cols = [*self._keys, _SLICE] if self._sliced else self._keys
        window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        df = self._rows.withColumns(
            {
                name: spec.over(expr(spec.value), window)
                for name, spec in columns.items()
            }
        )
        if not self._sliced:
            return replace(self, _rows=df)

        carry_specs = {f"_carried_{name}": spec for name, spec in columns.items()}
        df = join_null_safe(
            df,
            broadcast(self._carry_across_slices(carry_specs)),
            partition_cols,
            "left",
        )
        combined_cols = {
            name: spec.combine(col(name), col(f"_carried_{name}"))
            for name, spec in columns.items()
        }
        return replace(self, _rows=df.withColumns(combined_cols).drop(*carry_specs))

    def _carry_across_slices(self, columns: dict[str, RunningValue]) -> DataFrame:
        """Compute the carry-over values, with one row per skewed group and slice.

        The row count is at most a small multiple of the number of shuffle partitions.
        """
        sort_key = struct(*self._order)
        summary_df = (
            self._rows.where(col(_SLICE) != _UNSLICED)
            .groupBy(*self._keys, _SLICE)
            .agg(
                *(
                    spec.per_slice(expr(spec.value), sort_key).alias(name)
                    for name, spec in columns.items()
                )
            )
        )
        window = Window.partitionBy(*self._keys).orderBy(_SLICE)
        return summary_df.withColumns(
            {name: spec.over(col(name), window) for name, spec in columns.items()}
        )


def order_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> OrderedGroups:
    """Prepare ``df`` for running values per group. Samples the key columns, so it may trigger a Spark job.

    Sampling affects only the partitioning, never the result. Rows that tie on ``order_by`` have no
    guaranteed order.
    """
    skewed_keys_df, slice_count = find_skewed_keys(df, keys)
    if skewed_keys_df is None:
        return OrderedGroups(df, keys, order_by, False)

    # The tie-breaker lets equal rows be split across slices. Materialize it so it is stable across retries.
    skewed_df = join_null_safe(df, skewed_keys_df, keys, "left_semi")
    skewed_df = materialize(skewed_df.withColumn("_tie", monotonically_increasing_id()))
    sliced_df = _slice(skewed_df, [*keys, *order_by, "_tie"], slice_count).drop("_tie")
    unsliced_df = join_null_safe(df, skewed_keys_df, keys, "left_anti").withColumn(
        _SLICE, lit(_UNSLICED)
    )
    return OrderedGroups(unsliced_df.unionByName(sliced_df), keys, order_by, True)


def order_globally(df: DataFrame, order_by: Sequence[str]) -> OrderedGroups:
    """Prepare ``df`` for running values over all rows as a single group. ``order_by`` should have few ties."""
    return OrderedGroups(
        _slice(df, order_by, SHUFFLE_PARTITIONS.of(df)), [], order_by, True
    )


def _slice(df: DataFrame, order_by: Sequence[str], slice_count: int) -> DataFrame:
    """Range-partition ``df`` and add a slice ID. Range bounds are sampled, so the result must be materialized."""
    return materialize(
        df.repartitionByRange(slice_count, *order_by).withColumn(
            _SLICE, spark_partition_id()
        )
    )


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame | None, int]:
    """Return the keys with more than half an average partition's rows, and the total slices they need.

    There can be at most two such keys per shuffle partition, which bounds the data collected here
    and broadcast later.
    """
    if is_small(df):
        return None, 0
    rows_per_slice = ROWS_PER_SLICE.of(df)
    max_skewed_keys = 2 * SHUFFLE_PARTITIONS.of(df)
    fraction = min(1.0, _SAMPLED_ROWS_PER_SLICE / rows_per_slice)

    sample_df = df.select(struct(*keys).alias("group")).sample(fraction, seed=0)
    counts_df = (
        sample_df.rollup("group").count().where(f"count > {rows_per_slice * fraction}")
    )
    top_counts = counts_df.orderBy(desc("count")).limit(max_skewed_keys + 1).collect()
    if not top_counts:
        return None, 0
    threshold = max(rows_per_slice * fraction, top_counts[0]["count"] / max_skewed_keys)
    skewed = [
        row
        for row in top_counts
        if row["group"] is not None and row["count"] > threshold
    ]
    if not skewed:
        return None, 0
    keys_df = df.sparkSession.createDataFrame(
        [row["group"] for row in skewed], sample_df.schema["group"].dataType
    )
    return broadcast(keys_df), math.ceil(
        4 * sum(row["count"] for row in skewed) / threshold
    )
