"""Exact ranks, running totals and medians without shuffling all of a group's values to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tillhouse.operators.ordered import order_within_groups, sum_before
from tillhouse.scratch import materialize


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct values with their ``frequency`` and the number of rows ranked ``below`` them."""
    frequencies_df = materialize(
        df.groupBy(*keys, value_col).agg(count("*").alias("frequency"))
    )
    return (
        order_within_groups(frequencies_df, keys, [value_col])
        .add(below=sum_before("frequency"))
        .rows()
    )


def median_of_ranks(value_col: str, group_size: str) -> str:
    """Return a SQL aggregate for the median over the output of ``compute_value_ranks``.

    For groups of even size, the two middle values are averaged.
    """
    is_middle_value = (
        f"below <= {group_size} DIV 2 AND below + frequency > ({group_size} - 1) DIV 2"
    )
    return f"avg({value_col}) FILTER (WHERE {is_middle_value})"
