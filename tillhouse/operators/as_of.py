"""Point-in-time (as-of) join of events to the record versions valid at event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tillhouse.operators.ordered import order_within_groups, sum_before
from tillhouse.scratch import materialize_and_measure


def join_as_of(
    events_df: DataFrame,
    versions_df: DataFrame,
    join_key: str,
    time_col: str,
    fan_out: int = 16,
) -> DataFrame:
    """Left-join each event to the version with the same ``join_key`` and ``start_at <= time_col < end_at``.

    A null ``end_at`` is open-ended, and a key's versions must not overlap.

    A plain range join compares each event with every version of its key, which is quadratic for a
    key that is skewed on both sides. Instead, consecutive versions are grouped into a tree of blocks with
    branching factor ``fan_out``. Events traverse it with one equi-join per level and at most ``fan_out``
    comparisons per event in each. The upper levels are small, as they only contain keys with many versions.
    """
    indexed_versions = order_within_groups(
        versions_df.where(f"{join_key} IS NOT NULL"), [join_key], ["start_at"]
    ).add(_position=sum_before("1"))
    indexed_versions, stats = materialize_and_measure(
        indexed_versions.rows().withColumnRenamed(join_key, "_key"),
        last=F.max("_position"),
    )
    block_sizes = [
        fan_out**level
        for level in range(1, 64)
        if fan_out**level <= (stats["last"] or 0)
    ]
    join_condition = expr(
        f"{join_key} = _key AND _block = _parent AND {time_col} >= start_at AND ({time_col} < end_at OR end_at IS NULL)"
    )

    routed_df = events_df.withColumn("_block", lit(0))
    for block_size in reversed(block_sizes):
        # Unmatched events default to block 0, so a key's first block needs no row.
        blocks_df = (
            indexed_versions.where(f"_position >= {block_size}")
            .groupBy("_key", expr(f"_position DIV {block_size} AS _child"))
            .agg(
                expr("min(start_at) AS start_at"),
                expr("max_by(end_at, start_at) AS end_at"),
            )
            .withColumn("_parent", expr(f"_child DIV {fan_out}"))
        )
        routed_df = routed_df.join(blocks_df, join_condition, "left").select(
            *events_df.columns, expr("coalesce(_child, 0) AS _block")
        )
    leaves_df = indexed_versions.withColumn("_parent", expr(f"_position DIV {fan_out}"))
    return routed_df.join(leaves_df, join_condition, "left").drop(
        "_block", "_key", "_position", "_parent"
    )
