"""Traverse parent-child hierarchies of any depth, including those with cycles.

Both operators use pointer doubling, so a chain of a million nodes takes about twenty
iterations. Each iteration writes one row per unresolved node; the transitive closure
is never materialized.

The input has a unique, non-null ``id`` and a ``parent_id`` that may be null or reference a missing node.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tillhouse.operators.joins import lookup
from tillhouse.scratch import materialize, materialize_and_measure


def resolve_roots(nodes_df: DataFrame) -> DataFrame:
    """Return each node's ``root_id`` and ``depth``. Both are null for nodes in a cycle and their descendants."""
    parents_df = nodes_df.selectExpr("id AS parent_id", "true AS has_parent")
    state_df = lookup(nodes_df, parents_df, "parent_id").selectExpr(
        "id",
        "IF(has_parent, parent_id, id) AS top",
        "IF(has_parent, 1L, 0L) AS depth",
        "has_parent IS NULL AS at_root",
    )
    resolved_dfs, prev_unresolved_count = [], None
    while True:
        state_df, stats = materialize_and_measure(
            state_df, climbing=expr("count_if(NOT at_root)")
        )
        all_nodes_df = reduce(DataFrame.unionByName, resolved_dfs, state_df)
        # Depths are contiguous, so if an iteration resolves no nodes, no later iteration will.
        if stats["climbing"] in (0, prev_unresolved_count):
            break
        prev_unresolved_count = stats["climbing"]
        resolved_dfs.append(state_df.where("at_root"))
        ancestors_df = all_nodes_df.selectExpr(
            "id AS via", "top", "depth AS further", "at_root"
        )
        unresolved_df = state_df.where("NOT at_root").selectExpr(
            "id", "top AS via", "depth"
        )
        state_df = lookup(unresolved_df, ancestors_df, "via").selectExpr(
            "id", "top", "depth + further AS depth", "at_root"
        )
    return all_nodes_df.selectExpr(
        "id",
        "IF(at_root, top, NULL) AS root_id",
        "int(IF(at_root, depth, NULL)) AS depth",
    )


def compute_subtree_totals(nodes_df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Sum each integer column in ``value_cols`` over every node and its descendants, as ``total_<name>``.

    Each node is counted once, so all nodes in a cycle get the total of the cycle and its descendants.
    """
    # Use a wide decimal to avoid overflow: cycle members are counted repeatedly until the cycle is detected.
    total_exprs = [
        f"CAST({name} AS DECIMAL(38, 0)) AS total_{name}" for name in value_cols
    ]
    state_df = materialize(
        nodes_df.selectExpr(
            "id", "parent_id AS top", "id AS lowest", *value_cols, *total_exprs
        )
    )
    resolved_dfs, prev_receiver_count = [], None
    while True:
        state_df, stats = materialize_and_measure(
            _apply_pointer_doubling(state_df, value_cols),
            receivers=expr("count_if(received)"),
            relabelled=expr("count_if(received AND relabelled)"),
        )
        resolved_dfs.append(state_df.where("top IS NULL AND NOT received"))
        state_df = state_df.where("top IS NOT NULL OR received")
        # The number of nodes with descendants at the current distance shrinks until only cycle nodes remain.
        if stats["receivers"] in (0, prev_receiver_count) and not stats["relabelled"]:
            break
        prev_receiver_count = stats["receivers"]

    # Each cycle is now labelled by its minimum ID, and ``top`` points into the cycle for all its descendants.
    cycle_nodes_df = state_df.where("received")
    component_nodes_df = lookup(
        state_df.select("top", *value_cols),
        cycle_nodes_df.selectExpr("id AS top", "lowest"),
        "top",
        "inner",
    )
    cycle_totals_df = component_nodes_df.groupBy("lowest").agg(
        *(F.sum(name).alias(f"total_{name}") for name in value_cols)
    )
    resolved_dfs += [
        state_df.where("NOT received"),
        lookup(
            cycle_nodes_df.select("id", "lowest", *value_cols),
            cycle_totals_df,
            "lowest",
        ),
    ]
    output_exprs = [
        "id",
        *value_cols,
        *(f"bigint(total_{name}) AS total_{name}" for name in value_cols),
    ]
    return reduce(
        DataFrame.unionByName, (df.selectExpr(*output_exprs) for df in resolved_dfs)
    )


def _apply_pointer_doubling(
    state_df: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Add each node's totals to its ancestor ``top``, then advance ``top`` from n to 2n levels up.

    When ``top`` is n levels up, each total covers n levels and ``lowest`` is the minimum ID along the path.
    """
    active_df = state_df.where("top IS NOT NULL")
    contributions_df = active_df.groupBy(col("top").alias("id")).agg(
        count("*").alias("senders"),
        *(F.sum(f"total_{name}").alias(f"more_{name}") for name in value_cols),
    )
    ancestors_df = state_df.selectExpr(
        "id AS top", "top AS next_top", "lowest AS next_lowest"
    )
    return lookup(
        state_df.join(contributions_df, "id", "left"), ancestors_df, "top"
    ).selectExpr(
        "id",
        "next_top AS top",
        "least(lowest, next_lowest) AS lowest",
        *value_cols,
        *(
            f"total_{name} + zeroifnull(more_{name}) AS total_{name}"
            for name in value_cols
        ),
        "senders IS NOT NULL AS received",
        "next_lowest < lowest AS relabelled",
    )
