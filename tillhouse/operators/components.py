"""Group linked records into connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, expr

from tillhouse.operators.joins import lookup
from tillhouse.scratch import materialize, materialize_and_measure


def link_by_shared_value(df: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Build edges (``a``, ``b``) that connect all nodes with the same non-null value.

    Each node is linked to the minimum node ID for its value, so n nodes need n edges rather than one per pair.
    """
    df = df.where(f"{value_col} IS NOT NULL")
    min_nodes_df = df.groupBy(value_col).agg(F.min(node_col).alias("b"))
    return lookup(df, min_nodes_df, value_col).selectExpr(f"{node_col} AS a", "b")


def with_connected_components(
    nodes_df: DataFrame, node_col: str, edges_df: DataFrame, component_col: str
) -> DataFrame:
    """Add ``component_col``: the minimum node ID reachable from each node through ``edges_df`` (``a``, ``b``).

    Large-star and small-star steps alternate until every component is a star around its minimum node.
    The number of iterations is logarithmic in the path length (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014).
    """
    star_edges_df = materialize(
        edges_df.where("a <> b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        )
    )
    while True:
        star_edges_df, stats = materialize_and_measure(
            _small_star(_large_star(star_edges_df)), moved=expr("count_if(moved)")
        )
        if not stats["moved"]:
            break
    components_df = star_edges_df.selectExpr(
        f"high AS {node_col}", f"low AS {component_col}"
    )
    return nodes_df.join(components_df, node_col, "left").withColumn(
        component_col, coalesce(component_col, node_col)
    )


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed("high", "low")
    return lookup(edges_df, min_neighbours_df, "low").selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other smaller neighbours to that minimum."""
    rewired_df = lookup(edges_df, _get_min_neighbours(edges_df), "high").selectExpr(
        "IF(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low <> lowest AS moved",
    )
    return rewired_df.groupBy("high", "low").agg(bool_or("moved").alias("moved"))
