"""Group near-duplicate pairs into connected components, first within a task and then across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode

from tillhouse.operators.components import with_connected_components
from tillhouse.operators.joins import lookup


class UnionFind:
    """Vectorized union-find over ``range(size)``. Reduces a component of n nodes to n - 1 edges, however dense it is."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the sets of each pair. Afterwards, ``roots`` maps each element to the smallest member of its set."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def assign_component_ids(
    nodes_df: DataFrame, node_col: str, edges_df: DataFrame
) -> DataFrame:
    """Assign each node in ``edges_df`` (``a``, ``b``) its component's minimum ``smallest_id`` as ``component_id``."""
    endpoints_df = edges_df.select(explode(array("a", "b")).alias(node_col)).distinct()
    members_df = with_connected_components(
        endpoints_df, node_col, edges_df, "root"
    ).join(nodes_df.select(node_col, "smallest_id"), node_col)
    component_ids_df = members_df.groupBy("root").agg(
        F.min("smallest_id").alias("component_id")
    )
    return lookup(members_df, component_ids_df, "root").select(node_col, "component_id")
