"""Exact near-duplicate detection for embeddings using an epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity of at least t lie within epsilon = sqrt(2 - 2t) of each other, as
do their projections onto the leading principal axes. Vectors are sorted by their grid cell on those
axes. Intervals of the sorted vectors are split and joined recursively, pruning pairs whose bounding boxes
are more than epsilon apart. Spark recurses down to block pairs, and the recursion continues inside each task.

Pruning depends on the data: if vectors are spread uniformly over many dimensions, every block pair
still requires a matrix multiplication.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    floor,
    forall,
    size,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.groups import UnionFind, assign_component_ids
from tillhouse.llm.workers import ship_library
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import order_globally, sum_before
from tillhouse.scratch import materialize, materialize_and_measure
from tillhouse.tuning import SHUFFLE_PARTITIONS

MIN_COSINE = 0.9

_GRID_AXES = 8
_FAN_OUT = 16
_LEAF_ROWS = 512
_MIN_BLOCK_ROWS = 8192
_MAX_BLOCK_ELEMENTS = 2**23
# Added to the squared epsilon so that rounding error never prunes a matching pair.
_TOLERANCE = 1e-9


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    block_rows: int | None = None,
    axes_sample: int = 2048,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Two rows match if their ``embedding`` cosine similarity, in double precision, is at least ``min_cosine``.
    ``n_links`` counts a row's direct matches, excluding itself. ``component_id`` is the minimum ID in its connected
    component, and ``kept`` marks the row with that ID. Vectors that are null, empty, all zero or contain a null or
    non-finite value match nothing, and vectors of different dimensions never match. Duplicate rows match each
    other. A null ID never represents a component and is never kept.

    Identical vectors are deduplicated before comparison. Each task holds two blocks of ``block_rows`` rows, derived
    by default from the vector count and dimension. The principal axes are fitted on at most ``axes_sample`` vectors.
    Both parameters only affect how the work is partitioned, never the result.
    """
    ship_library(embeddings.sparkSession)
    vectors_df = embeddings.select(
        "vec_id", _valid_vector_or_null(embeddings).alias("vector")
    )
    distinct_df = vectors_df.where("vector IS NOT NULL").groupBy("vector")
    distinct_df = distinct_df.agg(
        F.min("vec_id").alias("smallest_id"), count("*").alias("copies")
    )
    distinct_df, stats = materialize_and_measure(
        distinct_df, count=count("*"), length=avg(size("vector"))
    )
    block_rows = block_rows or rows_per_block(
        stats["count"], stats["length"] or 0, SHUFFLE_PARTITIONS.of(vectors_df)
    )

    epsilon = math.sqrt(2 - 2 * min_cosine + _TOLERANCE)
    ranked_df = materialize(
        _rank_by_grid_cell(
            distinct_df, _fit_principal_axes(distinct_df, axes_sample), epsilon
        )
    )
    blocks_df = ranked_df.withColumn("block", expr(f"rank DIV {block_rows}"))
    pairs_df = _find_candidate_block_pairs(
        blocks_df, math.ceil(stats["count"] / block_rows), epsilon
    )

    def join_block_pair(key: tuple[pa.Scalar, pa.Scalar], table: pa.Table) -> pa.Table:
        return _join_blocks(table, key[1].as_py() * block_rows, min_cosine, epsilon)

    pair_blocks_df = pairs_df.withColumn(
        "block", explode(array_distinct(array("low", "high")))
    )
    grouped_by_pair = (
        blocks_df.drop("smallest_id")
        .join(pair_blocks_df, "block")
        .groupBy("low", "high")
    )
    matches_df = materialize(
        grouped_by_pair.applyInArrow(
            join_block_pair, "rank long, root long, neighbours long"
        )
    )

    edges_df = matches_df.where("rank <> root").selectExpr("rank AS a", "root AS b")
    components_df = (
        ranked_df.join(
            matches_df.groupBy("rank").agg(F.sum("neighbours").alias("neighbours")),
            "rank",
            "left",
        )
        .where("copies > 1 OR neighbours > 0")
        .join(assign_component_ids(ranked_df, "rank", edges_df), "rank", "left")
    )
    component_id = coalesce("component_id", "smallest_id", "vec_id")
    return lookup(vectors_df, components_df, "vector").select(
        "vec_id",
        expr("coalesce(copies - 1, 0) + coalesce(neighbours, 0)").alias("n_links"),
        component_id.alias("component_id"),
        (col("vec_id") == component_id).eqNullSafe(True).alias("kept"),
    )


def rows_per_block(vector_count: int, avg_dim: float, tasks: int) -> int:
    """Return the largest block size that fits in memory and still yields a block pair for each task.

    Larger blocks reduce shuffle volume, since a vector is shuffled once per nearby block.
    """
    target_rows = max(math.ceil(vector_count / math.sqrt(2 * tasks)), _MIN_BLOCK_ROWS)
    return min(target_rows, math.ceil(_MAX_BLOCK_ELEMENTS / (avg_dim + _GRID_AXES)))


def _valid_vector_or_null(embeddings: DataFrame) -> Column:
    """Return the embedding, or null if it cannot be normalized. Floats are upcast to double only inside tasks."""
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite & exists(vector, lambda x: x != 0), vector)


def _unit_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and L2-normalized vectors."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        matrix = (
            pc.list_flatten(vectors.take(indices))
            .to_numpy()
            .reshape(-1, dim)
            .astype(np.float64)
        )
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _fit_principal_axes(distinct_df: DataFrame, sample_size: int) -> np.ndarray:
    """Fit PCA on sampled vectors of the most common dimension. Return orthonormal rows, zero-padded if too few."""
    sample = (
        distinct_df.select("vector")
        .orderBy(xxhash64("vector"))
        .limit(sample_size)
        .toArrow()["vector"]
    )
    matrix = max(
        (matrix for _, matrix in _unit_vectors(sample)),
        key=len,
        default=np.ones((1, 1)),
    )
    axes = np.linalg.svd(matrix - matrix.mean(axis=0), full_matrices=False).Vh[
        :_GRID_AXES
    ]
    return np.pad(axes, ((0, _GRID_AXES - len(axes)), (0, 0)))


def _rank_by_grid_cell(
    distinct_df: DataFrame, axes: np.ndarray, epsilon: float
) -> DataFrame:
    """Add each vector's projected ``point`` and its global ``rank`` when sorted by grid cell."""

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        points = np.zeros((len(vectors), _GRID_AXES))
        for indices, matrix in _unit_vectors(vectors):
            shared_dims = min(matrix.shape[1], axes.shape[1])
            points[indices] = matrix[:, :shared_dims] @ axes[:, :shared_dims].T
        return pa.FixedSizeListArray.from_arrays(points.ravel(), _GRID_AXES).cast(
            pa.list_(pa.float64())
        )

    cells_df = materialize(
        distinct_df.withColumn("point", project("vector")).withColumns(
            {
                "cell": transform("point", lambda value: floor(value / epsilon)),
                "tie": xxhash64("vector"),
            }
        )
    )
    return (
        order_globally(cells_df, ["cell", "tie"])
        .add(rank=sum_before("1L"))
        .rows()
        .drop("cell", "tie")
    )


def _find_candidate_block_pairs(
    blocks_df: DataFrame, block_count: int, epsilon: float
) -> DataFrame:
    """Return the block pairs (``low <= high``) that may contain a match, pruning interval pairs from coarse to fine."""

    def compute_bounding_boxes(
        df: DataFrame, interval_expr: str, min_col: str, max_col: str
    ) -> DataFrame:
        return df.groupBy(expr(interval_expr).alias("number")).agg(
            array(*(F.min(col(min_col)[axis]) for axis in range(_GRID_AXES))).alias(
                "least"
            ),
            array(*(F.max(col(max_col)[axis]) for axis in range(_GRID_AXES))).alias(
                "most"
            ),
        )

    squared_distance = " + ".join(
        f"pow(greatest(low_least[{axis}] - high_most[{axis}], high_least[{axis}] - low_most[{axis}], 0), 2)"
        for axis in range(_GRID_AXES)
    )
    block_boxes_df = materialize(
        compute_bounding_boxes(blocks_df, "block", "point", "point")
    )
    pairs_df = blocks_df.sparkSession.range(1).selectExpr("id AS low", "id AS high")
    width = 1
    while width < block_count:
        width *= _FAN_OUT
    while width := width // _FAN_OUT:
        boxes_df = compute_bounding_boxes(
            block_boxes_df, f"number DIV {width}", "least", "most"
        )
        for side in ("low", "high"):
            children = explode(
                expr(f"sequence({side} * {_FAN_OUT}, ({side} + 1) * {_FAN_OUT} - 1)")
            )
            pairs_df = pairs_df.withColumn(side, children).join(
                boxes_df.toDF(side, f"{side}_least", f"{side}_most"), side
            )
        pairs_df = materialize(
            pairs_df.where(
                f"low <= high AND {squared_distance} <= {epsilon**2}"
            ).select("low", "high")
        )
    return pairs_df


def _join_blocks(
    table: pa.Table, high_start: int, min_cosine: float, epsilon: float
) -> pa.Table:
    """Join two blocks (or self-join one), returning each matched vector's ``neighbours`` count and component ``root``."""
    table = table.sort_by("rank")
    ranks = table["rank"].to_numpy()
    copies = table["copies"].to_numpy()
    points = pc.list_flatten(table["point"]).to_numpy().reshape(-1, _GRID_AXES)
    union_find = UnionFind(len(ranks))
    degrees = np.zeros(len(ranks), np.int64)

    for indices, vectors in _unit_vectors(table["vector"]):
        high = range(np.searchsorted(ranks[indices], high_start), len(indices))
        low = range(high.start) if ranks[0] < high_start else high
        # A float32 prefilter rejects most rows at half the cost. Its error is below one machine epsilon per dimension.
        vectors_f32 = vectors.astype(np.float32)
        threshold_f32 = min_cosine - (vectors.shape[1] + 2) * np.finfo(np.float32).eps
        for left, right in find_candidate_intervals(
            points[indices], low, high, epsilon
        ):
            approx_cosines = vectors_f32[left] @ vectors_f32[right].T
            if approx_cosines.max() >= threshold_f32:
                candidates = left.start + np.flatnonzero(
                    approx_cosines.max(axis=1) >= threshold_f32
                )
                left_rows = indices[candidates]
                right_rows = indices[right]
                is_match = (vectors[candidates] @ vectors[right].T >= min_cosine) & (
                    left_rows[:, None] < right_rows
                )
                degrees[left_rows] += is_match @ copies[right_rows]
                degrees[right_rows] += copies[left_rows] @ is_match
                i, j = np.nonzero(
                    is_match
                    & (
                        union_find.roots[left_rows, None]
                        != union_find.roots[right_rows]
                    )
                )
                union_find.link(left_rows[i], right_rows[j])
    return pa.table(
        {"rank": ranks, "root": ranks[union_find.roots], "neighbours": degrees}
    ).filter(degrees > 0)


def find_candidate_intervals(
    points: np.ndarray, low: range, high: range, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Yield pairs of leaf intervals that cover every point pair within ``epsilon`` exactly once.

    ``low`` and ``high`` must be equal or disjoint.
    """

    @cache
    def get_bounding_box(rows: range) -> tuple[np.ndarray, np.ndarray]:
        return points[rows.start : rows.stop].min(axis=0), points[
            rows.start : rows.stop
        ].max(axis=0)

    def split_interval(rows: range) -> list[range]:
        return (
            [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
            if len(rows) > _LEAF_ROWS
            else [rows]
        )

    def join_intervals(left: range, right: range) -> Iterator[tuple[slice, slice]]:
        (left_min, left_max), (right_min, right_max) = get_bounding_box(
            left
        ), get_bounding_box(right)
        if (
            np.linalg.norm(
                np.maximum(left_min - right_max, right_min - left_max).clip(0)
            )
            > epsilon
        ):
            return
        if max(len(left), len(right)) <= _LEAF_ROWS:
            yield slice(left.start, left.stop), slice(right.start, right.stop)
            return
        for left_part in split_interval(left):
            for right_part in split_interval(right):
                if left_part.start <= right_part.start:
                    yield from join_intervals(left_part, right_part)

    if low and high:
        yield from join_intervals(low, high)
