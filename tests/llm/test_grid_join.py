import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_matches, connect
from tests.helpers import collect_row_counts
from tests.llm.corpus import reference_component_ids, write_corpus
from tillhouse.llm.grid_join import (
    _find_candidate_block_pairs,
    find_candidate_intervals,
    cluster_embeddings,
    rows_per_block,
)
from tillhouse.llm.queries import EMBEDDING_DUPLICATES_SQL, embedding_duplicates


@pytest.mark.parametrize(
    ("dimensions", "block_rows", "min_cosine"), [(3, 50, 0.997), (64, 8192, 0.9)]
)
def test_link_counts_and_clusters_match_brute_force(
    spark, dimensions, block_rows, min_cosine
):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((1200, dimensions))
    vectors[:300] = vectors[0] + 0.33 * rng.standard_normal((300, dimensions))
    vectors[300:400] = vectors[1]
    vectors[400:500] = 5 * vectors[500:600] + 2.4 * rng.standard_normal(
        (100, dimensions)
    )
    vectors = rng.permutation(vectors).astype(np.float32)

    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    components = reference_component_ids(
        len(unit_vectors), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    expected = [
        (n, adjacency[n].sum() - 1, component, n == component)
        for n, component in enumerate(components)
    ]

    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    )
    assert collect_row_counts(
        cluster_embeddings(embeddings_df, min_cosine, block_rows, axes_sample=100)
    ) == Counter(expected)


def test_clustering_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e-300, 0.0]),
        (21, [1e300, -0.0]),
        (None, [2.0, 0.1]),
        (22, [1.0, 0.0, 0.0]),
    ]
    rows += [(30, [-1.0, 0.0])] * 2
    clusters_df = cluster_embeddings(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(2)
    )
    expected = [(n, 0, n, True) for n in (*range(len(invalid_vectors)), 22)] + [
        (30, 1, 30, True)
    ] * 2
    assert collect_row_counts(clusters_df) == Counter(
        [*expected, (20, 2, 20, True), (21, 2, 20, False), (None, 2, 20, False)]
    )


def test_cosine_threshold_is_accurate_beyond_single_precision(spark):
    planes = [
        np.linalg.qr(plane).Q
        for plane in np.random.default_rng(2).standard_normal((400, 256, 2))
    ]
    cosines = [0.9 + 1e-10 * (-1) ** n for n in range(len(planes))]
    vectors = [
        plane @ [x, math.sqrt(1 - x**2)]
        for plane, cosine in zip(planes, cosines)
        for x in (1, cosine)
    ]
    clusters_df = cluster_embeddings(
        spark.createDataFrame(
            pa.table({"vec_id": range(len(vectors)), "embedding": vectors})
        )
    )
    assert dict(clusters_df.select("vec_id", "n_links").collect()) == {
        n: int(n % 4 < 2) for n in range(len(vectors))
    }


def test_block_size_scales_with_row_count_up_to_memory_limit():
    sizes = [
        rows_per_block(num_rows, 64, tasks=200)
        for num_rows in (0, 10**6, 10**8, 10**10)
    ]
    assert sizes[0] < sizes[1] == 50_000 < sizes[2] == sizes[3]
    assert all(
        8 * dimensions * rows_per_block(10**10, dimensions, tasks=200) < 2**26
        for dimensions in (2, 64, 4096)
    )


def test_embedding_duplicates_matches_reference_sql(spark, tmp_path):
    vectors = [
        *np.random.default_rng(1).standard_normal((80, 5)).tolist(),
        None,
        [0.0] * 5,
        [1.0, None],
        [math.nan],
    ]
    corpus_dir = write_corpus(
        tmp_path, embeddings=list(enumerate(vectors + vectors[75:]))
    )
    assert_matches(
        embedding_duplicates(spark, corpus_dir),
        connect(corpus_dir),
        EMBEDDING_DUPLICATES_SQL,
    )


def test_prunes_distant_intervals_within_a_task():
    points = np.arange(8192.0)[:, None]
    pairs = list(find_candidate_intervals(points, range(8192), range(8192), epsilon=2))
    assert len(pairs) == 31 and all(
        right.start in (left.start, left.stop) for left, right in pairs
    )


def test_prunes_distant_block_pairs(spark):
    blocks_df = spark.range(300).selectExpr(
        "id AS block", "concat(array(double(id)), array_repeat(0D, 7)) AS point"
    )
    expected = [
        (low, high) for low in range(300) for high in (low, low + 1) if high < 300
    ]
    assert collect_row_counts(
        _find_candidate_block_pairs(blocks_df, 300, epsilon=1.5)
    ) == Counter(expected)
