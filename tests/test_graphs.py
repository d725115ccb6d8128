import random
from collections import Counter

import pytest

from tests.helpers import collect_row_counts
from tillhouse.operators.components import (
    link_by_shared_value,
    with_connected_components,
)
from tillhouse.operators.hierarchy import resolve_roots, compute_subtree_totals


@pytest.fixture(scope="module")
def parents():
    """A child-to-parent map with a long chain, a high fan-out node, cycles with subtrees, and a dangling parent id."""
    rng = random.Random(0)
    ids = iter(rng.sample(range(10_000), 1000))
    chain = [next(ids) for _ in range(70)]
    parent_by_node = dict(zip(chain, [None, *chain]))
    parent_by_node |= {next(ids): chain[3] for _ in range(100)}
    parent_by_node[next(ids)] = -1
    for length in (1, 2, 3, 8, 21):
        cycle = [next(ids) for _ in range(length)]
        parent_by_node |= dict(zip(cycle, cycle[1:] + cycle[:1]))
    for _ in range(200):
        parent_by_node[next(ids)] = rng.choice(list(parent_by_node)[-60:])
    return parent_by_node


def walk_ancestors(parents, node):
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path, node in parents


def test_resolve_roots_matches_ancestor_traversal(spark, parents):
    expected = Counter()
    for node in parents:
        path, has_cycle = walk_ancestors(parents, node)
        expected[
            (node, None, None) if has_cycle else (node, path[-1], len(path) - 1)
        ] += 1
    assert (
        collect_row_counts(
            resolve_roots(
                spark.createDataFrame(list(parents.items()), "id int, parent_id int")
            )
        )
        == expected
    )


def test_subtree_totals_count_each_node_once(spark, parents):
    values = {node: (node % 7 - 3) * 10**16 + node for node in parents}
    totals = Counter()
    for node in parents:
        for ancestor in walk_ancestors(parents, node)[0]:
            totals[ancestor] += values[node]
    nodes = spark.createDataFrame(
        [(n, p, values[n]) for n, p in parents.items()],
        "id int, parent_id int, value long",
    )
    assert collect_row_counts(compute_subtree_totals(nodes, ["value"])) == Counter(
        (n, values[n], totals[n]) for n in parents
    )


def test_connected_components_match_naive_union_find(spark):
    rng = random.Random(1)
    chain = rng.sample(range(300), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((rng.randrange(250, 600), rng.randrange(250, 600)) for _ in range(200)),
        (7, 7),
    ]
    components = {node: {node} for node in range(600)}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    actual = with_connected_components(
        spark.range(600),
        "id",
        spark.createDataFrame(edges * 2, "a long, b long"),
        "component",
    )
    assert collect_row_counts(actual) == Counter(
        (node, min(members)) for node, members in components.items()
    )


def test_link_by_shared_value_emits_one_edge_per_node_with_a_value(spark):
    nodes = spark.range(1000).selectExpr(
        "id", "IF(id < 900, 'switchboard', NULL) AS phone"
    )
    assert collect_row_counts(link_by_shared_value(nodes, "id", "phone")) == Counter(
        (node, 0) for node in range(900)
    )
