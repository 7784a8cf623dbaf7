"""Test graph algorithms against linear algebra solutions and graphs with known results."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from clickstrata.operators import graph
from tests.builders import table
from tests.compare import assert_rows_equal, collect_rows

EDGES_SCHEMA = "src bigint, dst bigint, weight bigint"


def test_pagerank_converges_to_fixed_point(spark):
    rng, n_nodes = random.Random(0), 30
    weights = {
        (rng.randrange(20), rng.randrange(25)): rng.randint(1, 9) for _ in range(60)
    }
    # Alongside the dangling and isolated nodes, add a rank sink, which converges slowest.
    weights |= {(0, 28): 5, (28, 29): 1, (29, 28): 1}
    adjacency = np.zeros((n_nodes, n_nodes))
    for pair, weight in weights.items():
        adjacency[pair] = weight
    out_weights = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, adjacency / np.maximum(out_weights, 1), 1 / n_nodes
    )
    expected = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * transition_matrix.T, np.full(n_nodes, 0.15 / n_nodes)
    )

    edges_df = table(
        spark, EDGES_SCHEMA, [(*pair, weight) for pair, weight in weights.items()]
    )
    actual = np.array(
        sorted(
            collect_rows(graph.pagerank(spark.range(n_nodes).toDF("node"), edges_df))
        )
    )
    assert actual[:, 1].tolist() == out_weights.ravel().tolist()
    assert actual[:, 2] == pytest.approx(expected, rel=1e-7)


def test_connected_components_on_long_chain_and_star(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(500, 600)), (2000, 2000)]
    components_df = graph.connected_components(
        table(spark, "src bigint, dst bigint", edges)
    )
    expected_star = [(node, 500) for node in [*range(501, 600), 999]]
    assert_rows_equal(
        components_df, [(node, 0) for node in range(1, 200)] + expected_star
    )


def test_communities_recover_loosely_connected_cliques(spark):
    cliques = [range(start, start + 6) for start in range(0, 24, 6)]
    clique_edges = [
        (*pair, 3) for clique in cliques for pair in combinations(clique, 2)
    ]
    bridge_edges = [(left[0], right[1], 1) for left, right in pairwise(cliques)]
    assignments = collect_rows(
        graph.communities(
            graph.to_undirected(table(spark, EDGES_SCHEMA, clique_edges + bridge_edges))
        )
    )
    communities = {
        frozenset(node for node, label in assignments if label == community_id)
        for _, community_id in assignments
    }
    assert communities == set(map(frozenset, cliques))
