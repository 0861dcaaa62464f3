"""Tests for graph algorithms on graphs with known results."""

import random
from itertools import combinations

import numpy as np
import pytest

from starmill.operators.communities import find_communities
from starmill.operators.graphs import (
    page_rank,
    find_connected_components,
    shortest_paths,
)
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_rows
from tests.guarantees import assert_local_optimum

EDGES_SCHEMA = "source int, target int, weight long"


def test_page_rank_converges_with_cycle_and_dangling_node(spark):
    scores = dict(
        collect_rows(
            page_rank(
                make_df(
                    spark, [(1, 2, 1), (2, 1, 1), (3, 1, 3), (3, 4, 1)], EDGES_SCHEMA
                )
            )
        )
    )
    transition_matrix = np.array(
        [[0, 1, 0, 0], [1, 0, 0, 0], [0.75, 0, 0, 0.25], [0.25] * 4]
    )
    expected = np.linalg.solve(
        np.eye(4) - 0.85 * transition_matrix.T, np.full(4, 0.15 / 4)
    )
    assert [scores[node] for node in (1, 2, 3, 4)] == pytest.approx(expected, rel=1e-9)


def test_shortest_paths_follow_long_chains_and_prefer_fewer_hops(spark):
    chain = [(node, node + 1, 10) for node in range(11)]
    edges_df = make_df(
        spark, [*chain, (0, 2, 20), (0, 11, 500), (11, 0, 1), (50, 0, 1)], EDGES_SCHEMA
    )
    expected = [(0, node, 10 * node, max(node - 1, 1)) for node in range(1, 12)]
    assert_same_rows(shortest_paths(edges_df, origins=[0, 99]), expected)


def test_connected_components_of_long_chain_ring_and_isolated_node(spark):
    chain = [(node, node + 1) for node in range(140)] + [(140, 139)]
    ring = [(200 + node, 200 + (node + 1) % 37) for node in range(37)] + [(150, 220)]
    successors_df = make_df(
        spark, [*chain, *ring, (999, None)], "node int, successor int"
    )
    expected = (
        [(node, 0, 141) for node, _ in chain]
        + [(node, 150, 38) for node, _ in ring]
        + [(999, 999, 1)]
    )
    assert_same_rows(find_connected_components(successors_df), expected)


def test_planted_communities_are_recovered(spark):
    clique_edges = [
        (a, b, 5)
        for start in (0, 10, 20)
        for a, b in combinations(range(start, start + 6), 2)
    ]
    edges_df = make_df(
        spark, [*clique_edges, (0, 10, 1), (21, 11, 1), (7, 7, 100)], EDGES_SCHEMA
    )
    communities_df = find_communities(edges_df).select("node", "community")
    assert_same_rows(
        communities_df,
        [(start + offset, start) for start in (0, 10, 20) for offset in range(6)],
    )


@pytest.mark.parametrize("shape", ["ring", "random"])
def test_find_communities_reaches_local_optimum_without_community_structure(
    spark, shape
):
    if shape == "ring":
        edges = [(node, (node + 1) % 40) for node in range(40)]
    else:
        edges = random.Random(2).sample(list(combinations(range(40), 2)), 200)
    weights = np.zeros((40, 40))
    for a, b in edges:
        weights[a, b] = weights[b, a] = 1
    communities_df = find_communities(
        make_df(spark, [(a, b, 1) for a, b in edges], EDGES_SCHEMA), resolution=2
    )
    assert_local_optimum(
        collect_rows(communities_df), list(range(40)), weights, resolution=2
    )
