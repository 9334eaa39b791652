"""Test large-graph plans for correctness against brute force and for bounded intermediate data size."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests import brute
from tests.support import MAX, MIN, frame, rows, settings
from tests.test_structure import BASKETS_SCHEMA, triangulated_tube
from trisketch.functions.arrays import pack, unpack
from trisketch.operators import truss
from trisketch.operators.baskets import cooccurrence_profile
from trisketch.operators.neighbors import PairNeighborhoods
from trisketch.operators.tiles import count_by_tiles
from trisketch.plans import joins


def make_skewed_graph() -> list[tuple]:
    """Build a graph with a dense core, a triangulated tube that triggers cascading peeling, and two hubs.

    The edge between the hubs has more triangles than fit in one partition.
    """
    rng = random.Random(0)
    core_edges = [
        edge for edge in combinations(range(5000, 5024), 2) if rng.random() < 0.7
    ]
    hub_edges = [
        (6000, 6001),
        *((hub, leaf) for hub in (6000, 6001) for leaf in range(5019, 5500)),
    ]
    tube_edges = [(src - 5000, dst - 5000) for src, dst in triangulated_tube(5)]
    return [*brute.make_edge_case_graph(seed=2), *core_edges, *hub_edges, *tube_edges]


@pytest.mark.parametrize("values", [[], [0], [255, 256], [MIN, -1, 0, MAX]])
def test_pack_unpack_round_trip(values):
    assert unpack(pack(np.array(values, np.int64))).tolist() == values


def test_truss_decomposition_does_not_materialize_all_triangles(
    spark, as_if_huge, rows_written
):
    edges = [*make_skewed_graph(), *combinations(range(7000, 7030), 2)]
    expected = sorted((*edge, k) for edge, k in brute.truss_numbers(edges).items())
    assert rows(truss.truss_decomposition(frame(spark, edges))) == expected
    assert max(rows_written) < len(brute.triangles(edges))


@pytest.mark.parametrize("k", [4, 9])
def test_k_truss_does_not_materialize_all_triangles(spark, as_if_huge, rows_written, k):
    edges = [*make_skewed_graph(), *combinations(range(7000, 7030), 2)]
    expected = sorted((*edge, count) for edge, count in brute.k_truss(edges, k).items())
    assert rows(truss.k_truss_edges(frame(spark, edges), k)) == expected
    assert max(rows_written) < len(brute.triangles(edges))


def test_truss_decomposition_handles_edges_shared_across_partitions(spark):
    rng = random.Random(1)
    edges = [edge for edge in combinations(range(14), 2) if rng.random() < 0.75]
    edges += [
        (hub, leaf)
        for hub in range(20, 24)
        for leaf in range(30, 45)
        if (hub + leaf) % 7
    ]
    edges += combinations(range(20, 24), 2)
    expected = sorted((*edge, k) for edge, k in brute.truss_numbers(edges).items())
    with settings(spark, {joins.ROWS_PER_KEY_CONF: "1"}):
        assert rows(truss.truss_decomposition(frame(spark, edges))) == expected


@pytest.mark.parametrize("n_colors", [1, 2, 5])
def test_tiles_count_every_triangle_once(spark, n_colors):
    edges = make_skewed_graph()
    assert rows(count_by_tiles(frame(spark, edges), n_colors)) == [
        (len(brute.triangles(edges)),)
    ]


def test_high_degree_items_avoid_per_edge_adjacency_list_intersection(spark):
    rng = random.Random(0)
    baskets = [rng.sample(range(200), 5) for _ in range(600)]
    edges = brute.canonicalize_edges(
        pair for items in baskets for pair in combinations(items, 2)
    )
    baskets_df = frame(
        spark,
        [
            (basket_id, item)
            for basket_id, items in enumerate(baskets)
            for item in items
        ],
        BASKETS_SCHEMA,
    )
    profile_df = cooccurrence_profile(baskets_df, "basket", "item")
    assert rows(profile_df) == [(200, len(edges), len(brute.triangles(edges)))]
    assert (
        "array_intersect"
        not in profile_df._jdf.queryExecution().executedPlan().toString()
    )


def test_communities_do_not_materialize_link_per_triangle(
    spark, as_if_huge, rows_written
):
    edges = [*make_skewed_graph(), *combinations(range(7000, 7040), 2)]
    expected = sorted(
        (*edge, *min(community), len(community))
        for community in brute.communities(edges)
        for edge in community
    )
    assert rows(truss.communities(frame(spark, edges))) == expected
    assert max(rows_written) < len(brute.triangles(edges)) / 2


def test_pair_neighborhoods_do_not_materialize_all_hub_edges(
    spark, either_plan, rows_written
):
    edges = [*((0, leaf) for leaf in range(1, 3000)), (1, 2), (2, 1), (2, 3), (5, 6)]
    neighborhoods = PairNeighborhoods(
        frame(spark, edges), frame(spark, [(2, 0), (0, 9)])
    )
    assert rows(neighborhoods.triangles()) == [(0, 1, 2), (0, 2, 3)]
    assert max(rows_written) < 500
