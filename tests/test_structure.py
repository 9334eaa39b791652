"""Test cores, trusses, communities, baskets and models on edge-case graphs, using both execution plans."""

import random
import statistics
from collections import defaultdict
from itertools import combinations, pairwise
from math import comb

import numpy as np
import pytest

from tests import brute
from tests.support import frame, rows
from trisketch.operators import clustering, components, cores, learning, truss
from trisketch.operators.baskets import cooccurrence_profile
from trisketch.operators.neighbors import PairNeighborhoods

GRAPH = brute.make_edge_case_graph(seed=2)
BASKETS_SCHEMA = "basket bigint, item bigint"


def test_connected_components_on_long_path_star_and_disjoint_subgraphs(
    spark, either_plan
):
    edges = [
        *pairwise(range(1000, 1200)),
        *((2000, 2001 + i) for i in range(200)),
        *GRAPH,
    ]
    vertices_by_component = defaultdict(set)
    for vertex, component in rows(
        components.connected_components(frame(spark, edges)).frame
    ):
        vertices_by_component[component].add(vertex)
    assert set(map(frozenset, vertices_by_component.values())) == brute.components(
        edges
    )


def test_star_graphs_contract_in_one_pass(spark, monkeypatch):
    passes = []
    merge_targets = components._merge_targets

    def spy_merge_targets(edges_df, seed):
        passes.append(seed)
        return merge_targets(edges_df, seed)

    monkeypatch.setattr(components, "_merge_targets", spy_merge_targets)
    labels_df = components.connected_components(
        frame(spark, [(-1 - leaf % 20, leaf) for leaf in range(2000)])
    ).frame
    assert labels_df.select("component").distinct().count() == 20 and len(passes) == 1


def test_two_core_prunes_deep_trees_but_keeps_paths_between_cycles(spark, either_plan):
    tail = [1, *range(1000, 1150)]
    branch = [1100, *range(2000, 2030)]
    bridge = [2, *range(3000, 3040), 700]
    edges = [
        *GRAPH,
        *pairwise(tail),
        *pairwise(branch),
        *pairwise(bridge),
        *pairwise(range(4000, 4041)),
    ]
    assert rows(cores.two_core(frame(spark, edges))) == sorted(brute.two_core(edges))


@pytest.mark.parametrize("k", [2, 3, 5, 30])
def test_k_truss(spark, k):
    expected = sorted((*edge, count) for edge, count in brute.k_truss(GRAPH, k).items())
    assert rows(truss.k_truss_edges(frame(spark, GRAPH), k)) == expected


def test_truss_numbers(spark, either_plan):
    expected = sorted((*edge, k) for edge, k in brute.truss_numbers(GRAPH).items())
    assert rows(truss.truss_decomposition(frame(spark, GRAPH))) == expected


def test_k_truss_prunes_open_mesh_but_keeps_closed_mesh(spark):
    def make_mesh(offset, closed):
        grid_edges = [
            ((x, y), (x + dx, y + dy))
            for x in range(6)
            for y in range(6)
            for dx, dy in ((1, 0), (0, 1), (1, 1))
        ]
        return [
            tuple(offset + x % 6 * 6 + y % 6 for x, y in edge)
            for edge in grid_edges
            if closed or max(edge[1]) < 6
        ]

    truss_edges = rows(
        truss.k_truss_edges(
            frame(spark, make_mesh(0, closed=False) + make_mesh(100, closed=True)), 4
        )
    )
    assert truss_edges == sorted(
        (*edge, 2) for edge in brute.canonicalize_edges(make_mesh(100, closed=True))
    )


def triangulated_tube(n_rings: int) -> list[tuple[int, int]]:
    grid_edges = [
        ((x, y), (x + dx, y + dy))
        for x in range(n_rings)
        for y in range(5)
        for dx, dy in ((1, 0), (0, 1), (1, 1))
    ]
    return [
        tuple(-1 - x * 5 - y % 5 for x, y in edge)
        for edge in grid_edges
        if edge[1][0] < n_rings
    ]


def test_late_truss_passes_scan_only_unconverged_triangles(spark, monkeypatch):
    tube = triangulated_tube(12)
    cliques = [
        edge
        for start in range(0, 400, 20)
        for edge in combinations(range(start, start + 20), 2)
    ]
    scanned_counts, apply_caps = [], truss._apply_caps

    def spy_apply_caps(triangles_df, *args):
        scanned_counts.append(triangles_df.count())
        return apply_caps(triangles_df, *args)

    monkeypatch.setattr(truss, "_apply_caps", spy_apply_caps)
    truss_edges = rows(truss.k_truss_edges(frame(spark, [*tube, *cliques, (-1, 0)]), 4))
    assert truss_edges == [(*edge, 18) for edge in cliques]
    late_pass_counts = scanned_counts[truss.WASTEFUL_PASSES :]
    assert (
        scanned_counts[0] > 20_000
        and late_pass_counts
        and max(late_pass_counts) <= len(brute.triangles(tube))
    )


def test_skipping_converged_triangles_preserves_truss_numbers(spark, monkeypatch):
    monkeypatch.setattr(truss, "WASTEFUL_PASSES", 1)
    monkeypatch.setattr(truss, "_TRIANGLES_PER_CHANGE", 0)
    expected = sorted((*edge, k) for edge, k in brute.truss_numbers(GRAPH).items())
    assert rows(truss.truss_decomposition(frame(spark, GRAPH))) == expected


@pytest.mark.parametrize("wasteful_passes", [1, 100])
def test_chained_steps_preserve_truss_numbers(spark, monkeypatch, wasteful_passes):
    monkeypatch.setattr(truss, "LONG_CASCADE", 0)
    monkeypatch.setattr(truss, "WASTEFUL_PASSES", wasteful_passes)
    monkeypatch.setattr(truss, "_TRIANGLES_PER_CHANGE", 0)
    edges = [*GRAPH, *((src - 5000, dst - 5000) for src, dst in triangulated_tube(6))]
    expected = sorted((*edge, k) for edge, k in brute.truss_numbers(edges).items())
    assert rows(truss.truss_decomposition(frame(spark, edges))) == expected


def test_communities(spark, either_plan):
    edges = [*GRAPH, (700, 703), (700, 704), (703, 704)]
    expected = sorted(
        (*edge, *min(group), len(group))
        for group in brute.communities(edges)
        for edge in group
    )
    assert rows(truss.communities(frame(spark, edges))) == expected


def test_triangles_containing_selected_edges(spark, either_plan):
    selected_edges = sorted(brute.canonicalize_edges(GRAPH))[::3]
    expected = sorted(
        t
        for t in brute.triangles(GRAPH)
        if set(combinations(t, 2)) & set(selected_edges)
    )
    assert (
        rows(
            PairNeighborhoods(
                frame(spark, GRAPH), frame(spark, selected_edges)
            ).triangles()
        )
        == expected
    )


def test_average_clustering_when_only_some_vertices_are_sampled(spark, either_plan):
    edges = brute.make_edge_case_graph(size=3000)
    exact = brute.clustering_coefficients(edges)
    estimate = rows(
        clustering.sampled_average_clustering(frame(spark, edges), tolerance=0.08)
    )
    assert estimate == [
        (len(exact), pytest.approx(statistics.mean(exact.values()), abs=0.08))
    ]
    assert estimate == rows(
        clustering.sampled_average_clustering(frame(spark, edges[::-1]), tolerance=0.08)
    )


@pytest.mark.parametrize("small_basket", [2, 6])
def test_cooccurrence_profile_with_overlapping_large_and_small_baskets(
    spark, small_basket
):
    rng = random.Random(small_basket)
    baskets = [
        rng.sample(range(60), rng.choice([1, 2, 2, 2, 3, 5, 12])) for _ in range(45)
    ]
    baskets += [
        range(50, 70),
        range(65, 80),
        [*range(75, 85), *range(60, 63)],
        [90] * 9,
        [64, 84],
        [63, 84],
        [84, 99],
    ]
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
    expected = (len(brute.neighbors(edges)), len(edges), len(brute.triangles(edges)))
    assert rows(cooccurrence_profile(baskets_df, "basket", "item", small_basket)) == [
        expected
    ]


def test_irregular_large_baskets_do_not_materialize_triangles(spark, rows_written):
    membership = np.random.default_rng(0).random((16, 480)) < 0.6
    adjacency = (membership.T.astype(float) @ membership > 0) & ~np.eye(480, dtype=bool)
    n_triangles = round(
        np.trace(np.linalg.matrix_power(adjacency.astype(float), 3)) / 6
    )
    assert membership.sum(axis=1).min() > 256
    profile_df = cooccurrence_profile(
        frame(spark, np.argwhere(membership).tolist(), BASKETS_SCHEMA), "basket", "item"
    )
    assert rows(profile_df) == [
        (adjacency.any(axis=0).sum(), adjacency.sum() // 2, n_triangles)
    ]
    assert max(rows_written) <= adjacency.sum() // 2 + 480


def test_large_basket_is_counted_without_enumerating_pairs(spark):
    size = 200_000
    large_basket_df = spark.range(size).selectExpr("0L AS basket", "id AS item")
    baskets_df = large_basket_df.union(
        frame(spark, [(1, -1), (1, 5), (2, -1), (2, 6)], BASKETS_SCHEMA)
    )
    assert rows(cooccurrence_profile(baskets_df, "basket", "item")) == [
        (size + 1, comb(size, 2) + 2, comb(size, 3) + 1)
    ]


def test_pair_scores_ignore_held_out_labels_and_endpoint_order(spark):
    rng = random.Random(0)
    schema = "id bigint, src bigint, dst bigint, linked boolean"
    pairs = [
        (i, *rng.sample(range(-5, 60), 2), rng.choice([True, False, None]))
        for i in range(300)
    ]

    def compute_scores(data):
        result = learning.score_pairs(
            frame(spark, GRAPH), frame(spark, data, schema), "linked"
        )
        return rows(result.scores.select("id", "held_out", "score"))

    baseline = compute_scores(pairs)
    assert any(held_out for _, held_out, _ in baseline)
    assert baseline == compute_scores(
        [
            (i, v, u, not linked if baseline[i][1] else linked)
            for i, u, v, linked in pairs
        ]
    )


def test_single_class_labels_yield_smoothed_base_rate(spark):
    labels_df = frame(
        spark, [(vertex, False) for vertex in range(50)], "vertex bigint, fake boolean"
    )
    scored = rows(
        learning.score_vertices(
            frame(spark, [(1, 2)]), labels_df, "fake"
        ).scores.select("held_out", "score")
    )
    n_training = sum(not held_out for held_out, _ in scored)
    assert {score for _, score in scored} == {round(1 / (n_training + 2), 6)}


def test_auc_counts_ties_as_half(spark):
    scored = [
        (0.1, False),
        (0.5, False),
        (0.5, True),
        (0.5, True),
        (0.7, False),
        (0.9, True),
    ]
    (metrics,) = rows(
        learning.evaluate_scores(
            frame(spark, scored, "score double, label boolean"), "label"
        )
    )
    assert metrics == pytest.approx(
        (6, 3, brute.area_under_curve(scored), 3.2 / 6, 0.5)
    )
