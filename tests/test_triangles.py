"""Tests for exact triangle counts and estimators, using graphs small enough to verify by hand or by brute force."""

from dataclasses import dataclass
from itertools import combinations
from math import ceil, isqrt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute, support
from tests.support import MAX, MIN, frame, rows
from trisketch.functions.hashing import ModularHash
from trisketch.functions.sampling import (
    Coloring,
    EdgeSplit,
    colorings_from_coefficients,
    draw_colorings,
)
from trisketch.operators import colors, estimators
from trisketch.operators.graph import adjacency_chunks, deduplicate_edges
from trisketch.operators.triangles import count_triangles, list_triangles, triangle_fans
from trisketch.plans.joins import ROWS_PER_KEY_CONF
from trisketch.sources.tables import read_table

GROUPED_EDGES_SCHEMA = "graph string, src bigint, dst bigint"
PARITY_COLORING = Coloring(ModularHash(1, 0), 2)
COMPLETE_GRAPH = list(combinations(range(6), 2))


def make_wheel_graph(hub, size):
    return [(hub, i) for i in range(1, size + 1)] + [
        (i, i % size + 1) for i in range(1, size + 1)
    ]


def test_graphs_with_known_counts(spark, either_plan):
    graphs = {
        "bow tie": [(1, 2), (2, 3), (1, 3), (3, 4), (4, 5), (3, 5)],
        "complete": COMPLETE_GRAPH,
        "dirty": [(1, 2), (2, 1), (1, 2), (2, 3), (1, 3), (3, 3), (None, 1)],
        "extreme ids": [(MIN, 0), (0, MAX), (MAX, MIN)],
        "square": [(1, 2), (2, 3), (3, 4), (4, 1)],
        "wheel": make_wheel_graph(0, 300),
        None: COMPLETE_GRAPH,
    }
    edges_df = frame(
        spark,
        [(name, *edge) for name, edges in graphs.items() for edge in edges],
        GROUPED_EDGES_SCHEMA,
    )
    expected = [
        ("bow tie", 2),
        ("complete", 20),
        ("dirty", 1),
        ("extreme ids", 1),
        ("wheel", 300),
    ]
    assert rows(count_triangles(edges_df, ["graph"])) == expected


def test_list_triangles_matches_brute_force(spark, either_plan):
    edges = brute.make_edge_case_graph(seed=5, size=200)
    assert rows(list_triangles(frame(spark, edges))) == sorted(brute.triangles(edges))


@pytest.mark.parametrize("rows_per_key", ["200", "25000"])
def test_degree_table_too_large_to_broadcast_with_and_without_skew(spark, rows_per_key):
    edges = brute.make_edge_case_graph(size=600) + [
        (u, v) for u in range(25) for v in range(u % 4, 400, 4)
    ]
    with support.settings(
        spark, {**support.LARGE_INPUT_CONF, ROWS_PER_KEY_CONF: rows_per_key}
    ):
        assert rows(list_triangles(frame(spark, edges))) == sorted(
            brute.triangles(edges)
        )


VERTEX = st.sampled_from([None, MIN, -1, 0, 1, 2, 3, 8191, MAX])


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.tuples(VERTEX, VERTEX), min_size=8, max_size=40),
        min_size=15,
        max_size=20,
    )
)
def test_list_triangles_on_random_graphs(spark, graphs):
    edges_df = frame(
        spark,
        [(str(i), *edge) for i, edges in enumerate(graphs) for edge in edges],
        GROUPED_EDGES_SCHEMA,
    )
    expected = [
        (str(i), *triangle)
        for i, edges in enumerate(graphs)
        for triangle in brute.triangles(edges)
    ]
    assert rows(list_triangles(edges_df, ["graph"])) == sorted(expected)


def test_low_id_hubs_do_not_build_adjacency_lists(spark, either_plan):
    edges = make_wheel_graph(-1, 3000) + make_wheel_graph(0, 3000) + [(-1, 0)]
    stats_df = triangle_fans(frame(spark, edges)).agg(
        F.min("first"), F.max(F.size("thirds")), F.sum(F.size("thirds"))
    )
    min_vertex, max_fan_size, n_triangles = stats_df.first()
    assert (
        min_vertex > 0 and max_fan_size <= isqrt(2 * len(edges)) and n_triangles == 9000
    )


def test_dense_core_block_search_matches_brute_force(spark, either_plan, monkeypatch):
    monkeypatch.setattr("trisketch.operators.triangles.DENSE_DEGREE", 64)
    core = [(u, v) for u, v in combinations(range(1000, 1130), 2) if u * v % 7]
    edges = [
        *core,
        *brute.make_edge_case_graph(),
        *((u, 1000 + 3 * u + step) for u in range(20) for step in (0, 1, 2)),
    ]
    expected = sorted(brute.triangles(edges))
    split = EdgeSplit(2)
    assert rows(list_triangles(frame(spark, edges))) == expected
    sampled = rows(estimators.sample_edges(frame(spark, edges), split))
    n_sampled_triangles = sum(
        len(brute.triangles([row[1:] for row in sampled if row[0] == subset]))
        for subset in (0, 1)
    )
    estimates = estimators.sample_estimates(
        frame(spark, edges), [split, *draw_colorings(1, 1)]
    )
    assert rows(estimates) == [([4 * n_sampled_triangles, len(expected)],)]


def test_adjacency_chunks_are_deduplicated_and_bounded_beyond_hot_key_limit(
    spark, either_plan, monkeypatch
):
    monkeypatch.setattr("trisketch.plans.joins.MAX_HOT_KEYS", 2)
    monkeypatch.setattr("trisketch.plans.joins.MAX_SLICES", 2)
    edges = [
        (-hub, leaf)
        for hub, size in enumerate((50, 51, 100, 170, 260), 1)
        for leaf in range(size)
    ]
    expected = [
        (
            vertex,
            start // 50,
            ceil(len(neighbors) / 50),
            sorted(neighbors)[start : start + 50],
        )
        for vertex, neighbors in brute.neighbors(edges).items()
        for start in range(0, len(neighbors), 50)
    ]
    for input_edges in (edges, [edge[::-1] for edge in edges] * 20 + edges):
        assert rows(adjacency_chunks(frame(spark, input_edges), 50)) == sorted(expected)


def test_complete_graph_coloring(spark):
    graph = frame(spark, COMPLETE_GRAPH)
    assert rows(estimators.subset_counts(graph, PARITY_COLORING)) == [
        (0, 3, 1, 8),
        (1, 3, 1, 8),
    ]
    assert rows(colors.triplet_triangles(graph, PARITY_COLORING)) == [
        (0, 0, 0, 1),
        (0, 0, 1, 9),
        (0, 1, 1, 9),
        (1, 1, 1, 1),
    ]
    assert colors.triplet_edges(graph, PARITY_COLORING).count() == 30


def test_each_triangle_appears_in_its_color_triplet_subgraph(spark):
    edges, (coloring,) = brute.make_edge_case_graph(), draw_colorings(3, 1)
    triangles = rows(
        list_triangles(
            colors.triplet_edges(frame(spark, edges), coloring), colors.TRIPLET_COLUMNS
        )
    )
    matched = [
        row[3:]
        for row in triangles
        if list(row[:3])
        == sorted(brute.modular_hash(coloring.hash, v, 3) for v in row[3:])
    ]
    assert sorted(matched) == sorted(brute.triangles(edges))


def test_estimate_is_exact_with_single_color_or_subset(spark):
    edges = brute.make_edge_case_graph()
    estimates = estimators.sample_estimates(
        frame(spark, edges), [*draw_colorings(1, 2), EdgeSplit(1)]
    )
    assert rows(estimates) == [([len(brute.triangles(edges))] * 3,)]


def test_estimates_many_runs_in_single_query(spark):
    edges = brute.make_edge_case_graph()
    runs = draw_colorings(3, 60)
    expected = [9 * len(brute.single_color_triangles(edges, run)) for run in runs]
    assert rows(estimators.sample_estimates(frame(spark, edges), runs)) == [(expected,)]


def test_median_includes_runs_without_triangles(spark):
    runs = colorings_from_coefficients([(0, 1, 0), (1, 4096, 0)], 2)
    assert rows(
        estimators.run_estimates(frame(spark, [(0, 2), (2, 4), (0, 4)]), runs)
    ) == [(0, 4, 2.0), (1, 0, 2.0)]


def test_edge_split_depends_on_seed_but_not_order_or_partitioning(spark):
    edges = brute.make_edge_case_graph()
    reordered_df = frame(spark, [edge[::-1] for edge in reversed(edges)]).repartition(5)
    split = rows(estimators.sample_edges(frame(spark, edges), EdgeSplit(4, seed=1)))
    assert split == rows(estimators.sample_edges(reordered_df, EdgeSplit(4, seed=1)))
    assert split != rows(estimators.sample_edges(reordered_df, EdgeSplit(4, seed=2)))


def test_seeded_colorings_are_unbiased_for_ids_congruent_mod_prime(spark):
    cliques = [
        range(8191 * start, 8191 * (start + 5), 8191) for start in range(0, 1500, 5)
    ]
    graph = frame(
        spark, [edge for clique in cliques for edge in combinations(clique, 2)]
    )
    assert rows(estimators.median_estimate(graph, draw_colorings(2, 5))) == [
        (4 * 3000,)
    ]
    seeded_estimate = estimators.median_estimate(
        graph, draw_colorings(2, 5, prime=None)
    )
    assert rows(seeded_estimate) == [(pytest.approx(3000, rel=0.1),)]


@dataclass
class Md5Split:
    """A custom edge sampler that is reproducible in any system that supports MD5."""

    n_subsets: int

    def subset(self, src, dst):
        hex_prefix = F.substring(F.md5(F.concat_ws(":", F.lit(42), src, dst)), 1, 8)
        return (F.conv(hex_prefix, 16, 10).cast("long") % self.n_subsets).cast("int")


def test_copurchase_graph_estimates_match_known_values(spark, small_archive):
    lineitem_df = read_table(spark, small_archive, "lineitem")
    graph = deduplicate_edges(
        lineitem_df.toDF("order", "src").join(lineitem_df.toDF("order", "dst"), "order")
    )
    runs = colorings_from_coefficients(
        [
            (0, 1237, 4099),
            (1, 5003, 17),
            (2, 2741, 6007),
            (3, 7151, 313),
            (4, 389, 2953),
        ],
        4,
    )
    estimates = estimators.sample_estimates(graph, [*runs, Md5Split(4), EdgeSplit(1)])
    assert rows(estimates) == [
        ([122_528, 118_832, 212_640, 120_704, 120_400, 128_576, 125_968],)
    ]
