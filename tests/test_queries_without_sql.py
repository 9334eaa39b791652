"""Test built-in queries with no SQL equivalent against brute force, error bounds or held-out labels."""

import statistics
from collections import Counter, defaultdict
from math import ceil, comb, sqrt

import pytest

from tests import brute
from tests.support import read_table_rows, rows, run_sql
from trisketch.queries import edge_files, estimates, graph, sketches, streams, structure
from trisketch.queries.catalog import catalog
from trisketch.sources.tables import read_colorings


@pytest.fixture(scope="module")
def edges(small_archive):
    return brute.canonicalize_edges(read_table_rows(small_archive, "graph_edges"))


@pytest.fixture(scope="module")
def n_triangles(edges):
    return len(brute.triangles(edges))


def split_error_bound(n_triangles, n_subsets):
    return 6 * sqrt((n_subsets**2 - 1) * n_triangles) + 3 * n_subsets**2


def median_coloring_estimate(edges, colorings):
    return statistics.median(
        coloring.n_colors**2 * len(brute.single_color_triangles(edges, coloring))
        for coloring in colorings
    )


def test_split_queries_share_one_balanced_split(
    spark, small_archive, edges, n_triangles
):
    split = rows(estimates.random_edge_split(spark, small_archive))
    assert sorted(edge[1:] for edge in split) == sorted(edges)
    subsets = [
        [edge[1:] for edge in split if edge[0] == split_id] for split_id in range(4)
    ]
    assert all(
        abs(len(subset) - len(edges) / 4) <= 3 * sqrt(len(edges)) for subset in subsets
    )

    triangle_counts = [len(brute.triangles(subset)) for subset in subsets]
    estimate = 16 * sum(triangle_counts)
    assert abs(estimate - n_triangles) <= split_error_bound(n_triangles, 4)
    assert rows(estimates.approx_triangles_split(spark, small_archive)) == [(estimate,)]
    expected = [
        (split_id, len(subsets[split_id]), triangle_counts[split_id], estimate)
        for split_id in range(4)
    ]
    assert rows(estimates.triangles_per_split(spark, small_archive)) == expected

    n_rows = len(read_table_rows(small_archive, "graph_edges"))
    colorings = read_colorings(spark, small_archive, 4)
    assert rows(estimates.triangle_report(spark, small_archive)) == [
        (
            "colors",
            n_rows,
            4,
            len(colorings),
            median_coloring_estimate(edges, colorings),
        ),
        ("exact", n_rows, 1, 1, n_triangles),
        ("split", n_rows, 4, 1, estimate),
    ]


def test_accuracy_sweep(spark, small_archive, edges, n_triangles):
    sweep = rows(estimates.triangle_accuracy_sweep(spark, small_archive))
    assert [row[:2] for row in sweep] == [
        (method, size) for method in ("colors", "split") for size in (1, 2, 4, 8)
    ]
    for method, size, estimate, exact, error in sweep:
        assert (exact, error) == (
            n_triangles,
            pytest.approx(abs(estimate - exact) / exact),
        )
        if size == 1:
            assert estimate == exact
        elif method == "colors":
            assert estimate == median_coloring_estimate(
                edges, read_colorings(spark, small_archive, size)
            )
        else:
            assert estimate % size**2 == 0 and abs(
                estimate - exact
            ) <= split_error_bound(exact, size)


def test_seeded_estimates_stay_within_variance_bound(
    spark, small_archive, edges, n_triangles
):
    runs = rows(estimates.approx_triangles_seeded(spark, small_archive))
    median = statistics.median(estimate for _, estimate, _ in runs)
    assert [
        (run_id, estimate % 64, reported_median)
        for run_id, estimate, reported_median in runs
    ] == [(i, 0, median) for i in range(5)]
    n_edge_sharing_pairs = sum(
        comb(count, 2) for count in brute.edge_support(edges).values()
    )
    assert (
        abs(median - n_triangles)
        <= 4 * sqrt(63 * n_triangles + 14 * n_edge_sharing_pairs) + 128
    )


def test_triangle_estimates_job(spark, small_archive):
    edges_by_dataset = defaultdict(list)
    for dataset, *edge in rows(run_sql(edge_files.EDGE_LIST_SCAN_SQL, small_archive)):
        edges_by_dataset[dataset].append(edge)
    colorings = read_colorings(spark, small_archive, 4)
    report = rows(edge_files.triangle_estimates_job(spark, small_archive))
    assert [row[0] for row in report] == sorted(
        {dataset for _, dataset, _ in read_table_rows(small_archive, "edge_lines")}
    )
    for dataset, *metrics, split_estimate in report:
        assert metrics == [
            len(edges_by_dataset[dataset]),
            4,
            len(colorings),
            median_coloring_estimate(edges_by_dataset[dataset], colorings),
        ]
        exact = len(brute.triangles(edges_by_dataset[dataset]))
        assert (
            split_estimate % 16 == 0
            and split_estimate <= 16 * exact
            and abs(split_estimate - exact) <= split_error_bound(exact, 4)
        )


def test_adjacency_chunks_partition_neighbor_sets(
    spark, small_archive, edges, as_if_huge
):
    chunks = rows(graph.adjacency_chunks(spark, small_archive))
    actual = sorted(
        (vertex, neighbor) for vertex, _, _, chunk in chunks for neighbor in chunk
    )
    assert actual == sorted([*edges, *(edge[::-1] for edge in edges)])
    assert (
        max(len(chunk[3]) for chunk in chunks)
        < 80
        < max(map(len, brute.neighbors(edges).values()))
    )


def test_average_clustering_is_within_tolerance(spark, small_archive, edges):
    exact = brute.clustering_coefficients(edges)
    expected = (len(exact), pytest.approx(statistics.mean(exact.values()), abs=0.01))
    assert rows(structure.approx_avg_clustering(spark, small_archive)) == [expected]


def test_two_core(spark, small_archive, edges):
    assert rows(structure.two_core_edges(spark, small_archive)) == sorted(
        brute.two_core(edges)
    )


def test_k_truss(spark, small_archive, edges):
    assert rows(structure.k_truss(spark, small_archive)) == sorted(
        (*e, n) for e, n in brute.k_truss(edges, 4).items()
    )


def test_truss_numbers(spark, small_archive, edges):
    expected = sorted((*edge, k) for edge, k in brute.truss_numbers(edges).items())
    assert rows(structure.truss_numbers(spark, small_archive)) == expected


def test_communities(spark, small_archive, edges):
    expected = sorted(
        (*edge, *min(group), len(group))
        for group in brute.communities(edges)
        for edge in group
    )
    assert rows(structure.triangle_communities(spark, small_archive)) == expected


def check_held_out(scores, labels, baseline):
    held_out = {key: score for key, is_held_out, score in scores if is_held_out}
    assert all(0 <= score <= 1 for _, _, score in scores)
    assert (
        held_out.keys() <= labels.keys() and 0.15 < len(held_out) / len(labels) < 0.25
    )
    auc = brute.area_under_curve(
        [(score, labels[key]) for key, score in held_out.items()]
    )
    assert (
        auc
        >= brute.area_under_curve([(baseline(key), labels[key]) for key in held_out])
        - 0.05
    )
    positive_rate = statistics.mean(labels[key] for key in held_out)
    assert statistics.mean(held_out.values()) == pytest.approx(positive_rate, abs=0.1)


def test_link_prediction_held_out_auc_is_comparable_to_common_neighbors_baseline(
    spark, medium_archive
):
    neighbors = brute.neighbors(read_table_rows(medium_archive, "graph_edges"))
    valid_rows = [
        row
        for row in read_table_rows(medium_archive, "vertex_pairs")
        if brute.canonicalize_edges([row[1:3]])
    ]
    pairs = {pair_id: frozenset((u, v)) for pair_id, u, v, _ in valid_rows}
    labels = {
        pair_id: linked for pair_id, _, _, linked in valid_rows if linked is not None
    }
    scores = rows(structure.link_prediction(spark, medium_archive))
    assert [row[0] for row in scores] == sorted(pairs)
    check_held_out(
        scores,
        labels,
        lambda pair_id: len(
            set.intersection(*(neighbors[vertex] for vertex in pairs[pair_id]))
        ),
    )
    predictions = {
        (pairs[pair_id], held_out, score)
        for pair_id, held_out, score in scores
        if pair_id in labels
    }
    assert len(predictions) == len({pairs[pair_id] for pair_id in labels})


def test_fake_vertex_held_out_auc_is_comparable_to_low_clustering_baseline(
    spark, medium_archive
):
    coefficients = brute.clustering_coefficients(
        read_table_rows(medium_archive, "graph_edges")
    )
    raw_labels = dict(read_table_rows(medium_archive, "vertex_labels"))
    scores = rows(structure.fake_vertex_scores(spark, medium_archive))
    assert [row[0] for row in scores] == sorted(coefficients.keys() | raw_labels.keys())
    labels = {
        vertex: is_fake for vertex, is_fake in raw_labels.items() if is_fake is not None
    }
    check_held_out(scores, labels, lambda vertex: -coefficients.get(vertex, 0))


def item_counts(archive):
    return Counter(
        item
        for item, _, _ in read_table_rows(archive, "stream_items")
        if item is not None
    )


def test_wide_sketch_errors_are_bounded_by_tail_norm(spark, medium_archive):
    freq = item_counts(medium_archive)
    bound = 4 * sqrt(sum(count**2 for count in sorted(freq.values())[:-100]) / 4096)
    results = rows(sketches.wide_sketch_estimates(spark, medium_archive))
    assert [row[:2] for row in results] == sorted(
        read_table_rows(medium_archive, "probe_items")
    )
    assert all((item is None) == (estimate is None) for _, item, estimate in results)
    distinct_estimates = {
        (item, estimate) for _, item, estimate in results if item is not None
    }
    for is_frequent in (True, False):
        errors = [
            abs(estimate - freq[item])
            for item, estimate in distinct_estimates
            if (freq[item] > bound) == is_frequent
        ]
        assert sum(error > bound for error in errors) <= ceil(len(errors) / 100)


def test_heavy_hitters(spark, medium_archive):
    freq = item_counts(medium_archive)
    n = freq.total()
    heavy_hitters = dict(rows(streams.stream_heavy_hitters(spark, medium_archive)))
    assert {
        item for item, count in freq.items() if count >= n / 200
    } <= heavy_hitters.keys()
    assert all(
        freq[item] >= n / 400 and abs(estimate - freq[item]) <= n / 1000
        for item, estimate in heavy_hitters.items()
    )


@pytest.mark.parametrize("archive", ["medium_archive", "awkward_archive"])
def test_distinct_estimates(spark, archive, request):
    archive = request.getfixturevalue(archive)
    exact = rows(
        run_sql(
            "SELECT port, count(item), count(DISTINCT item) FROM stream_items GROUP BY port",
            archive,
        )
    )
    expected = [
        (port, n, pytest.approx(n_distinct, abs=ceil(n_distinct / 20)))
        for port, n, n_distinct in exact
    ]
    assert rows(streams.stream_distinct_estimate(spark, archive)) == expected


EXPECTED_ON_EMPTY_TABLES = {
    "approx_avg_clustering": [(0, None)],
    "approx_triangles_split": [(0,)],
    "approx_triangles_seeded": [(run_id, 0, 0) for run_id in range(5)],
    "triangles_per_split": [(split_id, 0, 0, 0) for split_id in range(4)],
    "triangle_report": [
        ("colors", 0, 4, 4, 0),
        ("exact", 0, 1, 1, 0),
        ("split", 0, 4, 1, 0),
    ],
    "triangle_accuracy_sweep": [
        (method, size, 0, 0, None)
        for method in ("colors", "split")
        for size in (1, 2, 4, 8)
    ],
}


@pytest.mark.parametrize(
    "name", [name for name, query in catalog().items() if not query.sql]
)
def test_queries_handle_empty_tables(spark, name, empty_archive):
    assert rows(
        catalog()[name].run(spark, empty_archive)
    ) == EXPECTED_ON_EMPTY_TABLES.get(name, [])
