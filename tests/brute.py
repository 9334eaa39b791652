"""Brute-force reference implementations for testing the Spark operators."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

from tests.support import MAX, MIN


def canonicalize_edges(edges):
    return {(min(u, v), max(u, v)) for u, v in edges if None not in (u, v) and u != v}


def neighbors(edges):
    adjacency = defaultdict(set)
    for edge in canonicalize_edges(edges):
        for src, dst in (edge, edge[::-1]):
            adjacency[src].add(dst)
    return adjacency


def edge_support(edges):
    adjacency = neighbors(edges)
    return {
        (u, v): len(adjacency[u] & adjacency[v]) for u, v in canonicalize_edges(edges)
    }


def triangles(edges):
    adjacency = neighbors(edges)
    return {
        tuple(sorted((u, v, w)))
        for u, v in canonicalize_edges(edges)
        for w in adjacency[u] & adjacency[v]
    }


def clustering_coefficients(edges):
    triangle_counts = Counter(
        vertex for triangle in triangles(edges) for vertex in triangle
    )
    return {
        v: triangle_counts[v] and 2 * triangle_counts[v] / (len(nbrs) * (len(nbrs) - 1))
        for v, nbrs in neighbors(edges).items()
    }


def two_core(edges):
    core_edges = canonicalize_edges(edges)
    while True:
        adjacency = neighbors(core_edges)
        remaining_edges = {
            (u, v)
            for u, v in core_edges
            if len(adjacency[u]) > 1 and len(adjacency[v]) > 1
        }
        if remaining_edges == core_edges:
            return core_edges
        core_edges = remaining_edges


def k_truss(edges, k):
    support = edge_support(edges)
    while any(count < k - 2 for count in support.values()):
        support = edge_support(
            [edge for edge, count in support.items() if count >= k - 2]
        )
    return support


def truss_numbers(edges):
    trussness, k = {}, 2
    while edges := k_truss(edges, k):
        trussness.update(dict.fromkeys(edges, k))
        k += 1
    return trussness


def components(edges):
    adjacency = neighbors(edges)
    all_components = []
    visited = set()
    for start in adjacency:
        component, frontier = set(), {start} - visited
        while frontier:
            component |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - component
        if component:
            visited |= component
            all_components.append(frozenset(component))
    return set(all_components)


def communities(edges):
    return components(
        [
            edge_pair
            for triangle in triangles(edges)
            for edge_pair in combinations(combinations(triangle, 2), 2)
        ]
    )


def modular_hash(hash_params, value, n_buckets):
    return (hash_params.a * value + hash_params.b) % hash_params.prime % n_buckets


def single_color_triangles(edges, coloring):
    return [
        t
        for t in triangles(edges)
        if len({modular_hash(coloring.hash, v, coloring.n_colors) for v in t}) == 1
    ]


def sketch_estimates(spec, items, query_items):
    def get_cell(row, item):
        return row.row_id, modular_hash(row.bucket_hash, item, spec.width)

    def get_sign(row, item):
        return (-1, 1)[modular_hash(row.sign_hash, item, 2)]

    def estimate_count(row, item):
        return sum(
            get_sign(row, item) * get_sign(row, other)
            for other in items
            if get_cell(row, other) == get_cell(row, item)
        )

    return {
        item: statistics.median(estimate_count(row, item) for row in spec.rows)
        for item in query_items
    }


def area_under_curve(scores_and_labels):
    positives, negatives = (
        [score for score, label in scores_and_labels if label is target]
        for target in (True, False)
    )
    return sum((a > b) + (a == b) / 2 for a in positives for b in negatives) / (
        len(positives) * len(negatives)
    )


def make_edge_case_graph(seed=0, size=110):
    """Build a graph with dense clusters, hubs with extreme ids, paths and disconnected components.

    The edge list also includes duplicates, self-loops and null endpoints.
    """
    rng = random.Random(seed)
    vertices = [*range(-20, size - 23), 8191, 2 * 8191, 2**31]
    edges = [
        pair
        for _ in range(size // 8)
        for pair in combinations(rng.sample(vertices, 6), 2)
        if rng.random() < 0.85
    ]
    edges += [
        (hub, v)
        for hub, edge_prob in ((MIN, 0.8), (MAX, 0.6), (40, 0.25))
        for v in vertices
        if rng.random() < edge_prob
    ]
    edges += [
        (MAX, MIN),
        (vertices[0], 500),
        (500, 501),
        (501, 502),
        (600, 601),
        (700, 701),
        (701, 702),
        (702, 700),
    ]
    edges += [edge[::-1] for edge in rng.sample(edges, 30)] + [(1, 2)] * 60
    edges += [(3, 3), (900, 900), (None, 4), (901, None), (None, None)]
    rng.shuffle(edges)
    return edges
