"""Exact triangle counting for graphs whose adjacency lists are too large to shuffle once per edge.

Vertices are coloured by hash, and the edges between two colours form a *tile*, serialised to a few bytes
per edge. Triangles are counted per colour triplet from its tiles (Suri and Vassilvitskii, 2011), so each
edge is replicated once per colour, regardless of its endpoint degrees.
"""

from functools import partial
from math import comb, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.functions.arrays import pack, run_starts, fibonacci_hash, unpack
from trisketch.functions.columns import total
from trisketch.operators.graph import ENDPOINT_COLUMNS, normalize_edges
from trisketch.plans.workers import map_groups

EDGES_PER_TRIPLET = 2**23
# Eight colours give 120 triplets to process in parallel.
_MIN_COLORS = 8
_EDGES_PER_BATCH = 2**16
_TILE_SCHEMA = "low long, high long, vertices binary, edges binary"


def choose_color_count(n_edges: int) -> int:
    """Return the number of colours needed to keep a triplet's three tiles within ``EDGES_PER_TRIPLET``."""
    return max(isqrt(6 * n_edges // EDGES_PER_TRIPLET) + 1, _MIN_COLORS)


def count_by_tiles(edges: DataFrame, n_colors: int) -> DataFrame:
    """Return a single row with the triangle count in ``triangles``."""
    colors = [F.pmod(F.xxhash64(endpoint), n_colors) for endpoint in ENDPOINT_COLUMNS]
    low, high = F.least(*colors), F.greatest(*colors)
    tiled_edges = normalize_edges(edges).withColumn(
        "tile", (high * (high + 1) / 2 + low).cast("int")
    )
    replicated_tiles = (
        map_groups(
            tiled_edges, "tile", comb(n_colors + 1, 2), _serialize_tile, _TILE_SCHEMA
        )
        .selectExpr("*", f"explode(sequence(0, {n_colors - 1})) AS third")
        .selectExpr("*", "least(low, third) AS a", "greatest(high, third) AS c")
        .withColumn("b", F.expr("low + high + third - a - c"))
        .withColumn(
            "triplet",
            F.expr("int(c * (c + 1) * (c + 2) div 6 + b * (b + 1) div 2 + a)"),
        )
        .selectExpr("triplet", "a = c AS one_color", "vertices", "edges")
    )
    count_triplet = partial(_count_triplet_triangles, n_colors=n_colors)
    counts = map_groups(
        replicated_tiles,
        "triplet",
        comb(n_colors + 2, 3),
        count_triplet,
        "triangles long",
    )
    return counts.agg(total("triangles").alias("triangles"))


def _serialize_tile(rows: pa.Table) -> pa.Table:
    """Delta-encode a tile's vertex IDs and its edges' offsets in the flattened adjacency matrix."""
    tile_id = rows["tile"][0].as_py()
    high = (isqrt(8 * tile_id + 1) - 1) // 2
    low = tile_id - comb(high + 1, 2)
    vertices, codes = np.unique(
        np.concatenate([rows[endpoint].to_numpy() for endpoint in ENDPOINT_COLUMNS]),
        return_inverse=True,
    )
    src, dst = np.split(codes, 2)
    deltas = (
        pack(np.diff(values, prepend=0))
        for values in (vertices, _distinct(src * len(vertices) + dst))
    )
    return pa.table(
        [[value] for value in (low, high, *deltas)],
        ["low", "high", "vertices", "edges"],
    )


def _count_triplet_triangles(tiles: pa.Table, n_colors: int) -> pa.Table:
    """Return the weighted triangle count of one colour triplet.

    A monochromatic triangle is counted by every triplet that repeats its colour, so the single-colour
    triplet is weighted to cancel the overcount.
    """
    weight = 2 - n_colors if tiles["one_color"][0].as_py() else 1
    return pa.table(
        {"triangles": [weight * _count_closed_wedges(_ranked_edges(tiles))]}
    )


def _ranked_edges(tiles: pa.Table) -> np.ndarray:
    """Decode tiles into sorted edge keys ``lower << 32 | higher``, with vertices ranked by ascending degree."""
    tile_vertices = [np.cumsum(unpack(deltas.as_py())) for deltas in tiles["vertices"]]
    vertex_ids = _distinct(np.concatenate(tile_vertices))
    degrees = np.zeros(len(vertex_ids), np.int64)
    decoded_tiles = []
    for vertices, deltas in zip(tile_vertices, tiles["edges"]):
        codes = np.searchsorted(vertex_ids, vertices)
        offsets = np.cumsum(unpack(deltas.as_py()))
        src = offsets // len(vertices)
        dst = offsets - src * len(vertices)
        degrees[codes] += np.bincount(src, minlength=len(codes)) + np.bincount(
            dst, minlength=len(codes)
        )
        decoded_tiles.append((codes, src.astype(np.int32), dst.astype(np.int32)))
    ranks, edges = np.empty_like(degrees), []
    ranks[np.argsort(degrees)] = np.arange(len(ranks))
    while decoded_tiles:
        codes, *endpoints = decoded_tiles.pop()
        src_ranks, dst_ranks = map(ranks[codes].take, endpoints)
        edges.append(
            np.minimum(src_ranks, dst_ranks) << 32 | np.maximum(src_ranks, dst_ranks)
        )
    edges = np.concatenate(edges)
    edges.sort()
    return edges


def _count_closed_wedges(edges: np.ndarray) -> int:
    """Count wedges (edge pairs from one vertex) that have a closing edge. A hash filter skips most binary searches."""
    n_bits = min((8 * len(edges)).bit_length(), 26)
    hash_filter = np.zeros(2**n_bits, bool)
    n_closed = 0
    hash_filter[fibonacci_hash(edges, n_bits)] = True
    same_src_as_prev = np.append(~run_starts(edges >> 32), False)
    for start in range(0, len(edges), _EDGES_PER_BATCH):
        indices = np.arange(start, min(start + _EDGES_PER_BATCH, len(edges)))
        offset = 1
        while len(indices := indices[same_src_as_prev.take(indices + offset)]):
            candidates = (
                edges.take(indices) << 32 | edges.take(indices + offset) & 0xFFFFFFFF
            )
            candidates = np.sort(
                candidates[hash_filter.take(fibonacci_hash(candidates, n_bits))]
            )
            n_closed += np.count_nonzero(
                edges.take(np.searchsorted(edges, candidates), mode="clip")
                == candidates
            )
            offset += 1
    return int(n_closed)


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]
