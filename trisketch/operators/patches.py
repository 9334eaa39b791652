"""Triangle-connected components of edges, computed per partition and then merged.

A *patch* is a local component: a set of edges connected by the triangles of one partition. Linking patches
that share an edge produces a graph several times smaller than the full graph of edges and triangles.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from trisketch.operators.components import connected_components
from trisketch.operators.graph import ENDPOINT_COLUMNS
from trisketch.operators.triangle_parts import TriangleHalves, TrianglePartitions
from trisketch.plans.joins import lookup_join
from trisketch.plans.scratch import ScratchTable, materialize


def edge_components(parts: TrianglePartitions) -> ScratchTable:
    """Return ``src, dst, component`` for every edge that belongs to a triangle."""
    # An edge has at most one local component per partition, so map-side aggregation would not help.
    edges = materialize(
        parts.map(_find_local_components, "src long, dst long, patch long")
        .repartition(*ENDPOINT_COLUMNS)
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(F.sort_array(F.collect_list("patch")).alias("patches"))
        .selectExpr(
            *ENDPOINT_COLUMNS,
            "patches[0] AS patch",
            "slice(patches, 2, size(patches)) AS others",
        )
    )
    labels = connected_components(
        edges.frame.selectExpr("patch AS src", "explode(others) AS dst")
    )
    labeled_edges = lookup_join(
        edges.frame.drop("others"), labels.renamed("patch", "component"), ["patch"]
    )
    components = materialize(
        labeled_edges.select(
            *ENDPOINT_COLUMNS, F.coalesce("component", "patch").alias("component")
        )
    )
    edges.drop()
    labels.drop()
    return components


def _find_local_components(halves: TriangleHalves) -> pa.Table:
    """Label each edge in a partition with its local component.

    Both halves of a triangle contain the edge between its first two vertices, which links their components.
    """
    sides, src, dst = halves.number_sides(len(halves.third))
    roots = _min_component_labels(*np.split(sides, 2), len(src))
    return pa.table({"src": src, "dst": dst, "patch": roots + (halves.part << 32)})


def _min_component_labels(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node ID in each node's connected component, given edges between ``src`` and ``dst``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
