"""Compute a graph's 2-core by pruning dangling trees and chains, which cannot contain triangles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.functions.columns import explode_rows
from trisketch.operators.components import connected_components
from trisketch.operators.graph import (
    ENDPOINT_COLUMNS,
    symmetrize_edges,
    sort_endpoints,
    deduplicate_edges,
)
from trisketch.plans.joins import select_hot_keys, lookup_join
from trisketch.plans.scratch import ScratchTable, SizedFrame, materialize

LAYERS_PER_PASS = 8


def two_core(edges: DataFrame) -> DataFrame:
    """Return the edges ``src < dst`` of the largest subgraph in which every vertex has at least two neighbours.

    Each pass prunes a few layers of leaves, which is enough for most graphs. If leaves remain, every chain
    ending in a leaf is removed entirely, so the number of passes is logarithmic in the size of a tree
    rather than proportional to its depth.
    """
    graph = materialize(deduplicate_edges(edges))
    while True:
        state = _prune_leaves(graph.frame)
        pruned_edges = state.frame.where(F.col("parent").isNotNull()).select(
            *sort_endpoints("vertex", "parent")
        )
        remaining_edges = graph.frame.join(
            pruned_edges, list(ENDPOINT_COLUMNS), "left_anti"
        )
        if not state.stats["leaves"]:
            return remaining_edges
        next_graph = materialize(_remove_dangling_chains(remaining_edges, state))
        graph.drop()
        state.drop()
        graph = next_graph


def _prune_leaves(edges: DataFrame) -> ScratchTable:
    """Prune a few layers of leaves and return ``vertex, degree, parent``; ``parent`` is set for pruned vertices.

    Each vertex stores the XOR of its remaining neighbours, which for a leaf is its only neighbour. Each
    layer therefore shuffles one row per vertex and never rereads the edges.
    """
    vertex = F.col("vertex")
    degree = F.col("degree")
    neighbor_xor = F.col("others")
    state = (
        symmetrize_edges(edges)
        .groupBy("vertex")
        .agg(F.count("*").alias("degree"), F.bit_xor("neighbor").alias("others"))
        .withColumn("parent", F.lit(None).cast("long"))
    )
    parent = F.when(degree == 1, neighbor_xor)
    self_message = (
        vertex,
        F.when(degree == 1, 0).otherwise(degree),
        neighbor_xor,
        F.coalesce(parent, "parent"),
    )
    parent_message = (parent, F.lit(-1).cast("long"), vertex, F.lit(None).cast("long"))
    messages = explode_rows(state.columns, self_message, parent_message)
    for _ in range(LAYERS_PER_PASS):
        state = (
            state.select(messages)
            .where(vertex.isNotNull())
            .groupBy("vertex")
            .agg(
                F.sum(degree).alias("degree"),
                F.bit_xor(neighbor_xor).alias("others"),
                F.max("parent").alias("parent"),
            )
        )
    return materialize(state.drop("others"), leaves=F.count_if(degree == 1))


def _remove_dangling_chains(edges: DataFrame, state: ScratchTable) -> DataFrame:
    degree = F.col("degree")
    hot_keys = select_hot_keys(state.frame, ["vertex"], "degree")

    def filter_by_endpoints(vertices: SizedFrame, how: str) -> DataFrame:
        filtered = edges
        for endpoint in ENDPOINT_COLUMNS:
            filtered = lookup_join(
                filtered,
                vertices.select(F.col("vertex").alias(endpoint)),
                [endpoint],
                how,
                hot_keys,
            )
        return filtered.select(*ENDPOINT_COLUMNS)

    chains = connected_components(
        filter_by_endpoints(
            state.derive(state.frame.where(degree.between(1, 2))), "left_semi"
        )
    )
    dangling_chains = (
        chains.frame.join(state.frame.where(degree == 1), "vertex")
        .select("component")
        .distinct()
    )
    dangling_vertices = lookup_join(
        chains.frame, chains.derive(dangling_chains), ["component"], "left_semi"
    )
    return filter_by_endpoints(chains.derive(dangling_vertices), "left_anti")
