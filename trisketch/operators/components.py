"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.operators.graph import (
    ENDPOINT_COLUMNS,
    symmetrize_edges,
    normalize_edges,
    deduplicate_edges,
)
from trisketch.plans.joins import select_hot_keys, lookup_join
from trisketch.plans.scratch import ScratchTable, SizedFrame, materialize


def connected_components(edges: DataFrame) -> ScratchTable:
    """Return ``vertex, component`` for every vertex with an edge; a component's id is one of its vertices.

    Each pass merges every vertex into a nearby vertex with a low hash. This removes a constant fraction
    of the vertices regardless of topology, so even a long path takes a logarithmic number of passes,
    each cheaper than the last.
    """
    mappings: list[ScratchTable] = []
    links, previous = normalize_edges(edges), None
    while previous is None or previous.n_rows:
        mapping = _merge_targets(links, seed=len(mappings))
        mappings.append(mapping)
        hot_keys = select_hot_keys(mapping.frame, ["vertex"], "degree")
        for endpoint in ENDPOINT_COLUMNS:
            targets = mapping.select(F.col("vertex").alias(endpoint), "component")
            links = (
                lookup_join(links, targets, [endpoint], hot=hot_keys)
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )
        contracted = materialize(deduplicate_edges(links))
        if previous:
            previous.drop()
        links, previous = contracted.frame, contracted

    labels: SizedFrame = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        labels = mapping.derive(_relabel_components(mapping.frame, labels))
    result = materialize(labels.frame.select("vertex", "component"))
    for table in (*mappings, previous):
        table.drop()
    return result


def _merge_targets(links: DataFrame, seed: int) -> ScratchTable:
    """Return ``vertex, degree, component``, choosing merge targets by a short walk along minimum-hash neighbours.

    The walk eventually alternates between two vertices, so the target is whichever of its last two has the lower hash.
    Every vertex must move at each step, so a hub and all its leaves merge in one pass regardless of the hub's hash.
    """

    def hash_vertex(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    min_hash_neighbor = F.min_by("neighbor", hash_vertex("neighbor")).alias("component")
    next_hops = materialize(
        symmetrize_edges(links)
        .groupBy("vertex")
        .agg(F.count("*").alias("degree"), min_hash_neighbor)
    )
    walks = _relabel_components(
        _relabel_components(next_hops.frame, next_hops).withColumn(
            "before", F.col("component")
        ),
        next_hops,
    )
    target = F.when(
        hash_vertex("before") < hash_vertex("component"), F.col("before")
    ).otherwise(F.col("component"))
    targets = materialize(walks.select("vertex", "degree", target.alias("component")))
    next_hops.drop()
    return targets


def _relabel_components(labels: DataFrame, targets: SizedFrame) -> DataFrame:
    """Replace each ``component`` with its merge target, if it has one."""
    mapping = targets.select(
        F.col("vertex").alias("component"), F.col("component").alias("target")
    )
    joined = lookup_join(labels, mapping, ["component"])
    return joined.withColumn("component", F.coalesce("target", "component")).drop(
        "target"
    )
