"""Triangle-based cohesive subgraphs: k-trusses (Cohen, 2008) and triangle communities.

Trusses are computed by partitioned peeling, or by iterative joins when there are too few triangles to partition.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.functions.columns import explode_rows
from trisketch.operators.clustering import edge_triangles
from trisketch.operators.components import connected_components
from trisketch.operators.graph import ENDPOINT_COLUMNS, normalize_edges
from trisketch.operators.patches import edge_components
from trisketch.operators.peeling import MAX_LEVEL, edge_levels
from trisketch.operators.triangle_parts import TrianglePartitions
from trisketch.operators.triangles import (
    TRIANGLE_EDGES,
    fan_triangles,
    explode_triangle_edges,
)
from trisketch.plans.joins import (
    fits_broadcast,
    fits_one_task,
    select_hot_keys,
    lookup_join,
    union_by_name,
)
from trisketch.plans.scratch import ScratchTable, SizedFrame, materialize

_SIDE_IDS = ("e1", "e2", "e3")
_BYTES_PER_EDGE_ID = 16
# Below this many triangles per cap, rewriting the triangles is cheaper than joining the caps on every pass.
_TRIANGLES_PER_CAP = 32
# A pass is wasteful if it scans more than this many triangles per update. Identifying converged
# triangles itself costs several passes, so it is deferred until a few wasteful passes have run.
_TRIANGLES_PER_CHANGE = 1000
WASTEFUL_PASSES = 8
# Updates still cascading after this many passes are likely to continue, so batch several steps per job.
LONG_CASCADE = 8
STEPS_PER_JOB = 4


def k_truss_edges(edges: DataFrame, k: int) -> DataFrame:
    """Return ``src, dst, triangles`` for the largest subgraph in which every edge is in at least ``k - 2`` triangles."""
    if k < 2:
        raise ValueError(f"k must be at least 2, got {k}")
    if k == 2:
        return edge_triangles(edges)
    partitions = TrianglePartitions(edges)
    if not fits_one_task(edges.sparkSession, partitions.n_triangles):
        level = min(k - 2, MAX_LEVEL)
        return (
            edge_levels(partitions, floor=level - 1, ceiling=level)
            .where(F.col("level") == level)
            .drop("level")
        )
    index = _index_triangles(partitions.fans)
    initial_levels = index.triangles.withColumn("level", F.least("level", F.lit(k - 2)))
    truss_triangles = _converge_levels(
        initial_levels, index.hot_edges, floor=k - 3
    ).where(F.col("level") == k - 2)
    counts = (
        _explode_edge_levels(truss_triangles)
        .groupBy("edge")
        .agg(F.count("*").alias("triangles"))
    )
    return index.edges.frame.join(counts, "edge").select(*ENDPOINT_COLUMNS, "triangles")


def truss_decomposition(edges: DataFrame) -> DataFrame:
    """Return ``src, dst, truss``, where ``truss`` is the largest ``k`` whose k-truss contains the edge."""
    partitions = TrianglePartitions(edges)
    if fits_one_task(edges.sparkSession, partitions.n_triangles):
        index = _index_triangles(partitions.fans)
        converged = _converge_levels(index.triangles, index.hot_edges, floor=1)
        levels = index.edges.frame.join(
            _explode_edge_levels(converged)
            .groupBy("edge")
            .agg(F.max("level").alias("level")),
            "edge",
        )
    else:
        levels = edge_levels(partitions, floor=1)
    return (
        union_by_name(levels, normalize_edges(edges))
        .groupBy(*ENDPOINT_COLUMNS)
        .agg((F.coalesce(F.max("level"), F.lit(0)) + 2).cast("int").alias("truss"))
    )


def communities(edges: DataFrame) -> DataFrame:
    """Group triangle edges into communities, where two triangles are connected if they share an edge.

    Returns ``src, dst, community_src, community_dst, community_edges``. A community is identified by
    its smallest edge.
    """
    members = edge_components(TrianglePartitions(edges)).frame
    labels = materialize(
        members.groupBy("component")
        .agg(
            F.min(F.struct(*ENDPOINT_COLUMNS)).alias("first"),
            F.count("*").alias("community_edges"),
        )
        .select(
            "component",
            *(
                F.col("first")[endpoint].alias(f"community_{endpoint}")
                for endpoint in ENDPOINT_COLUMNS
            ),
            "community_edges",
        )
    )
    hot_components = select_hot_keys(labels.frame, ["component"], "community_edges")
    return lookup_join(members, labels, ["component"], "inner", hot_components).drop(
        "component"
    )


@dataclass(frozen=True)
class _TriangleIndex:
    """A graph's triangles represented by edge IDs, computed once and reused by every pass."""

    edges: ScratchTable  # edge, src, dst, support
    triangles: DataFrame  # e1, e2, e3, level (minimum support of the three edges)
    hot_edges: DataFrame


def _index_triangles(fans: DataFrame) -> _TriangleIndex:
    triangles = materialize(fan_triangles(fans)).frame
    indexed_edges = materialize(
        explode_triangle_edges(triangles)
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(F.count("*").alias("support"))
        .select(
            F.monotonically_increasing_id().alias("edge"), *ENDPOINT_COLUMNS, "support"
        )
    )
    hot_keys = select_hot_keys(indexed_edges.frame, ENDPOINT_COLUMNS, "support")
    for edge_column, endpoints in zip(_SIDE_IDS, TRIANGLE_EDGES):
        triangles = lookup_join(
            triangles,
            indexed_edges.renamed(edge_column, *endpoints, f"{edge_column}_support"),
            endpoints,
            hot=hot_keys,
        )
    level = F.least(*(f"{edge_column}_support" for edge_column in _SIDE_IDS)).alias(
        "level"
    )
    return _TriangleIndex(
        indexed_edges,
        triangles.select(*_SIDE_IDS, level),
        select_hot_keys(indexed_edges.frame, ["edge"], "support"),
    )


def _converge_levels(
    triangles: DataFrame, hot_edges: DataFrame, floor: int
) -> DataFrame:
    """Lower triangle levels until each edge of a level-``t`` triangle is in ``t`` triangles of at least that level.

    Triangles with level ``t`` or higher then form the ``(t + 2)``-truss. Each edge caps its triangles
    at the h-index of their levels, which peels the trusses for all ``k`` simultaneously (Sariyüce,
    Seshadhri and Pinar, 2018). No level is lowered below ``floor``.

    Later passes update few edges. While the caps table is small, it is merged on read instead of
    rewriting the materialised triangles, and only the edges of updated triangles are shuffled.
    If convergence is slow, communities that updates cannot reach are pruned from the active set.
    Once the active set is small, several steps are batched into each job.
    """
    checkpoint = materialize(triangles)
    active = checkpoint.frame
    incidences = _explode_edge_levels(checkpoint.frame)
    caps = None
    converged, n_wasteful = [], 0
    for n_passes in count(1):
        previous_caps = caps
        caps = _lower_caps(incidences, caps, floor)
        if not caps.stats["lowered_triangles"]:
            caps.drop()
            return union_by_name(active, *converged)
        if previous_caps:
            previous_caps.drop()
        # No level dropped below the lowest new cap, so the trusses below it have converged.
        floor = caps.stats["lowest"]
        n_affected_edges = len(_SIDE_IDS) * caps.stats["lowered_triangles"]
        active = _apply_caps(checkpoint.frame, caps, hot_edges)
        n_wasteful += (
            caps.stats["lowered_triangles"] * _TRIANGLES_PER_CHANGE < checkpoint.n_rows
        )
        if should_prune := n_wasteful >= WASTEFUL_PASSES * 4 ** len(converged):
            marked = _mark_unconverged(active, floor)
            active = marked.where("unsettled").drop("unsettled")
            converged.append(marked.where("NOT unsettled"))
        if (
            should_prune
            or not fits_broadcast(caps)
            or caps.n_rows * _TRIANGLES_PER_CAP > checkpoint.n_rows
        ):
            new_checkpoint = materialize(active)
            checkpoint.drop()
            caps.drop()
            checkpoint = new_checkpoint
            active = new_checkpoint.frame
            caps = None
        if n_passes > LONG_CASCADE and fits_one_task(
            triangles.sparkSession, checkpoint.n_rows
        ):
            return union_by_name(_converge_remaining_levels(active, floor), *converged)
        incidences = _explode_edge_levels(active)
        affected_edges = SizedFrame(
            _explode_edge_levels(active.where("lowered")).drop("level"),
            n_affected_edges * _BYTES_PER_EDGE_ID,
        )
        if fits_broadcast(affected_edges):
            incidences = incidences.join(
                F.broadcast(affected_edges.frame), "edge", "left_semi"
            )


def _converge_remaining_levels(triangles: DataFrame, floor: int) -> DataFrame:
    """Iterate to convergence on an input so small that it has no hot edges and job overhead exceeds the shuffle cost."""
    previous_checkpoint = None
    while True:
        for _ in range(STEPS_PER_JOB):
            triangles = _lower_levels(triangles, floor)
        checkpoint = materialize(triangles, n_lowered=F.count_if("lowered"))
        if previous_checkpoint:
            previous_checkpoint.drop()
        if not checkpoint.stats["n_lowered"]:
            return checkpoint.frame
        triangles = checkpoint.frame
        previous_checkpoint = checkpoint


def _lower_levels(triangles: DataFrame, floor: int) -> DataFrame:
    """Run one step of :func:`_converge_levels`, reading the input once so that steps can be chained in one plan."""
    h_index = f"greatest(max(least(level, reach)) OVER (PARTITION BY edge), {floor})"
    return (
        triangles.selectExpr(*_SIDE_IDS, "level", "explode(array(e1, e2, e3)) AS edge")
        .selectExpr(
            "*", "count(*) OVER (PARTITION BY edge ORDER BY level DESC) AS reach"
        )
        .selectExpr("*", f"{h_index} AS cap")
        .groupBy(*_SIDE_IDS, "level")
        .agg(F.min("cap").alias("cap"))
        .selectExpr(*_SIDE_IDS, "least(level, cap) AS level", "cap < level AS lowered")
    )


def _mark_unconverged(triangles: DataFrame, floor: int) -> DataFrame:
    """Flag triangles as ``unsettled`` if they connect to a newly ``lowered`` one via edges of triangles above ``floor``."""
    triangles = materialize(triangles).frame
    is_active = F.expr(f"lowered OR level > {floor}")
    labelled = lookup_join(
        triangles,
        _edge_communities(triangles.where(is_active)).renamed("e1", "component"),
        ["e1"],
    )
    updated_components = materialize(
        labelled.where("lowered")
        .selectExpr("component", "true AS unsettled")
        .distinct()
    )
    marked = lookup_join(
        labelled.withColumn("component", F.coalesce("component", "e1")),
        updated_components,
        ["component"],
    )
    is_unconverged = (is_active & F.col("unsettled").isNotNull()).alias("unsettled")
    return materialize(marked.select(*triangles.columns, is_unconverged)).frame


def _edge_communities(triangles: DataFrame) -> ScratchTable:
    e1, e2, e3 = map(F.col, _SIDE_IDS)
    links = materialize(
        triangles.select(explode_rows(ENDPOINT_COLUMNS, (e1, e2), (e1, e3)))
    )
    labels = connected_components(links.frame)
    links.drop()
    return labels


def _lower_caps(
    incidences: DataFrame, caps: ScratchTable | None, floor: int
) -> ScratchTable:
    """Return the accumulated ``edge, cap, old_cap``, lowering caps where an edge lacks support for its triangles' levels.

    ``reach`` is the number of an edge's triangles at or above a level, and ``excess`` is the number
    above its h-index. Pre-aggregating by level leaves only a few rows per edge, even for hot edges.
    """
    level_counts = incidences.where(f"level > {floor}").groupBy("edge", "level").count()
    if caps:
        level_counts = union_by_name(
            level_counts, caps.frame.selectExpr("edge", "cap AS old_cap")
        )
    else:
        level_counts = level_counts.selectExpr("*", "bigint(NULL) AS old_cap")
    updated_caps = (
        level_counts.selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY edge ORDER BY level DESC NULLS FIRST) AS reach",
        )
        .groupBy("edge")
        .agg(
            F.expr(f"greatest(max(least(level, reach)), {floor}) AS h_index"),
            F.expr("sum(count) FILTER (WHERE level > reach) AS excess"),
            F.expr("max(old_cap) AS old_cap"),
        )
        .selectExpr(
            "edge", "if(excess > 0, h_index, old_cap) AS cap", "old_cap", "excess"
        )
        .where("cap IS NOT NULL")
    )
    return materialize(
        updated_caps,
        lowered_triangles=F.sum("excess"),
        lowest=F.expr("min(if(excess > 0, cap, NULL))"),
    )


def _apply_caps(
    triangles: DataFrame, caps: ScratchTable, hot_edges: DataFrame
) -> DataFrame:
    """Cap each triangle's ``level`` and flag those changed by the latest caps as ``lowered``."""
    cap_lookup = caps.derive(caps.frame.drop("excess"))
    for edge_column in _SIDE_IDS:
        triangles = lookup_join(
            triangles,
            cap_lookup.renamed(edge_column, f"{edge_column}_cap", f"{edge_column}_old"),
            [edge_column],
            hot=hot_edges,
        )
    new_level = "least(level, e1_cap, e2_cap, e3_cap)"
    old_level = "least(level, e1_old, e2_old, e3_old)"
    return triangles.selectExpr(
        *_SIDE_IDS, f"{new_level} AS level", f"{new_level} < {old_level} AS lowered"
    )


def _explode_edge_levels(triangles: DataFrame) -> DataFrame:
    return triangles.selectExpr("explode(array(e1, e2, e3)) AS edge", "level")
