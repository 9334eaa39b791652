"""Per-vertex and per-edge triangle counts, and clustering coefficients."""

from collections.abc import Sequence
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.functions.columns import total, to_decimal
from trisketch.operators.graph import (
    ENDPOINT_COLUMNS,
    symmetrize_edges,
    normalize_edges,
    endpoint_counts,
    endpoints,
    sort_endpoints,
    deduplicate_edges,
    vertices,
)
from trisketch.operators.triangles import (
    OrderedGraph,
    list_triangles,
    triangle_fans,
    explode_triangle_edges,
)
from trisketch.plans.joins import fits_broadcast, lookup_join, union_by_name
from trisketch.plans.scratch import SizedFrame, materialize
from trisketch.plans.windows import top_k_per_group, top_with_ties


def partial_vertex_counts(fans: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return partial ``vertex, triangles`` counts that sum to each vertex's triangle count in the given fans."""
    fan_vertices = F.posexplode(F.concat(F.array("first", "second"), "thirds")).alias(
        "index", "vertex"
    )
    return fans.select(*by, F.size("thirds").alias("size"), fan_vertices).select(
        *by,
        "vertex",
        F.when(F.col("index") < 2, F.col("size")).otherwise(1).alias("triangles"),
    )


def vertex_triangles(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``vertex, triangles`` for every vertex in at least one triangle."""
    partial_counts = partial_vertex_counts(triangle_fans(edges, by), by)
    return partial_counts.groupBy(*by, "vertex").agg(
        F.sum("triangles").alias("triangles")
    )


def top_vertices(edges: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return ``vertex, triangles, triangle_rank`` for the top ``k`` vertices by triangle count, including ties."""
    counts = materialize(vertex_triangles(edges, by))
    return top_with_ties(
        counts.frame, "triangles", k, "triangle_rank", by, counts.n_rows
    )


def local_clustering(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``vertex, degree, triangles, clustering`` for every vertex.

    The local clustering coefficient is the fraction of a vertex's neighbour pairs that are adjacent.
    """
    graph = OrderedGraph(edges, by)
    partial_degrees = endpoints(graph.edges(), by).withColumn("degree", F.lit(1))
    degree = F.col("degree").cast("double")
    return (
        union_by_name(partial_degrees, partial_vertex_counts(graph.fans(), by))
        .groupBy(*by, "vertex")
        .agg(total("degree").alias("degree"), total("triangles").alias("triangles"))
        .withColumn(
            "clustering",
            F.when(
                degree > 1, F.col("triangles") * 2 / (degree * (degree - 1))
            ).otherwise(0.0),
        )
    )


def edge_triangles(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``src, dst, triangles`` for every edge; 0 marks a local bridge (no common neighbours)."""
    triangle_edges = explode_triangle_edges(list_triangles(edges, by), by).withColumn(
        "triangles", F.lit(1)
    )
    return (
        union_by_name(triangle_edges, normalize_edges(edges, by))
        .groupBy(*by, *ENDPOINT_COLUMNS)
        .agg(total("triangles").alias("triangles"))
    )


def profile_graph(edges: DataFrame) -> DataFrame:
    """Return one row with ``n_rows, n_edges, n_vertices, max_degree, wedges, triangles, transitivity``.

    A wedge is a path of two edges, and transitivity is the fraction of wedges that are closed.
    """
    graph = OrderedGraph(edges)
    degree = F.col("degree")
    degree_stats = endpoint_counts(graph.edges()).agg(
        F.shiftright(total(degree), 1).alias("n_edges"),
        F.count("*").alias("n_vertices"),
        F.coalesce(F.max(degree), F.lit(0)).alias("max_degree"),
        (total(to_decimal(degree) * to_decimal(degree - 1)) / 2)
        .cast("long")
        .alias("wedges"),
    )
    return degree_stats.select(
        edges.select(F.count("*")).scalar().alias("n_rows"),
        "*",
        graph.count().scalar().alias("triangles"),
    ).withColumn(
        "transitivity", F.try_divide(F.col("triangles") * 3.0, F.col("wedges"))
    )


def sampled_average_clustering(
    edges: DataFrame, tolerance: float = 0.01, failure_rate: float = 1e-6, seed: int = 0
) -> DataFrame:
    """Estimate the average clustering coefficient, returning one row with ``n_vertices, avg_clustering``.

    A vertex's coefficient is the probability that a random wedge centred on it is closed, so it is enough
    to sample random wedges at random vertices (Schank and Wagner, 2005). The sample size comes from
    Hoeffding's bound and is independent of the graph size.
    """
    if not (0 < tolerance < 1 and 0 < failure_rate < 1):
        raise ValueError("tolerance and failure_rate must lie strictly between 0 and 1")
    # Use twice the bound, because draws at the same vertex share one sample of its neighbours.
    n_wedges = ceil(log(2 / failure_rate) / tolerance**2)
    all_vertices = materialize(vertices(edges))
    centers = all_vertices
    if all_vertices.n_rows > n_wedges:
        hash_bucket = F.pmod(
            _seeded_hash(seed, "centre", "vertex"), F.lit(all_vertices.n_rows)
        )
        centers = materialize(all_vertices.frame.where(hash_bucket < n_wedges))
    n_draws = ceil(n_wedges / max(all_vertices.n_rows, 1))
    wedges = materialize(_sample_wedges(edges, centers, n_draws, seed))
    closed_wedges = lookup_join(
        _prepare_edges_for_join(edges, wedges), wedges, ENDPOINT_COLUMNS, "inner"
    ).distinct()
    return closed_wedges.agg(
        F.lit(all_vertices.n_rows).cast("long").alias("n_vertices"),
        F.try_divide(total("wedges"), F.lit(centers.n_rows * n_draws)).alias(
            "avg_clustering"
        ),
    )


def _sample_wedges(
    edges: DataFrame, centers: SizedFrame, n_draws: int, seed: int
) -> DataFrame:
    """Sample ``n_draws`` wedges per centre and count them by endpoint pair as ``src, dst, wedges``."""
    adjacency = lookup_join(
        symmetrize_edges(_prepare_edges_for_join(edges, centers)),
        centers,
        ["vertex"],
        "left_semi",
    ).distinct()
    # A uniform sample of the neighbours has the same expected fraction of adjacent pairs as the full set.
    neighbors = (
        top_k_per_group(
            adjacency,
            [_seeded_hash(seed, "neighbor", "vertex", "neighbor")],
            2 * n_draws,
            ["vertex"],
        )
        .groupBy("vertex")
        .agg(F.sort_array(F.collect_list("neighbor")).alias("neighbors"))
    )
    size = F.size("neighbors")
    src_index = F.pmod(_seeded_hash(seed, "one", "vertex", "draw"), size)
    dst_index = (
        src_index + 1 + F.pmod(_seeded_hash(seed, "other", "vertex", "draw"), size - 1)
    ) % size
    return (
        neighbors.where(size > 1)
        .withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(n_draws))))
        .select(
            F.get("neighbors", src_index.cast("int")).alias("src"),
            F.get("neighbors", dst_index.cast("int")).alias("dst"),
        )
        .groupBy(*sort_endpoints())
        .agg(F.count("*").alias("wedges"))
    )


def _prepare_edges_for_join(edges: DataFrame, lookup: SizedFrame) -> DataFrame:
    """Normalize edges, deduplicating before a shuffle join because salting cannot spread identical rows."""
    return (
        normalize_edges(edges) if fits_broadcast(lookup) else deduplicate_edges(edges)
    )


def _seeded_hash(seed: int, namespace: str, *columns: str) -> Column:
    return F.xxhash64(F.lit(f"{seed}:{namespace}"), *columns)
