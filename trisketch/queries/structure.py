"""Triangle-based analysis of the vertices, edges and communities in ``graph_edges``."""

from pyspark.sql import DataFrame, SparkSession

from trisketch.operators import clustering, cores, learning, neighbors, truss
from trisketch.plans.scratch import resolve_output_path
from trisketch.queries.sql import GRAPH_CTES
from trisketch.sources.files import write_table
from trisketch.sources.tables import read_table

# Output table for model evaluation metrics on the holdout set.
MODEL_QUALITY = "model-quality"


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the graph in one row: size before and after cleaning, maximum degree, and transitivity
    (the fraction of wedges that are closed).

    Columns: n_rows, n_edges, n_vertices, max_degree, wedges, triangles, transitivity.
    """
    return clustering.profile_graph(read_table(spark, data_dir, "graph_edges"))


GRAPH_PROFILE_SQL = f"""
WITH {GRAPH_CTES},
figures AS (
    SELECT (SELECT count(*) FROM graph_edges) AS n_rows,
           (SELECT count(*) FROM edges) AS n_edges,
           count(*) AS n_vertices,
           coalesce(max(degree), 0) AS max_degree,
           coalesce(sum(degree * (degree - 1) // 2), 0)::BIGINT AS wedges,
           (SELECT count(*) FROM triangles) AS triangles
    FROM degrees
)
SELECT *, 3 * triangles / nullif(wedges, 0) AS transitivity FROM figures"""


def vertex_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the triangle count and local clustering coefficient of each vertex.

    Columns: vertex, degree, triangles, clustering.
    """
    return clustering.local_clustering(read_table(spark, data_dir, "graph_edges"))


VERTEX_CLUSTERING_SQL = f"""
WITH {GRAPH_CTES},
corners AS (SELECT vertex, count(*) AS n FROM (SELECT unnest([v1, v2, v3]) AS vertex FROM triangles) GROUP BY vertex)
SELECT vertex, degree, coalesce(n, 0) AS triangles, coalesce(2 * n / (degree * (degree - 1)), 0) AS clustering
FROM degrees LEFT JOIN corners USING (vertex)"""


def approx_avg_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean local clustering coefficient to within 0.01 from a fixed number of sampled wedges.

    Columns: n_vertices, avg_clustering.
    """
    return clustering.sampled_average_clustering(
        read_table(spark, data_dir, "graph_edges"), tolerance=0.01
    )


def edge_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's support: the number of common neighbors of its endpoints.

    An edge with zero support is a local bridge.
    Columns: src, dst, triangles.
    """
    return clustering.edge_triangles(read_table(spark, data_dir, "graph_edges"))


EDGE_SUPPORT_SQL = f"""
WITH {GRAPH_CTES},
sides AS (SELECT unnest([v1, v1, v2]) AS src, unnest([v2, v3, v3]) AS dst, 1 AS one FROM triangles)
SELECT src, dst, count(one) AS triangles FROM edges LEFT JOIN sides USING (src, dst) GROUP BY src, dst"""


def pair_closing_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the common neighbors of each pair in ``vertex_pairs`` and flag pairs that are already
    adjacent.

    Both values are null if either vertex is null or the two are equal.
    Columns: pair_id, common_neighbors, is_edge.
    """
    pair_features = neighbors.add_pair_features(
        read_table(spark, data_dir, "graph_edges"),
        read_table(spark, data_dir, "vertex_pairs"),
    )
    return pair_features.select("pair_id", "common_neighbors", "is_edge")


PAIR_CLOSING_TRIANGLES_SQL = f"""
WITH {GRAPH_CTES},
lists AS (SELECT vertex, list(neighbor) AS neighbors FROM arcs GROUP BY vertex)
SELECT pair_id,
       if(src <> dst, coalesce(len(list_intersect(x.neighbors, y.neighbors)), 0), NULL) AS common_neighbors,
       if(src <> dst, coalesce(list_contains(x.neighbors, dst), false), NULL) AS is_edge
FROM vertex_pairs LEFT JOIN lists x ON x.vertex = src LEFT JOIN lists y ON y.vertex = dst"""


def two_core_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the 2-core, obtained by iteratively removing degree-1 vertices.

    All triangles are preserved, so downstream counts can run on less data.
    Columns: src, dst.
    """
    return cores.two_core(read_table(spark, data_dir, "graph_edges"))


def k_truss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 4-truss: the maximal subgraph in which every edge belongs to at least two triangles.

    Columns: src, dst, triangles.
    """
    return truss.k_truss_edges(read_table(spark, data_dir, "graph_edges"), 4)


def truss_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's truss number: the largest ``k`` whose k-truss contains the edge.

    Columns: src, dst, truss.
    """
    return truss.truss_decomposition(read_table(spark, data_dir, "graph_edges"))


def triangle_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping communities as connected components of triangles that share an edge.

    Each community is identified by its smallest edge. Edges that belong to no triangle are excluded.
    Columns: src, dst, community_src, community_dst, community_edges.
    """
    return truss.communities(read_table(spark, data_dir, "graph_edges"))


def link_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and predict the probability that each suggested link in ``vertex_pairs`` is accepted.

    Holds out 20% of the labels and writes the holdout metrics to the ``MODEL_QUALITY`` table.
    Columns: pair_id, held_out, score.
    """
    result = learning.score_pairs(
        read_table(spark, data_dir, "graph_edges"),
        read_table(spark, data_dir, "vertex_pairs"),
        "linked",
    )
    write_table(result.quality, resolve_output_path(spark, MODEL_QUALITY))
    return result.scores.select("pair_id", "held_out", "score")


def fake_vertex_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on ``vertex_labels`` and predict the probability that each account is fake.

    Holds out 20% of the labels and writes the holdout metrics to the ``MODEL_QUALITY`` table.
    Columns: vertex, held_out, score.
    """
    result = learning.score_vertices(
        read_table(spark, data_dir, "graph_edges"),
        read_table(spark, data_dir, "vertex_labels"),
        "is_fake",
    )
    write_table(result.quality, resolve_output_path(spark, MODEL_QUALITY))
    return result.scores.select("vertex", "held_out", "score")
