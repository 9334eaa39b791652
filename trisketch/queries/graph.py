"""Graph representations and exact triangle count queries over ``graph_edges``."""

from pyspark.sql import DataFrame, SparkSession

from trisketch.operators import baskets, colors, graph, triangles
from trisketch.plans.scratch import resolve_output_path
from trisketch.queries.sql import FIRST_COLORING_CTE, GRAPH_CTES, color
from trisketch.sources.files import write_table
from trisketch.sources.tables import read_colorings, read_table


def edge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the raw edge table, including invalid and duplicate rows.

    Columns: n_edges.
    """
    return graph.count_rows(read_table(spark, data_dir, "graph_edges"))


EDGE_COUNT_SQL = "SELECT count(*) AS n_edges FROM graph_edges"


def canonical_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated edges used by all triangle queries, with ``src < dst`` and no self-loops or nulls.

    Columns: src, dst.
    """
    return graph.deduplicate_edges(read_table(spark, data_dir, "graph_edges"))


CANONICAL_EDGES_SQL = f"WITH {GRAPH_CTES} SELECT src, dst FROM edges"


def adjacency_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per vertex with its degree and its neighbors in ascending order.

    Columns: vertex, degree, neighbors.
    """
    return graph.adjacency_sets(read_table(spark, data_dir, "graph_edges"))


ADJACENCY_SETS_SQL = f"""
WITH {GRAPH_CTES}
SELECT vertex, count(*) AS degree, list(neighbor ORDER BY neighbor) AS neighbors FROM arcs GROUP BY vertex"""


def adjacency_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split adjacency sets into bounded chunks to avoid oversized rows for high-degree vertices.

    Columns: vertex, chunk, n_chunks, neighbors.
    """
    return graph.adjacency_chunks(read_table(spark, data_dir, "graph_edges"))


def vertex_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each non-isolated vertex a color from 0 to 7 using the first archived coloring.

    Columns: vertex, color.
    """
    return colors.color_vertices(
        read_table(spark, data_dir, "graph_edges"),
        read_colorings(spark, data_dir, 8)[0],
    )


VERTEX_COLORS_SQL = f"""
WITH {GRAPH_CTES}, {FIRST_COLORING_CTE}
SELECT vertex, {color("vertex", 8)} AS color FROM degrees, first_coloring"""


def color_triplet_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate each edge four times, keyed by its endpoint colors and each of the four possible third colors.

    All edges of a triangle share a key, so keys can be processed independently on separate workers.
    Columns: c1, c2, c3, src, dst.
    """
    return colors.triplet_edges(
        read_table(spark, data_dir, "graph_edges"),
        read_colorings(spark, data_dir, 4)[0],
    )


COLOR_TRIPLET_EDGES_SQL = f"""
WITH {GRAPH_CTES}, {FIRST_COLORING_CTE},
copies AS (
    SELECT list_sort([{color("src", 4)}, {color("dst", 4)}, third::INTEGER]) AS key, src, dst
    FROM edges, first_coloring, range(4) AS colors(third)
)
SELECT key[1] AS c1, key[2] AS c2, key[3] AS c3, src, dst FROM copies"""


def triplet_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the edge counts of color classes and triplets for 1, 2, 4 and 8 colors.

    No triangles are enumerated, so this is a cheap way to choose the number of colors.
    Columns: n_colors, mono_edges, max_color_edges, n_triplets, max_triplet_edges, edge_copies.
    """
    first_coloring = read_colorings(spark, data_dir, 1)[0]
    return colors.triplet_loads(
        read_table(spark, data_dir, "graph_edges"), first_coloring.hash, (1, 2, 4, 8)
    )


TRIPLET_LOAD_PROFILE_SQL = f"""
WITH {GRAPH_CTES}, {FIRST_COLORING_CTE},
sizes AS (SELECT unnest([1, 2, 4, 8]) AS n_colors),
colored AS (
    SELECT n_colors, {color("src", "n_colors")} AS x, {color("dst", "n_colors")} AS y FROM edges, first_coloring, sizes
),
classes AS (SELECT n_colors, x, count(*) AS n FROM colored WHERE x = y GROUP BY ALL),
triplets AS (
    SELECT n_colors, list_sort([x, y, z]) AS key, count(*) AS n
    FROM (SELECT *, unnest(range(n_colors)) AS z FROM colored) GROUP BY ALL
)
SELECT n_colors,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM classes c WHERE c.n_colors = s.n_colors) AS mono_edges,
       (SELECT coalesce(max(n), 0) FROM classes c WHERE c.n_colors = s.n_colors) AS max_color_edges,
       (SELECT count(*) FROM triplets t WHERE t.n_colors = s.n_colors) AS n_triplets,
       (SELECT coalesce(max(n), 0) FROM triplets t WHERE t.n_colors = s.n_colors) AS max_triplet_edges,
       (SELECT count(*) FROM edges) * n_colors AS edge_copies
FROM sizes s"""


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact triangle count as a single row.

    Columns: triangles.
    """
    return triangles.count_triangles(read_table(spark, data_dir, "graph_edges"))


TRIANGLE_COUNT_SQL = f"WITH {GRAPH_CTES} SELECT count(*) AS triangles FROM triangles"


def triangle_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each triangle once, with its vertices in ascending order, and read the table back.

    Columns: v1, v2, v3.
    """
    triangles_df = triangles.list_triangles(read_table(spark, data_dir, "graph_edges"))
    return write_table(triangles_df, resolve_output_path(spark, "triangles"))


TRIANGLE_LISTING_SQL = f"WITH {GRAPH_CTES} SELECT v1, v2, v3 FROM triangles"


def triangles_per_triplet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles per sorted triplet of vertex colors, using eight colors.

    The counts sum to the exact total.
    Columns: c1, c2, c3, triangles.
    """
    return colors.triplet_triangles(
        read_table(spark, data_dir, "graph_edges"),
        read_colorings(spark, data_dir, 8)[0],
    )


TRIANGLES_PER_TRIPLET_SQL = f"""
WITH {GRAPH_CTES}, {FIRST_COLORING_CTE},
keyed AS (
    SELECT list_sort([{color("v1", 8)}, {color("v2", 8)}, {color("v3", 8)}]) AS key FROM triangles, first_coloring
)
SELECT key[1] AS c1, key[2] AS c2, key[3] AS c3, count(*) AS triangles FROM keyed GROUP BY key"""


def exact_triangles_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact triangle count by summing the per-triplet counts, using eight colors.

    Columns: triangles.
    """
    return colors.count_by_triplets(
        read_table(spark, data_dir, "graph_edges"),
        read_colorings(spark, data_dir, 8)[0],
    )


EXACT_TRIANGLES_COLORS_SQL = TRIANGLE_COUNT_SQL


def copurchase_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vertices, edges and triangles in the graph linking ``lineitem`` parts that share an order.

    Columns: n_vertices, n_edges, triangles.
    """
    return baskets.cooccurrence_profile(
        read_table(spark, data_dir, "lineitem"), "l_orderkey", "l_partkey"
    )


COPURCHASE_TRIANGLES_SQL = f"""
WITH graph_edges AS (SELECT x.l_partkey AS src, y.l_partkey AS dst FROM lineitem x JOIN lineitem y USING (l_orderkey)),
{GRAPH_CTES}
SELECT (SELECT count(*) FROM degrees) AS n_vertices,
       (SELECT count(*) FROM edges) AS n_edges,
       (SELECT count(*) FROM triangles) AS triangles"""
