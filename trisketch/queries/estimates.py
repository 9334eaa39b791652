"""Edge sampling and triangle estimation queries on the graph in ``graph_edges``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.sampling import EdgeSplit, draw_colorings
from trisketch.operators import estimators, triangle_studies
from trisketch.queries.sql import FIRST_COLORING_CTE, GRAPH_CTES, color, same_color
from trisketch.sources.tables import read_colorings, read_table

SEED = 42


def _run_estimates_sql(color_counts: list[int]) -> str:
    return f"""
runs AS (
    SELECT n_colors, run_id,
           n_colors * n_colors * (SELECT count(*) FROM triangles WHERE {same_color("n_colors", "v1", "v2", "v3")})
               AS estimate
    FROM colorings, (SELECT unnest({color_counts}) AS n_colors)
)"""


def monochrome_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monochromatic edges sampled by the coloring estimator with eight colors, about 1/8 of all edges.

    Columns: color, src, dst.
    """
    coloring = read_colorings(spark, data_dir, 8)[0]
    return estimators.sample_edges(
        read_table(spark, data_dir, "graph_edges"), coloring, "color"
    )


MONOCHROME_EDGES_SQL = f"""
WITH {GRAPH_CTES}, {FIRST_COLORING_CTE}
SELECT {color("src", 8)} AS color, src, dst FROM edges, first_coloring WHERE {same_color(8, "src", "dst")}"""


def random_edge_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each edge to one of four random subsets, reproducibly across runs and input layouts.

    Columns: split, src, dst.
    """
    return estimators.sample_edges(
        read_table(spark, data_dir, "graph_edges"), EdgeSplit(4, SEED), "split"
    )


def triangles_per_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edges and triangles in each of the first archived coloring's eight colors, including empty ones.

    Columns: color, n_edges, triangles.
    """
    coloring = read_colorings(spark, data_dir, 8)[0]
    return estimators.subset_counts(
        read_table(spark, data_dir, "graph_edges"), coloring, "color"
    ).drop("estimate")


TRIANGLES_PER_COLOR_SQL = f"""
WITH {GRAPH_CTES}, {FIRST_COLORING_CTE}
SELECT c::INTEGER AS color,
       (SELECT count(*) FROM edges WHERE {color("src", 8)} = c AND {same_color(8, "src", "dst")}) AS n_edges,
       (SELECT count(*) FROM triangles WHERE {color("v1", 8)} = c AND {same_color(8, "v1", "v2", "v3")}) AS triangles
FROM range(8) AS colors(c), first_coloring"""


def triangles_per_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edges and triangles in each of four random subsets.

    A triangle falls within a single subset with probability 1/16, so the estimate is 16 times the total count.
    Columns: split, n_edges, triangles, estimate.
    """
    return estimators.subset_counts(
        read_table(spark, data_dir, "graph_edges"), EdgeSplit(4, SEED), "split"
    )


def approx_triangles_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count from one random split into four subsets.

    Columns: estimate.
    """
    return estimators.estimate_triangles(
        read_table(spark, data_dir, "graph_edges"), EdgeSplit(4, SEED)
    )


def approx_triangles_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count once per archived coloring, with four colors.

    The spread of the estimates indicates how reliable the median is.
    Columns: run_id, estimate, median_estimate.
    """
    return estimators.run_estimates(
        read_table(spark, data_dir, "graph_edges"), read_colorings(spark, data_dir, 4)
    )


APPROX_TRIANGLES_COLORS_SQL = f"""
WITH {GRAPH_CTES}, {_run_estimates_sql([4])}
SELECT run_id, estimate, median(estimate) OVER () AS median_estimate FROM runs"""


def approx_triangles_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median triangle estimate over the archived colorings, with four colors.

    Columns: n_runs, estimate.
    """
    colorings = read_colorings(spark, data_dir, 4)
    median_df = estimators.median_estimate(
        read_table(spark, data_dir, "graph_edges"), colorings
    )
    return median_df.select(F.lit(len(colorings)).alias("n_runs"), "estimate")


APPROX_TRIANGLES_MEDIAN_SQL = f"""
WITH {GRAPH_CTES}, {_run_estimates_sql([4])}
SELECT count(*)::INTEGER AS n_runs, median(estimate) AS estimate FROM runs"""


def approx_triangles_seeded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five estimates with eight colors, using seeded hashes that are robust to patterns in vertex IDs.

    Columns: run_id, estimate, median_estimate.
    """
    colorings = draw_colorings(8, 5, SEED, prime=None)
    runs_df = estimators.run_estimates(
        read_table(spark, data_dir, "graph_edges"), colorings
    )
    return runs_df.select(
        F.col("run_id").cast("int"), "estimate", F.col("median_estimate").cast("long")
    )


def vertex_triangle_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the local triangle count of each vertex.

    ``hits`` counts the vertex's monochromatic triangles over all archived colorings, with four colors.
    Columns: vertex, hits, estimate.
    """
    return estimators.vertex_estimates(
        read_table(spark, data_dir, "graph_edges"), read_colorings(spark, data_dir, 4)
    )


VERTEX_TRIANGLE_ESTIMATES_SQL = f"""
WITH {GRAPH_CTES},
corners AS (SELECT unnest([v1, v2, v3]) AS vertex FROM triangles, colorings WHERE {same_color(4, "v1", "v2", "v3")})
SELECT degrees.vertex, count(corners.vertex) AS hits, 16 * hits / (SELECT count(*) FROM colorings) AS estimate
FROM degrees LEFT JOIN corners ON corners.vertex = degrees.vertex GROUP BY degrees.vertex"""


def triangle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the edge count and the triangle count by method: coloring (four colors), split (four subsets) and exact.

    Columns: method, n_edges, n_colors, n_runs, triangles.
    """
    colorings = read_colorings(spark, data_dir, 4)
    return triangle_studies.compare_methods(
        read_table(spark, data_dir, "graph_edges"), colorings, SEED
    )


def triangle_accuracy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each estimator's relative error on progressively smaller samples: 1, 2, 4 and 8 colors or subsets.

    Columns: method, n_colors, estimate, triangles, rel_error.
    """
    colorings = read_colorings(spark, data_dir, 1)
    return triangle_studies.accuracy_sweep(
        read_table(spark, data_dir, "graph_edges"), colorings, (1, 2, 4, 8), SEED
    )


def adaptive_triangle_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count, choosing the number of colors adaptively.

    Starts at 64 colors and halves until the range of estimates is at most 10% of their median; one row per attempt.
    Columns: n_colors, min_estimate, median_estimate, max_estimate, accepted.
    """
    colorings = read_colorings(spark, data_dir, 64)
    return triangle_studies.adaptive_estimate(
        read_table(spark, data_dir, "graph_edges"), colorings
    )


ADAPTIVE_TRIANGLE_ESTIMATE_SQL = f"""
WITH {GRAPH_CTES}, {_run_estimates_sql([64, 32, 16, 8, 4, 2, 1])},
attempts AS (
    SELECT n_colors, min(estimate) AS min_estimate, median(estimate) AS median_estimate, max(estimate) AS max_estimate,
           n_colors = 1 OR (median_estimate > 0 AND median_estimate >= 10 * (max_estimate - min_estimate)) AS accepted
    FROM runs GROUP BY n_colors
)
SELECT * FROM attempts WHERE n_colors >= (SELECT max(n_colors) FROM attempts WHERE accepted)"""
