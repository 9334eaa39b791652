"""Queries on the edge files whose lines are archived in ``edge_lines``. Each dataset is one graph.

The loader and the three jobs read text files, so their queries first restore the files.
"""

from pyspark.sql import DataFrame, SparkSession

from trisketch.jobs.triangles import APPROXIMATE, EXACT, run_count, run_estimates
from trisketch.operators.clustering import top_vertices
from trisketch.operators.graph import normalize_edges
from trisketch.operators.triangle_studies import growth_study
from trisketch.plans.scratch import materialize, resolve_output_path, new_scratch_path
from trisketch.queries.sql import EDGE_FILE_CTES, same_color
from trisketch.sources.edge_files import (
    load_edge_files,
    parse_edge_lines,
    validate_edge_lines,
    write_edge_files,
)
from trisketch.sources.tables import read_colorings, read_table

_THREE_COLORINGS = "(SELECT * FROM colorings ORDER BY run_id LIMIT 3)"


def _run_estimate_sql(n_colors: int, condition: str = "true") -> str:
    return f"""{n_colors**2} * (
        SELECT count(*) FROM file_triangles t
        WHERE t.dataset = d.dataset AND {condition} AND {same_color(n_colors, "v1", "v2", "v3")}
    )"""


def _restore_edge_files(spark: SparkSession, data_dir: str) -> str:
    path = new_scratch_path(spark, "edge-files")
    write_edge_files(read_table(spark, data_dir, "edge_lines"), path)
    return path


def edge_list_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines of all edge files into a table and read back the parsed edges.

    Edge direction, duplicates and self-loops are preserved; malformed lines are quarantined.
    Columns: dataset, src, dst.
    """
    return load_edge_files(
        spark,
        _restore_edge_files(spark, data_dir),
        resolve_output_path(spark, "edge-table"),
    ).edges


EDGE_LIST_SCAN_SQL = (
    f"WITH {EDGE_FILE_CTES} SELECT dataset, src, dst FROM parsed_lines WHERE accepted"
)


def edge_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file for malformed lines, self-loops, duplicate edges and vertex IDs outside the 32-bit
    range.

    Columns: dataset, n_lines, n_rejected, n_loops, n_distinct_edges, n_repeats, n_wide, conforms.
    """
    return validate_edge_lines(read_table(spark, data_dir, "edge_lines"))


EDGE_FILE_VALIDATION_SQL = f"""
WITH {EDGE_FILE_CTES}
SELECT dataset,
       count(*) AS n_lines,
       count(*) FILTER (NOT accepted) AS n_rejected,
       count(*) FILTER (src = dst) AS n_loops,
       count(DISTINCT (least(src, dst), greatest(src, dst))) FILTER (src <> dst) AS n_distinct_edges,
       n_lines - n_rejected - n_loops - n_distinct_edges AS n_repeats,
       count(*) FILTER (accepted AND (least(src, dst) < -2147483648 OR greatest(src, dst) > 2147483647)) AS n_wide,
       n_rejected + n_loops + n_repeats + n_wide = 0 AS conforms
FROM parsed_lines GROUP BY dataset"""


def triangle_estimates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the estimation job on every file with four colors, returning the median estimate over the archived
    colorings and the estimate from one random split.

    Columns: dataset, n_edges, n_colors, n_runs, color_estimate, split_estimate.
    """
    colorings = read_colorings(spark, data_dir, 4)
    input_path = _restore_edge_files(spark, data_dir)
    output_path = resolve_output_path(spark, "estimates")
    result = run_estimates(
        spark, 4, len(colorings), input_path, output_path, colorings=colorings
    )
    return result.report.select(
        "dataset", "n_edges", "n_colors", "n_runs", "color_estimate", "split_estimate"
    )


def triangle_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the counting job in approximate mode with eight colors, taking the median over the first three colorings.

    Columns: dataset, n_edges, n_colors, n_runs, estimate.
    """
    colorings = read_colorings(spark, data_dir, 8)[:3]
    input_path = _restore_edge_files(spark, data_dir)
    output_path = resolve_output_path(spark, "approximate-count")
    result = run_count(
        spark,
        8,
        len(colorings),
        APPROXIMATE,
        input_path,
        output_path,
        colorings=colorings,
    )
    return result.report.select("dataset", "n_edges", "n_colors", "n_runs", "estimate")


TRIANGLE_APPROX_JOB_SQL = f"""
WITH {EDGE_FILE_CTES},
runs AS (SELECT dataset, n_edges, {_run_estimate_sql(8)} AS estimate FROM datasets d, {_THREE_COLORINGS})
SELECT dataset, n_edges, 8 AS n_colors, count(*)::INTEGER AS n_runs, floor(median(estimate))::BIGINT AS estimate
FROM runs GROUP BY dataset, n_edges"""


def triangle_exact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the counting job in exact mode and return the triangle count of each file.

    Columns: dataset, n_edges, n_rejected, triangles.
    """
    result = run_count(
        spark,
        8,
        1,
        EXACT,
        _restore_edge_files(spark, data_dir),
        resolve_output_path(spark, "exact-count"),
    )
    return result.report.select("dataset", "n_edges", "n_rejected", "triangles")


TRIANGLE_EXACT_JOB_SQL = f"""
WITH {EDGE_FILE_CTES}
SELECT dataset, n_edges, n_rejected, (SELECT count(*) FROM file_triangles t WHERE t.dataset = d.dataset) AS triangles
FROM datasets d"""


def triangle_size_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how the triangle count grows over the first 1/64, 1/16, 1/4 and all of each file's edge lines,
    using eight colors and three runs.

    Columns: dataset, divisor, n_edges, estimate.
    """
    parsed_df = parse_edge_lines(read_table(spark, data_dir, "edge_lines"))
    return growth_study(
        parsed_df,
        "line_id",
        (64, 16, 4, 1),
        read_colorings(spark, data_dir, 8)[:3],
        ["dataset"],
    )


TRIANGLE_SIZE_STUDY_SQL = f"""
WITH {EDGE_FILE_CTES},
prefixes AS (
    SELECT dataset, divisor, (n_edges + divisor - 1) // divisor AS n_edges
    FROM datasets, (SELECT unnest([64, 16, 4, 1]) AS divisor)
),
runs AS (SELECT d.*, {_run_estimate_sql(8, "t.place <= d.n_edges")} AS estimate FROM prefixes d, {_THREE_COLORINGS})
SELECT dataset, divisor, n_edges, floor(median(estimate))::BIGINT AS estimate FROM runs GROUP BY ALL"""


def top_triangle_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's top 10 vertices by triangle count, including ties.

    Columns: dataset, vertex, triangles, triangle_rank.
    """
    edges = materialize(
        normalize_edges(
            parse_edge_lines(read_table(spark, data_dir, "edge_lines")), ["dataset"]
        )
    )
    return top_vertices(edges.frame, 10, ["dataset"])


TOP_TRIANGLE_VERTICES_SQL = f"""
WITH {EDGE_FILE_CTES}
SELECT dataset, vertex, count(*) AS triangles,
       (rank() OVER (PARTITION BY dataset ORDER BY count(*) DESC))::INTEGER AS triangle_rank
FROM (SELECT dataset, unnest([v1, v2, v3]) AS vertex FROM file_triangles)
GROUP BY dataset, vertex QUALIFY triangle_rank <= 10"""
