"""Readers for the archive: a directory with one ``<name>.parquet`` file or subdirectory per table."""

from pyspark.sql import DataFrame, SparkSession

from trisketch.functions.sampling import Coloring, colorings_from_coefficients
from trisketch.functions.sketching import SketchSpec
from trisketch.sources.streams import LINE_SCHEMA, stream_files

# The columns that the jobs read.
SCHEMAS = {
    "graph_edges": "src bigint, dst bigint",
    "edge_lines": "line_id bigint, dataset string, line string",
    "edge_changes": "change_id bigint, changed_at timestamp_ntz, src bigint, dst bigint, is_add boolean",
    "vertex_pairs": "pair_id bigint, src bigint, dst bigint, linked boolean",
    "vertex_labels": "vertex bigint, is_fake boolean",
    "colorings": "run_id bigint, a bigint, b bigint",
    "stream_lines": LINE_SCHEMA,
    "stream_items": "item bigint, port bigint, batch_time timestamp_ntz",
    "probe_items": "probe_id bigint, item bigint",
    "sketch_hashes": "row_id bigint, ha bigint, hb bigint, ga bigint, gb bigint",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
    "events": "value double",
}

# Coefficients are inlined as literals in query plans, so their tables must be small.
MAX_COEFFICIENT_ROWS = 1024


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the table's files in micro-batches of bounded size, with no ordering guarantee."""
    return stream_files(spark, table_path(data_dir, name), "parquet", SCHEMAS[name])


def read_colorings(spark: SparkSession, data_dir: str, n_colors: int) -> list[Coloring]:
    """Read the archived colorings, ordered by ``run_id``."""
    return colorings_from_coefficients(
        _read_coefficients(spark, data_dir, "colorings"), n_colors
    )


def read_sketch_spec(spark: SparkSession, data_dir: str, width: int) -> SketchSpec:
    """Build a sketch spec of the given width from the archived hash coefficients, ordered by ``row_id``."""
    return SketchSpec.from_coefficients(
        _read_coefficients(spark, data_dir, "sketch_hashes"), width
    )


def _read_coefficients(
    spark: SparkSession, data_dir: str, name: str
) -> list[tuple[int, ...]]:
    rows = read_table(spark, data_dir, name).take(MAX_COEFFICIENT_ROWS + 1)
    if not 1 <= len(rows) <= MAX_COEFFICIENT_ROWS:
        raise ValueError(f"{name} must have between 1 and {MAX_COEFFICIENT_ROWS} rows")
    return [tuple(row) for row in rows]
