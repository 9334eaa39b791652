"""Basic operations on an undirected graph stored as an edge table.

Self-loops and rows with a null endpoint are invalid edges. Duplicates in either direction count as one edge.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.arguments import require_positive
from trisketch.functions.columns import all_not_null
from trisketch.plans.joins import (
    select_hot_keys,
    detect_hot_keys,
    lookup_join,
    rows_per_key,
    with_salt_count,
)
from trisketch.plans.scratch import materialize
from trisketch.plans.windows import with_row_numbers

ENDPOINT_COLUMNS = ("src", "dst")


def sort_endpoints(src_col: str = "src", dst_col: str = "dst") -> tuple[Column, Column]:
    """Return two non-null endpoint columns ordered as ``src <= dst``."""
    endpoints_sql = f"bigint({src_col}), bigint({dst_col})"
    return F.expr(f"least({endpoints_sql}) AS src"), F.expr(
        f"greatest({endpoints_sql}) AS dst"
    )


def is_valid_edge() -> Column:
    """Return a predicate matching rows with two distinct, non-null endpoints."""
    return F.expr("src <> dst")


def count_rows(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the raw row count as ``n_edges``, including duplicates and self-loops."""
    return edges.where(all_not_null(by)).groupBy(*by).agg(F.count("*").alias("n_edges"))


def normalize_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the valid edges as ``src < dst``. Duplicates are kept, so no shuffle is needed."""
    return edges.where(is_valid_edge() & all_not_null(by)).select(
        *by, *sort_endpoints()
    )


def deduplicate_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct valid edges as ``src < dst``."""
    return normalize_edges(edges, by).distinct()


def symmetrize_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Emit each row in both directions as ``vertex, neighbor``."""
    both_directions = (
        "struct(src AS vertex, dst AS neighbor), struct(dst AS vertex, src AS neighbor)"
    )
    return edges.select(*by, F.expr(f"inline(array({both_directions}))"))


def endpoints(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Explode each row into one ``vertex`` row per endpoint."""
    return edges.select(*by, F.expr("explode(array(src, dst)) AS vertex"))


def endpoint_counts(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``vertex, degree`` without deduplicating rows. This is the true degree for a simple graph."""
    return endpoints(edges, by).groupBy(*by, "vertex").agg(F.count("*").alias("degree"))


def vertices(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each distinct ``vertex`` with at least one valid edge."""
    return endpoints(normalize_edges(edges, by), by).distinct()


def degrees(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``vertex, degree``, where ``degree`` is the number of distinct neighbors."""
    return endpoint_counts(deduplicate_edges(edges, by), by)


def adjacency_chunks(edges: DataFrame, chunk_size: int | None = None) -> DataFrame:
    """Return adjacency lists in bounded-size rows of ``vertex, chunk, n_chunks, neighbors``.

    Each vertex's distinct neighbors are sorted ascending and split into ``n_chunks`` arrays. All but the
    last have exactly ``chunk_size`` elements, regardless of the number of hubs or duplicate edges.
    ``chunk_size`` defaults to the session's rows-per-key setting.
    """
    chunk_size = rows_per_key(edges.sparkSession) if chunk_size is None else chunk_size
    require_positive(chunk_size=chunk_size)
    graph = materialize(deduplicate_edges(edges)).frame
    hubs = materialize(endpoint_counts(graph).where(F.col("degree") > chunk_size))
    hot_keys = select_hot_keys(hubs.frame, ["vertex"], "degree")
    chunked = lookup_join(
        symmetrize_edges(graph), hubs, ["vertex"], "left_anti", hot_keys
    ).selectExpr("*", "0 AS chunk", "1 AS n_chunks")
    if hubs.n_rows:
        numbered = with_row_numbers(
            lookup_join(
                symmetrize_edges(graph), hubs, ["vertex"], "left_semi", hot_keys
            ),
            ["neighbor"],
            ["vertex"],
        )
        chunk = f"int((position - 1) div {chunk_size})"
        n_chunks = f"int((group_size - 1) div {chunk_size} + 1)"
        chunked = chunked.union(
            numbered.selectExpr("vertex", "neighbor", chunk, n_chunks)
        )
    return chunked.groupBy("vertex", "chunk", "n_chunks").agg(
        F.expr("sort_array(collect_list(neighbor)) AS neighbors")
    )


def adjacency_sets(edges: DataFrame) -> DataFrame:
    """Return ``vertex, degree, neighbors`` with each vertex's distinct neighbors in one ascending array.

    A hub's neighbors are deduplicated per chunk, but the result is still a single row, and Spark limits
    rows to 2 GiB (268 million neighbors). Beyond that, use :func:`adjacency_chunks`.
    """
    directed = symmetrize_edges(normalize_edges(edges))
    chunks = (
        with_salt_count(
            directed, ["vertex"], detect_hot_keys(directed, ["vertex"]), "n_chunks"
        )
        .groupBy("vertex", F.pmod(F.xxhash64("neighbor"), "n_chunks"), "n_chunks")
        .agg(F.sort_array(F.collect_set("neighbor")).alias("neighbors"))
    )
    unsalted = chunks.where(F.col("n_chunks") == 1).select("vertex", "neighbors")
    merged = (
        chunks.where(F.col("n_chunks") > 1)
        .groupBy("vertex")
        .agg(F.sort_array(F.flatten(F.collect_list("neighbors"))).alias("neighbors"))
    )
    return unsalted.unionByName(merged).select(
        "vertex", F.size("neighbors").cast("long").alias("degree"), "neighbors"
    )
