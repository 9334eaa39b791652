"""Split a graph into colour classes and colour triplets using a single vertex colouring."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.functions.columns import explode_rows, total
from trisketch.functions.hashing import Hash
from trisketch.functions.sampling import Coloring
from trisketch.operators.graph import ENDPOINT_COLUMNS, deduplicate_edges, vertices
from trisketch.operators.triangles import triangle_fans

TRIPLET_COLUMNS = ("c1", "c2", "c3")


def color_vertices(edges: DataFrame, coloring: Coloring) -> DataFrame:
    """Return ``vertex, color`` for every vertex that has an edge."""
    return vertices(edges).withColumn("color", coloring.color("vertex"))


def triplet_edges(edges: DataFrame, coloring: Coloring) -> DataFrame:
    """Replicate each edge once per possible third-vertex colour, returning ``c1 <= c2 <= c3, src, dst``.

    All three edges of a triangle appear under its colour triplet, so the subgraphs can be
    searched independently.
    """
    return (
        deduplicate_edges(edges)
        .withColumns(
            {
                f"{endpoint}_color": coloring.color(endpoint)
                for endpoint in ENDPOINT_COLUMNS
            }
        )
        .withColumn("third_color", _explode_colors(F.lit(coloring.n_colors)))
        .select(
            *_sorted_triplet_columns("src_color", "dst_color", "third_color"),
            *ENDPOINT_COLUMNS,
        )
    )


def triplet_triangles(
    edges: DataFrame, coloring: Coloring, by: Sequence[str] = ()
) -> DataFrame:
    """Return the exact triangle count per colour triplet as ``c1 <= c2 <= c3, triangles``.

    Triangles are coloured after they are found, so no edges are replicated and the cost does not grow
    with the number of colours.
    """
    triangles = triangle_fans(edges, by).withColumn("third", F.explode("thirds"))
    colors = (coloring.color(vertex_col) for vertex_col in ("first", "second", "third"))
    return (
        triangles.select(*by, *_sorted_triplet_columns(*colors))
        .groupBy(*by, *TRIPLET_COLUMNS)
        .agg(F.count("*").alias("triangles"))
    )


def count_by_triplets(
    edges: DataFrame, coloring: Coloring, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``triangles`` summed over all triplets, which is the exact count under any colouring.

    Triplets that differ only in their third colour are aggregated together, which avoids enumerating triangles.
    """
    colors = (
        coloring.color(vertex_col).alias(vertex_col)
        for vertex_col in ("first", "second")
    )
    pair_counts = (
        triangle_fans(edges, by)
        .groupBy(*by, *colors)
        .agg(F.sum(F.size("thirds")).alias("triangles"))
    )
    return pair_counts.groupBy(*by).agg(total("triangles").alias("triangles"))


def triplet_loads(
    edges: DataFrame, vertex_hash: Hash, color_counts: Sequence[int]
) -> DataFrame:
    """Compute size statistics for the colour and triplet subgraphs, with one row per value in ``color_counts``.

    Edges are pre-aggregated by colour pair, and only those counts are replicated to the triplets.
    """
    colorings = [Coloring(vertex_hash, n_colors) for n_colors in set(color_counts)]
    keys = ("n_colors", "src_color", "dst_color")
    edge_colors = explode_rows(
        keys, *((c.n_colors, c.color("src"), c.color("dst")) for c in colorings)
    )
    zero_counts = edges.sparkSession.range(1).select(
        explode_rows(
            (*keys, "edges"), *((n_colors, 0, 0, 0) for n_colors in color_counts)
        )
    )
    loads = (
        deduplicate_edges(edges)
        .select(edge_colors)
        .groupBy(*keys)
        .agg(F.count("*").alias("edges"))
        .unionByName(zero_counts)
        .withColumn("third_color", _explode_colors(F.col("n_colors")))
        .select(
            "n_colors",
            *_sorted_triplet_columns("src_color", "dst_color", "third_color"),
            "edges",
        )
        .groupBy("n_colors", *TRIPLET_COLUMNS)
        .agg(F.sum("edges").alias("edges"))
    )
    monochromatic_edges = F.when(F.col("c1") == F.col("c3"), F.col("edges")).otherwise(
        0
    )
    return loads.groupBy("n_colors").agg(
        F.sum(monochromatic_edges).alias("mono_edges"),
        F.max(monochromatic_edges).alias("max_color_edges"),
        F.count_if(F.col("edges") > 0).alias("n_triplets"),
        F.max("edges").alias("max_triplet_edges"),
        F.sum("edges").alias("edge_copies"),
    )


def _explode_colors(n_colors: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_colors - 1))


def _sorted_triplet_columns(*colors: Column | str) -> list[Column]:
    sorted_colors = F.sort_array(F.array(*colors))
    return [sorted_colors[i].alias(name) for i, name in enumerate(TRIPLET_COLUMNS)]
