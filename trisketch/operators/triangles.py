"""Exact triangle counting and listing.

Each edge is oriented towards its higher-degree endpoint (Suri and Vassilvitskii, 2011). A vertex then
has at most about ``sqrt(2 * rows)`` higher-ranked neighbours regardless of its degree, so its adjacency
list always fits in one row. Each triangle is found exactly once, by intersecting the adjacency lists of
its first two vertices. Wedges (two-edge paths) are never materialised as rows.

Any vertex ordering yields the same triangles; degrees only keep the adjacency lists short. They are
therefore estimated, which avoids a shuffle twice the size of the graph.

Composite keys put the vertex before the grouping columns, because Spark sorts on a prefix of the first key.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.functions.columns import explode_rows, total
from trisketch.functions.sampling import Coloring, EdgeSampler
from trisketch.operators.graph import (
    ENDPOINT_COLUMNS,
    normalize_edges,
    endpoint_counts,
    sort_endpoints,
)
from trisketch.operators.tiles import count_by_tiles, choose_color_count
from trisketch.plans.joins import (
    fits_broadcast,
    fits_one_task,
    select_hot_keys,
    filter_by_keys,
    salted_join,
    sample_by_hash,
)
from trisketch.plans.scratch import ScratchTable, SizedFrame, materialize

TRIANGLE_VERTICES = ("v1", "v2", "v3")
TRIANGLE_EDGES = (("v1", "v2"), ("v1", "v3"), ("v2", "v3"))

# Vertices with at most this many edge rows have short adjacency lists under any ordering. They are
# ranked by ID alone, which keeps most vertices out of the degree table.
LOW_DEGREE_THRESHOLD = 64
_DEGREE_SAMPLING_FACTOR = 8
# More than this many vertices above this degree suggests a dense core, whose adjacency lists are joined by block.
DENSE_DEGREE = 256
_LISTS_PER_BLOCK = 32


@dataclass(frozen=True)
class GraphSize:
    n_vertices: int
    n_edges: int


def count_triangles(
    edges: DataFrame, by: Sequence[str] = (), size: GraphSize | None = None
) -> DataFrame:
    """Return the ``triangles`` count: one row for the whole graph, or one per group that has a triangle.

    Adjacency-list joins replicate an edge once per lower-ranked edge of its vertex; tiling replicates it once
    per colour. If ``size`` is known, tiling is used when the mean list length exceeds the number of colours.
    """
    if (
        size
        and not by
        and size.n_edges
        > size.n_vertices * (n_colors := choose_color_count(size.n_edges))
    ):
        return count_by_tiles(edges, n_colors)
    return OrderedGraph(edges, by).count()


def list_triangles(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each triangle once, as ``v1 < v2 < v3``."""
    return fan_triangles(triangle_fans(edges, by), by)


def fan_triangles(fans: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Explode the output of :meth:`OrderedGraph.fans` into triangles ``v1 < v2 < v3``."""
    return sort_triangle_vertices(
        fans.withColumn("third", F.explode("thirds")), ("first", "second", "third"), by
    )


def sort_triangle_vertices(
    triangles: DataFrame, vertex_columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Sort each row's three vertices in ascending order, as ``v1, v2, v3``."""
    sorted_vertices = F.sort_array(F.array(*vertex_columns))
    return triangles.select(
        *by,
        *(sorted_vertices[i].alias(name) for i, name in enumerate(TRIANGLE_VERTICES)),
    )


def explode_triangle_edges(triangles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Explode each triangle into its three edges ``src < dst``."""
    return triangles.select(
        *by,
        explode_rows(
            ENDPOINT_COLUMNS, *((F.col(a), F.col(b)) for a, b in TRIANGLE_EDGES)
        ),
    )


def triangle_fans(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return :meth:`OrderedGraph.fans` for the given edges."""
    return OrderedGraph(edges, by).fans()


class OrderedGraph:
    """A graph stored as adjacency lists of higher-ranked neighbours. ``edges`` is read twice and may contain duplicates.

    Building the lists takes one shuffle, which is reused by all views of the graph in the same plan.

    With ``samplers``, only triangles within a single subset are found. With more than one sampler, the
    ``sample`` column identifies the sampler. All samples use the same vertex ordering.
    """

    def __init__(
        self,
        edges: DataFrame,
        by: Sequence[str] = (),
        samplers: Sequence[EdgeSampler] = (),
    ):
        normalized = normalize_edges(edges, by)
        sampling_factor = min(
            (
                sampler.n_subsets if isinstance(sampler, Coloring) else 1
                for sampler in samplers
            ),
            default=1,
        )
        self._busy = _find_high_degree_vertices(normalized, by, sampling_factor)
        has_hubs = not fits_one_task(
            edges.sparkSession, self._busy.stats["largest"] or 0
        )
        self._hubs = (
            select_hot_keys(self._busy.frame, ["vertex", *by], "degree")
            if has_hubs
            else None
        )
        self._by = [*by, "sample"] if len(samplers) > 1 else list(by)
        # A colouring puts all sampled edges of a vertex in the same subset, so no subset check is needed.
        self._splits = (
            ()
            if all(isinstance(sampler, Coloring) for sampler in samplers)
            else samplers
        )
        ranked_edges = _add_endpoint_degrees(
            assign_sample_subsets(normalized, samplers) if samplers else normalized,
            self._busy,
            self._hubs,
            by,
        )
        self._lists = _higher_ranked_neighbors(
            ranked_edges, self._by, by_subset=bool(self._splits)
        )

    def edges(self) -> DataFrame:
        """Return the deduplicated edges, as ``src < dst``."""
        neighbors = self._lists.selectExpr("*", "explode(later) AS neighbor")
        return neighbors.select(*self._by, *sort_endpoints("vertex", "neighbor"))

    def fans(self) -> DataFrame:
        """Return ``first, second, thirds``: an edge and vertices that form a triangle with it. Each triangle appears once."""
        if self._busy.stats["n_dense"] > DENSE_DEGREE:
            n_blocks = self._busy.n_rows // _LISTS_PER_BLOCK + 1
            is_long = F.col("all_busy") & (
                F.size("later") > max(2 * n_blocks, _LISTS_PER_BLOCK)
            )
            joined = self._meet_by_edge(self._lists.where(~is_long)).union(
                self._meet_by_block(is_long, n_blocks)
            )
        else:
            joined = self._meet_by_edge(self._lists)
        # Wrap the intersection in a generator so Spark evaluates it once; a plain filter would recompute it.
        thirds = F.expr("explode(array(array_intersect(later, candidates))) AS thirds")
        fans = joined.select(*self._by, "first", "second", thirds)
        return (
            self._inside_subsets(fans)
            if self._splits
            else fans.where("size(thirds) > 0")
        )

    def count(self) -> DataFrame:
        """Return the ``triangles`` count: one row for the whole graph, or one per group that has a triangle."""
        return (
            self.fans()
            .groupBy(*self._by)
            .agg(total(F.size("thirds")).alias("triangles"))
        )

    def _meet_by_edge(self, adjacency: DataFrame) -> DataFrame:
        """Join each edge to its second vertex's adjacency list.

        The candidates are the first vertex's neighbours that rank above the second vertex.
        """
        start_expr = (
            "int(array_position(subsets, subsets[index]))" if self._splits else "1"
        )
        candidate_fans = (
            adjacency.selectExpr("*", "posexplode(later) AS (index, second)")
            .selectExpr("*", "vertex AS first", f"{start_expr} AS start")
            .where("index >= start")
            .select(
                *self._by,
                "first",
                "second",
                F.expr("slice(later, start, index - start + 1) AS candidates"),
            )
        )
        second_adjacency = self._lists.select(
            F.col("vertex").alias("second"), *self._by, "later"
        )
        joined = salted_join(
            candidate_fans, second_adjacency, ["second", *self._by], self._hubs
        )
        return joined.select(*self._by, "first", "second", "later", "candidates")

    def _meet_by_block(self, is_long: Column, n_blocks: int) -> DataFrame:
        """Join long adjacency lists to blocks of high-degree vertices, replicating them per block instead of per edge."""
        join_keys = ["block", *self._by]
        blocks = (
            filter_by_keys(self._lists, self._busy, self._busy.frame.columns[:-1])
            .groupBy(F.pmod(F.xxhash64("vertex"), n_blocks).alias("block"), *self._by)
            .agg(F.expr("collect_list(struct(vertex AS second, later)) AS lists"))
        )
        target_blocks = F.expr(
            f"explode(array_distinct(transform(later, v -> pmod(xxhash64(v), {n_blocks})))) AS block"
        )
        replicated_lists = self._lists.where(is_long).select(
            target_blocks, *self._by, "vertex", "later"
        )
        # Blocks are few and small but compute-heavy, so set a high partition count that Spark will not coalesce.
        n_tasks = 4 * min(
            n_blocks,
            int(self._lists.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        return (
            replicated_lists.toDF(*join_keys, "first", "candidates")
            .repartition(n_tasks, *join_keys)
            .join(blocks.hint("merge"), join_keys)
            .select(*self._by, "first", F.inline("lists"), "candidates")
            .withColumn("place", F.expr("int(array_position(candidates, second))"))
            .where("place > 1")
            .withColumn("candidates", F.expr("slice(candidates, 1, place - 1)"))
            .drop("place")
        )

    def _inside_subsets(self, fans: DataFrame) -> DataFrame:
        """Keep the triangles whose three edges belong to the same subset."""
        triangles = fans.selectExpr("*", "explode(thirds) AS third").selectExpr(
            "*",
            "least(first, second, third) AS v1",
            "greatest(least(first, second), least(greatest(first, second), third)) AS v2",
            "greatest(first, second, third) AS v3",
        )
        predicates = []
        for sampler in self._splits:
            subset1, subset2, subset3 = (
                sampler.subset(*edge) for edge in TRIANGLE_EDGES
            )
            predicates.append(
                F.lit(True)
                if isinstance(sampler, Coloring)
                else (subset1 == subset2) & (subset2 == subset3)
            )
        in_same_subset = (
            F.array(*predicates)[F.col("sample")]
            if len(predicates) > 1
            else predicates[0]
        )
        return triangles.where(in_same_subset).select(
            *self._by, "first", "second", F.array("third").alias("thirds")
        )


def assign_sample_subsets(
    edges: DataFrame, samplers: Sequence[EdgeSampler]
) -> DataFrame:
    """Emit each edge ``src < dst`` once per sampler that retains it, adding ``sample`` (the sampler index) and ``subset``."""
    subsets = [sampler.subset(*ENDPOINT_COLUMNS) for sampler in samplers]
    if len(subsets) == 1:
        return edges.withColumns({"sample": F.lit(0), "subset": subsets[0]}).where(
            "subset IS NOT NULL"
        )
    return edges.select(
        "*", F.posexplode(F.array(*subsets)).alias("sample", "subset")
    ).where("subset IS NOT NULL")


def _find_high_degree_vertices(
    edges: DataFrame, by: Sequence[str], sampling_factor: int
) -> ScratchTable:
    """Estimate ``vertex, degree`` for vertices above ``LOW_DEGREE_THRESHOLD`` when one in ``sampling_factor`` edges is kept.

    The result is materialised so that every task sees the same vertex ordering.
    """
    # Row IDs make duplicates sample independently, so the endpoints of a heavily duplicated edge also count as high-degree.
    edges_with_ids = edges.withColumn("_row", F.monotonically_increasing_id())
    sampled_degrees = endpoint_counts(
        sample_by_hash(edges_with_ids, _DEGREE_SAMPLING_FACTOR * sampling_factor), by
    )
    high_degree = sampled_degrees.withColumn(
        "degree", sampled_degrees["degree"] * _DEGREE_SAMPLING_FACTOR
    ).where(f"degree > {LOW_DEGREE_THRESHOLD}")
    return materialize(
        high_degree,
        largest=F.max("degree"),
        n_dense=F.count_if(F.col("degree") > DENSE_DEGREE),
    )


def _add_endpoint_degrees(
    edges: DataFrame, high_degree: SizedFrame, hubs: DataFrame | None, by: Sequence[str]
) -> DataFrame:
    """Add ``src_degree`` and ``dst_degree``, populated only as needed to determine the higher-ranked endpoint."""
    if fits_broadcast(high_degree):
        return _join_degrees(edges, F.broadcast(high_degree.frame), by)
    if hubs is None:
        return _join_degrees(edges, high_degree.frame.hint("merge"), by)
    # Hubs outrank all other vertices, so broadcasting the small hub table is enough to orient their edges.
    # Those edges bypass the shuffle, leaving it free of hot keys.
    with_hub_degrees = _join_degrees(edges, F.broadcast(hubs), by)
    is_hub_edge = F.greatest("src_degree", "dst_degree") > 0
    non_hub_edges = _join_degrees(
        with_hub_degrees.where(~is_hub_edge).select(*edges.columns),
        high_degree.frame.hint("merge"),
        by,
    )
    return with_hub_degrees.where(is_hub_edge).unionByName(non_hub_edges)


def _join_degrees(edges: DataFrame, degrees: DataFrame, by: Sequence[str]) -> DataFrame:
    for endpoint in ENDPOINT_COLUMNS:
        edges = edges.join(
            degrees.withColumnsRenamed(
                {"vertex": endpoint, "degree": f"{endpoint}_degree"}
            ),
            [endpoint, *by],
            "left",
        )
    return edges.fillna(0, [f"{endpoint}_degree" for endpoint in ENDPOINT_COLUMNS])


def _higher_ranked_neighbors(
    ranked_edges: DataFrame, by: Sequence[str], by_subset: bool
) -> DataFrame:
    """Return ``vertex, later``: the neighbours that rank above each vertex by (degree, ID), in descending order.

    ``all_busy`` is true if all of them are high-degree. ``by_subset`` sorts them by their edges' ``subsets`` first.
    """
    # Endpoints are never null. Making them non-nullable lets both consumers of this table reuse the same shuffle.
    directed_edges = ranked_edges.selectExpr(
        "*",
        "coalesce(if(src_degree <= dst_degree, src, dst), 0) AS vertex",
        "coalesce(if(src_degree <= dst_degree, dst, src), 0) AS neighbor",
        "greatest(src_degree, dst_degree) AS neighbor_degree",
    )
    entry_expr = (
        "struct(subset, neighbor_degree, neighbor)"
        if by_subset
        else "struct(neighbor_degree, neighbor)"
    )
    adjacency = directed_edges.groupBy("vertex", *by).agg(
        F.expr(f"sort_array(collect_set({entry_expr}), false) AS entries")
    )
    subsets = [F.expr("entries.subset AS subsets")] if by_subset else []
    all_high_degree = F.expr("array_min(entries.neighbor_degree) > 0 AS all_busy")
    return adjacency.select(
        "vertex", *by, F.expr("entries.neighbor AS later"), all_high_degree, *subsets
    )
