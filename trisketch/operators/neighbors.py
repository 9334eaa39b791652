"""Common neighbors of selected vertex pairs, i.e. the triangles that each pair closes or would close."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.operators.graph import (
    ENDPOINT_COLUMNS,
    symmetrize_edges,
    normalize_edges,
    endpoints,
    sort_endpoints,
    deduplicate_edges,
)
from trisketch.operators.triangles import sort_triangle_vertices
from trisketch.plans.joins import (
    detect_hot_keys,
    inner_join,
    prefilter_by_keys,
    lookup_join,
    filter_by_keys,
    salted_join,
    union_by_name,
)
from trisketch.plans.scratch import ScratchTable, SizedFrame, materialize


class PairNeighborhoods:
    """The neighborhood subgraph of a set of vertex pairs.

    Only edges incident to the pairs' endpoints are kept, so a small batch of new edges does not require a
    search of the whole graph. Pairs are normalized to ``src < dst`` and deduplicated; pairs with null
    or equal endpoints are dropped.
    """

    def __init__(self, edges: DataFrame, pairs: DataFrame, by: Sequence[str] = ()):
        self._by = list(by)
        self._edges = normalize_edges(edges, by)
        self._distinct = materialize(deduplicate_edges(pairs, by))
        self._ends = self._distinct.derive(
            endpoints(self._distinct.frame, by), growth=2
        )

    def common_neighbors(self) -> DataFrame:
        """Return ``src, dst, neighbor`` for every vertex adjacent to both endpoints of a pair.

        Only the lower-degree endpoint is expanded, so the cost of pairing a vertex with a hub is
        bounded by that vertex's degree.
        """
        by = self._by
        wedges = inner_join(
            self._from_lower_end(self._pairs), self._arcs, ["vertex", *by]
        )
        closing_edges = self._arcs.renamed(*by, "far", "neighbor")
        closed_wedges = inner_join(
            wedges, closing_edges, ["neighbor", "far", *by], unique_keys=True
        )
        return closed_wedges.select(*by, *sort_endpoints("vertex", "far"), "neighbor")

    def triangles(self) -> DataFrame:
        """Return the distinct triangles that have one of the pairs as a side, as ``v1 < v2 < v3``.

        Exact degrees are not needed, so only edges incident to each pair's lower-degree endpoint are
        materialized. The closing edge is looked up in the edge table, which avoids doubling its rows.
        """
        by = self._by
        vertex_key = ["vertex", *self._by]
        edge_key = [*ENDPOINT_COLUMNS, *self._by]
        approx_degrees = (
            prefilter_by_keys(endpoints(self._edges, by), self._ends, vertex_key)
            .groupBy(*vertex_key)
            .count()
        )
        pairs = self._from_lower_end(self._with_degrees(materialize(approx_degrees)))
        incident_edges = prefilter_by_keys(
            symmetrize_edges(self._edges, by), pairs.select(*vertex_key), vertex_key
        )
        wedges = (
            inner_join(pairs, materialize(incident_edges.distinct()), vertex_key)
            .where("neighbor <> far")
            .select(*by, "vertex", *sort_endpoints("neighbor", "far"))
        )
        closed_wedges = salted_join(
            wedges,
            self._edges,
            edge_key,
            detect_hot_keys(wedges, edge_key),
            "left_semi",
        )
        return sort_triangle_vertices(
            closed_wedges, (*ENDPOINT_COLUMNS, "vertex"), by
        ).distinct()

    def summary(self) -> DataFrame:
        """Return ``src, dst, src_degree, dst_degree, common_neighbors, is_edge`` for every pair."""
        pair_key = [*ENDPOINT_COLUMNS, *self._by]
        existing_edges = filter_by_keys(
            self._arcs.frame.toDF(*self._by, *ENDPOINT_COLUMNS),
            self._pairs.select(*pair_key),
            pair_key,
        )
        combined = union_by_name(
            self._pairs.frame,
            self.common_neighbors(),
            existing_edges.withColumn("is_edge", F.lit(True)),
        )
        return combined.groupBy(*pair_key).agg(
            *(
                F.max(f"{endpoint}_degree").alias(f"{endpoint}_degree")
                for endpoint in ENDPOINT_COLUMNS
            ),
            F.count("neighbor").alias("common_neighbors"),
            (F.count("is_edge") > 0).alias("is_edge"),
        )

    @cached_property
    def _arcs(self) -> ScratchTable:
        pair_vertices = self._ends.derive(self._ends.frame.distinct())
        incident_edges = lookup_join(
            symmetrize_edges(self._edges, self._by),
            pair_vertices,
            ["vertex", *self._by],
            "left_semi",
        )
        return materialize(
            incident_edges.select(*self._by, "vertex", "neighbor").distinct()
        )

    @cached_property
    def _pairs(self) -> ScratchTable:
        return self._with_degrees(
            self._ends.derive(self._arcs.frame.groupBy("vertex", *self._by).count())
        )

    def _with_degrees(self, degrees: SizedFrame) -> ScratchTable:
        by, pairs = self._by, self._distinct.frame
        hot_keys = detect_hot_keys(symmetrize_edges(pairs, by), ["vertex", *by])
        for endpoint in ENDPOINT_COLUMNS:
            pairs = lookup_join(
                pairs,
                degrees.renamed(endpoint, *by, f"{endpoint}_degree"),
                [endpoint, *by],
                hot=hot_keys,
            )
        return materialize(
            pairs.fillna(0, [f"{endpoint}_degree" for endpoint in ENDPOINT_COLUMNS])
        )

    def _from_lower_end(self, pairs: SizedFrame) -> SizedFrame:
        """Orient each pair from its lower-degree endpoint (``vertex``) to the other endpoint (``far``)."""
        src = F.col("src")
        dst = F.col("dst")
        src_is_lower = F.col("src_degree") <= F.col("dst_degree")
        lower = F.when(src_is_lower, src).otherwise(dst)
        higher = F.when(src_is_lower, dst).otherwise(src)
        return pairs.select(*self._by, lower.alias("vertex"), higher.alias("far"))


def add_pair_features(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``common_neighbors, is_edge, low_degree, high_degree`` to every row of ``pairs``.

    The new columns do not depend on the order of ``src`` and ``dst``, and are null if either endpoint is
    null or the two are equal. A vertex that is not in the graph has no neighbors.
    """
    summary = (
        PairNeighborhoods(edges, pairs)
        .summary()
        .select(
            F.col("src").alias("_low"),
            F.col("dst").alias("_high"),
            "common_neighbors",
            "is_edge",
            F.least("src_degree", "dst_degree").alias("low_degree"),
            F.greatest("src_degree", "dst_degree").alias("high_degree"),
        )
    )
    # Invalid pairs get equal, non-null join keys, so they never match and can be salted if skewed.
    keyed = pairs.withColumns(
        {
            "_low": F.coalesce(F.least(*ENDPOINT_COLUMNS), F.lit(0)),
            "_high": F.coalesce(F.greatest(*ENDPOINT_COLUMNS), F.lit(0)),
        }
    )
    return lookup_join(keyed, materialize(summary), ["_low", "_high"]).drop(
        "_low", "_high"
    )
