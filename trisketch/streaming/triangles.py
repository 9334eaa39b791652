"""Incremental triangle counts over streams of edges and edge changes.

A triangle is added or removed only when one of its edges is, so each micro-batch searches the neighbourhoods
of its own edges and updates the stored counts. The full graph is counted only at initialization.

Edges and their changes are stored twice, sorted by each endpoint, so that a small micro-batch reads only a few pages.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trisketch.functions.columns import explode_rows, total
from trisketch.functions.sampling import Coloring
from trisketch.operators.changes import last_changes, normalize_edge_changes
from trisketch.operators.estimators import sample_rows, scale_sampled_count
from trisketch.operators.graph import ENDPOINT_COLUMNS, endpoints, deduplicate_edges
from trisketch.operators.neighbors import PairNeighborhoods
from trisketch.operators.triangles import (
    TRIANGLE_VERTICES,
    TRIANGLE_EDGES,
    count_triangles,
    explode_triangle_edges,
)
from trisketch.plans.joins import (
    detect_hot_keys,
    prefilter_by_keys,
    lookup_join,
    filter_by_keys,
    pruning_filter,
    salted_join,
    union_by_name,
)
from trisketch.plans.scratch import ScratchTable, materialize, scratch_scope
from trisketch.sources.store import ChangeSet, TableSpec, TableStore
from trisketch.streaming.base import StatefulStreamJob

# Sentinel day numbers that sort before and after every date.
_ALWAYS_BEFORE = -(2**31)
_ALWAYS_AFTER = 2**31 - 1
# Delta signs: the state before a micro-batch is subtracted, and the state after it is added.
_BEFORE, _AFTER = -1, 1


@dataclass(frozen=True)
class _DualSortedEdgeTable:
    """An edge table stored as two copies, sorted by ``src`` and by ``dst``. Compaction preserves the sort order."""

    name: str
    table: TableSpec

    def tables(self) -> dict[str, TableSpec]:
        return {
            name: TableSpec(
                self.table.schema,
                lambda df, sort_col=sort_col: self.table.combine(df).orderBy(sort_col),
            )
            for name, sort_col in self._copies().items()
        }

    def contents(self, df: DataFrame) -> dict[str, DataFrame]:
        return {name: df.orderBy(sort_col) for name, sort_col in self._copies().items()}

    def near(
        self, store: TableStore, endpoint_filter: Callable[[str], Column]
    ) -> DataFrame:
        """Return each stored row with an endpoint matching ``endpoint_filter`` once, without combining rows."""
        by_src_df, by_dst_df = map(store.read_uncombined, self._copies())
        return by_src_df.where(endpoint_filter("src")).union(
            by_dst_df.where(endpoint_filter("dst") & ~endpoint_filter("src"))
        )

    def _copies(self) -> dict[str, str]:
        return {self.name: "src", f"{self.name}_by_dst": "dst"}


_SAMPLED_EDGES = _DualSortedEdgeTable(
    "edges", TableSpec("sample int, src bigint, dst bigint")
)
_GRAPH_EDGES = _DualSortedEdgeTable("graph", TableSpec("src bigint, dst bigint"))
# The latest change per edge and day. Presence in the initial graph is treated as the earliest addition.
_EDGE_HISTORY = _DualSortedEdgeTable(
    "history",
    TableSpec(
        "src bigint, dst bigint, day int, changed_at timestamp_ntz, change_id bigint, is_add boolean",
        lambda df: last_changes(df, ["day"]),
    ),
)


class RunningTriangleEstimate(StatefulStreamJob):
    """Estimate the triangle count of a ``src, dst`` stream by vertex colouring. Only monochromatic edges are stored."""

    tables = {
        **_SAMPLED_EDGES.tables(),
        "counts": TableSpec("sample int, kept_edges bigint, triangles bigint"),
    }

    def __init__(self, spark: SparkSession, folder: str, colorings: Sequence[Coloring]):
        super().__init__(
            spark, folder, {"colorings": [asdict(coloring) for coloring in colorings]}
        )
        self._colorings = colorings

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return sample_rows(stream_df, self._colorings).drop("subset")

    def changes(self, batch_df: DataFrame) -> ChangeSet:
        group_cols = ["sample"]
        join_keys = [*ENDPOINT_COLUMNS, "sample"]
        new_edges = materialize(batch_df.distinct())
        if self.store.is_blank("edges"):
            triangle_deltas_df = count_triangles(new_edges.frame, group_cols)
        else:
            stored_df = _SAMPLED_EDGES.near(
                self.store, pruning_filter(endpoints(new_edges.frame))
            )
            new_edges = materialize(
                new_edges.frame.join(
                    filter_by_keys(stored_df, new_edges, join_keys),
                    join_keys,
                    "left_anti",
                )
            )
            neighborhoods = PairNeighborhoods(
                stored_df.unionByName(new_edges.frame), new_edges.frame, group_cols
            )
            triangle_deltas_df = neighborhoods.triangles().select(
                *group_cols, F.lit(1).alias("triangles")
            )
        counts_df = (
            union_by_name(
                self.store.read("counts"),
                new_edges.frame.select(*group_cols, F.lit(1).alias("kept_edges")),
                triangle_deltas_df,
            )
            .groupBy(*group_cols)
            .agg(
                total("kept_edges").alias("kept_edges"),
                total("triangles").alias("triangles"),
            )
        )
        return ChangeSet(
            append=_SAMPLED_EDGES.contents(new_edges.frame),
            replace={"counts": counts_df},
        )

    def result(self) -> DataFrame:
        """Return ``run_id, kept_edges, estimate`` for each colouring."""
        run_rows = (
            (
                index,
                F.lit(coloring.run_id).cast("long"),
                scale_sampled_count(F.lit(1).cast("long"), coloring),
            )
            for index, coloring in enumerate(self._colorings)
        )
        return (
            self.spark.range(1)
            .select(explode_rows(("sample", "run_id", "scale"), *run_rows))
            .join(self.store.read("counts"), "sample", "left")
            .select(
                "run_id",
                "kept_edges",
                (F.col("triangles") * F.col("scale")).alias("estimate"),
            )
            .fillna(0)
        )


class DailyTriangleCounts(StatefulStreamJob):
    """Maintain exact daily edge and triangle counts from a stream of edge additions and removals.

    The input columns are ``change_id, changed_at, src, dst, is_add``. An edge's changes define its validity
    intervals in days, and a triangle exists where the intervals of its three edges overlap. Each
    micro-batch retracts the old intervals of all affected edges and triangles and adds the new ones, so a
    late-arriving change corrects all subsequent days at once.
    """

    tables = {
        **_GRAPH_EDGES.tables(),
        **_EDGE_HISTORY.tables(),
        "daily": TableSpec(
            "day int, edge_gain bigint, triangle_gain bigint, n_edges bigint, triangles bigint"
        ),
    }

    def __init__(self, spark: SparkSession, folder: str, initial_edges_df: DataFrame):
        """``initial_edges_df`` is the graph before any changes. It is read only when ``folder`` is new."""
        super().__init__(spark, folder, {"tables": sorted(self.tables)})
        if self.store.is_blank("graph"):
            with scratch_scope():
                edges = materialize(deduplicate_edges(initial_edges_df))
                initial_counts_df = count_triangles(edges.frame).select(
                    F.lit(_ALWAYS_BEFORE).alias("day"),
                    F.lit(edges.n_rows).alias("edge_gain"),
                    F.col("triangles").alias("triangle_gain"),
                )
                tables = {
                    **_GRAPH_EDGES.contents(edges.frame),
                    "daily": self._daily_with(initial_counts_df),
                }
                self.store.commit(ChangeSet(replace=tables), "graph")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn(
            "day", F.unix_date(F.col("changed_at").cast("date"))
        )

    def changes(self, batch_df: DataFrame) -> ChangeSet:
        batch_changes = materialize(
            last_changes(normalize_edge_changes(batch_df), ["day"])
        )
        changed_edges = batch_changes.derive(
            batch_changes.frame.select(*ENDPOINT_COLUMNS).distinct()
        )
        endpoint_filter = pruning_filter(endpoints(batch_changes.frame))
        graph_df = _GRAPH_EDGES.near(self.store, endpoint_filter)
        history_df = _EDGE_HISTORY.near(self.store, endpoint_filter)
        initial_edges_df = salted_join(
            prefilter_by_keys(graph_df, changed_edges, ENDPOINT_COLUMNS),
            changed_edges.frame,
            ENDPOINT_COLUMNS,
            hot=None,
        )
        initial_adds_df = initial_edges_df.withColumns(
            {"day": F.lit(_ALWAYS_BEFORE), "is_add": F.lit(True)}
        )
        new_history_df = materialize(
            union_by_name(batch_changes.frame, initial_adds_df)
        ).frame

        candidate_edges_df = graph_df.unionByName(
            history_df.unionByName(new_history_df)
            .where("is_add")
            .select(*ENDPOINT_COLUMNS)
        )
        triangles_df = materialize(
            PairNeighborhoods(candidate_edges_df, changed_edges.frame).triangles()
        ).frame
        affected_edges_df = changed_edges.frame.union(
            explode_triangle_edges(triangles_df)
        ).distinct()
        prior_history_df = (
            history_df
            if self.store.is_blank("history")
            else filter_by_keys(
                history_df, materialize(affected_edges_df), ENDPOINT_COLUMNS
            )
        )
        intervals = _edge_validity_intervals(
            prior_history_df.unionByName(
                new_history_df.where(F.col("day") == _ALWAYS_BEFORE)
            ),
            prior_history_df.unionByName(new_history_df),
        )
        edge_intervals_df = filter_by_keys(
            intervals.frame, changed_edges, ENDPOINT_COLUMNS
        ).select(F.inline("spans"))
        triangle_intervals_df = _triangle_validity_intervals(triangles_df, intervals)
        deltas_df = union_by_name(
            batch_df.select("day"),
            _gains(edge_intervals_df, "edge_gain"),
            _gains(triangle_intervals_df, "triangle_gain"),
        )
        return ChangeSet(
            append=_EDGE_HISTORY.contents(new_history_df),
            replace={"daily": self._daily_with(deltas_df)},
        )

    def result(self) -> DataFrame:
        """Return ``change_date, n_edges, triangles`` as of the end of each day that has a change."""
        daily_df = self.store.read("daily").where(F.col("day") > _ALWAYS_BEFORE)
        return daily_df.select(
            F.date_from_unix_date("day").alias("change_date"), "n_edges", "triangles"
        )

    def _daily_with(self, deltas_df: DataFrame) -> DataFrame:
        """Return the daily table with the deltas applied. The unpartitioned window processes only one row per day."""
        cumulative_window = Window.orderBy("day")
        return (
            union_by_name(self.store.read("daily"), deltas_df)
            .groupBy("day")
            .agg(
                total("edge_gain").alias("edge_gain"),
                total("triangle_gain").alias("triangle_gain"),
            )
            .withColumns(
                {
                    "n_edges": F.sum("edge_gain").over(cumulative_window),
                    "triangles": F.sum("triangle_gain").over(cumulative_window),
                }
            )
        )


def _edge_validity_intervals(before_df: DataFrame, after_df: DataFrame) -> ScratchTable:
    """Return ``src, dst, spans``: each edge's validity intervals (``since <= day < until``) in each history."""
    histories_df = before_df.withColumn("sign", F.lit(_BEFORE)).unionByName(
        after_df.withColumn("sign", F.lit(_AFTER))
    )
    valid_until = F.lead("day", default=_ALWAYS_AFTER).over(
        Window.partitionBy(*ENDPOINT_COLUMNS, "sign").orderBy("day")
    )
    interval = F.struct("sign", F.col("day").alias("since"), "until")
    # Each history has at most one row per edge and day, so all three steps can share one shuffle by edge.
    return materialize(
        last_changes(histories_df.repartition(*ENDPOINT_COLUMNS), ["sign", "day"])
        .withColumn("until", valid_until)
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(F.collect_list(F.when(F.col("is_add"), interval)).alias("spans"))
    )


def _triangle_validity_intervals(
    triangles_df: DataFrame, edge_intervals: ScratchTable
) -> DataFrame:
    """Return ``sign, since, until`` for each interval in which all three edges of a triangle are present.

    An edge with no change history is treated as always present.
    """
    unbounded_range = F.lit(_ALWAYS_BEFORE).alias("since"), F.lit(_ALWAYS_AFTER).alias(
        "until"
    )
    default_intervals = F.array(
        *(
            F.struct(F.lit(sign).alias("sign"), *unbounded_range)
            for sign in (_BEFORE, _AFTER)
        )
    )
    hot_keys = detect_hot_keys(
        explode_triangle_edges(triangles_df, TRIANGLE_VERTICES), ENDPOINT_COLUMNS
    )
    interval_cols = [f"spans_{src}_{dst}" for src, dst in TRIANGLE_EDGES]
    for interval_col, edge_cols in zip(interval_cols, TRIANGLE_EDGES):
        triangles_df = lookup_join(
            triangles_df,
            edge_intervals.renamed(*edge_cols, interval_col),
            edge_cols,
            hot=hot_keys,
        )
    overlaps_df = triangles_df.select("*", F.inline(default_intervals))
    for interval_col in interval_cols:
        overlaps_df = (
            overlaps_df.withColumn(
                "span", F.explode(F.coalesce(interval_col, default_intervals))
            )
            .where(F.col("span.sign") == F.col("sign"))
            .withColumns(
                {
                    "since": F.greatest("since", "span.since"),
                    "until": F.least("until", "span.until"),
                }
            )
            .where(F.col("since") < F.col("until"))
            .drop(interval_col, "span")
        )
    return overlaps_df


def _gains(intervals_df: DataFrame, delta_col: str) -> DataFrame:
    """Convert each interval to count deltas: ``+sign`` on its first day and ``-sign`` on the day after its last."""
    sign = F.col("sign")
    deltas_df = intervals_df.select(
        explode_rows(
            ("day", delta_col), (F.col("since"), sign), (F.col("until"), -sign)
        )
    )
    return deltas_df.where(F.col("day") < _ALWAYS_AFTER)
