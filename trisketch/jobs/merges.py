"""Persisted tables that are updated incrementally, one batch at a time.

Batches may arrive out of order, replaying a batch is a no-op, and an interrupted merge leaves the
previous version readable. Each merge writes only its delta; deltas are merged on read
until ``compact`` consolidates them.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trisketch.functions.interval import Interval
from trisketch.functions.sketching import SketchSpec
from trisketch.operators.changes import last_changes, normalize_edge_changes
from trisketch.operators.graph import ENDPOINT_COLUMNS, deduplicate_edges
from trisketch.operators.sketches import (
    SKETCH_COLUMNS,
    Sketches,
    pack_cells,
    sketch_settings,
)
from trisketch.plans.scratch import materialize, scratch_scope
from trisketch.sources.store import (
    ChangeSet,
    TableSpec,
    TableStore,
    merge_by_key,
    merge_by_latest_revision,
    require_same_settings,
)


class EdgeTable:
    """An edge table maintained from a change log of inserts and deletes.

    The latest change for each edge is retained, including delete tombstones, so a late-arriving
    older change never overwrites a newer one.
    """

    _TABLE = TableSpec(
        "src bigint, dst bigint, changed_at timestamp_ntz, change_id bigint, is_add boolean",
        last_changes,
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._store = TableStore(spark, folder, {"edges": self._TABLE})

    def load(self, graph: DataFrame) -> bool:
        """Deduplicate and store the initial graph snapshot. Return False if it was already loaded."""
        defaults = {
            "changed_at": F.lit(None),
            "change_id": F.lit(None),
            "is_add": F.lit(True),
        }
        return self._store.commit(
            ChangeSet(append={"edges": deduplicate_edges(graph).withColumns(defaults)}),
            "graph",
        )

    def merge(self, changes: DataFrame, batch_id: str) -> bool:
        """Merge ``change_id, changed_at, src, dst, is_add`` rows. Return False if the batch was already committed."""
        latest_df = last_changes(normalize_edge_changes(changes))
        return self._store.commit(
            ChangeSet(append={"edges": latest_df}), f"changes {batch_id}"
        )

    def compact(self) -> None:
        self._store.compact("edges")

    def edges(self) -> DataFrame:
        """Return the current edges (``src < dst``) with ``changed_at``, which is null if the edge never changed."""
        return (
            self._store.read("edges")
            .where("is_add")
            .select(*ENDPOINT_COLUMNS, "changed_at")
        )


class FrequencyTable:
    """Exact frequencies per port and item, with first-seen and last-seen timestamps."""

    _TABLE = TableSpec(
        "port bigint, item bigint, freq bigint, first_seen timestamp_ntz, last_seen timestamp_ntz",
        merge_by_key("port", "item", freq=F.sum, first_seen=F.min, last_seen=F.max),
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._store = TableStore(spark, folder, {"frequencies": self._TABLE})

    def upsert(self, items: DataFrame, batch_id: str) -> bool:
        """Upsert counts from ``port, item, batch_time`` rows. Return False if the batch was already committed."""
        occurrences = items.where(F.col("item").isNotNull()).withColumns(
            {
                "freq": F.lit(1),
                "first_seen": F.col("batch_time"),
                "last_seen": F.col("batch_time"),
            }
        )
        return self._store.commit(
            ChangeSet(append={"frequencies": self._TABLE.combine(occurrences)}),
            batch_id,
        )

    def compact(self) -> None:
        self._store.compact("frequencies")

    def frequencies(self) -> DataFrame:
        """Return the current ``port, item, freq, first_seen, last_seen`` rows."""
        return self._store.read("frequencies")


class SketchHistory:
    """Daily Count Sketches and the cumulative sketch as of each date."""

    _TABLES = {
        "daily": TableSpec(f"day date, {SKETCH_COLUMNS}"),
        "running": TableSpec(
            f"day date, {SKETCH_COLUMNS}, revision bigint",
            merge_by_latest_revision("day"),
        ),
    }

    def __init__(
        self, spark: SparkSession, folder: str, spec: SketchSpec, interval: Interval
    ):
        self._spec, self._interval = spec, interval
        self._store = TableStore(
            spark, folder, self._TABLES, sketch_settings(spec, interval)
        )

    def merge(self, daily: Sketches) -> bool:
        """Merge sketches of complete days, grouped by one date column. Return False if there are no new days.

        New days are added to the preceding cumulative sketch, so earlier days are not
        reprocessed. A late-arriving day also updates all later cumulative sketches.
        """
        require_same_settings(
            sketch_settings(self._spec, self._interval), daily.settings
        )
        if len(daily.by) != 1:
            raise ValueError("daily sketches must be grouped by one date column")
        day = F.col("day")
        existing_df = self._store.read("daily")
        with scratch_scope():
            new_days_df = daily.table.withColumnRenamed(daily.by[0], "day").join(
                existing_df.select("day"), "day", "left_anti"
            )
            materialized = materialize(new_days_df, first=F.min(day).cast("string"))
            if not materialized.n_rows:
                return False
            start_day = F.lit(materialized.stats["first"]).cast("date")
            baseline_df = (
                self._store.read("running")
                .where(day < start_day)
                .orderBy(day.desc())
                .limit(1)
                .drop("revision")
            )
            increments_df = materialized.frame.unionByName(baseline_df).unionByName(
                existing_df.where(day > start_day)
            )
            running_df = (
                self._accumulate(increments_df)
                .where(day >= start_day)
                .withColumn("revision", F.lit(self._store.version))
            )
            changes = ChangeSet(
                append={"daily": materialized.frame, "running": running_df}
            )
            return self._store.commit(changes, "merge", self._store.version)

    def daily(self) -> Sketches:
        """Return the non-cumulative sketch for each ``day``."""
        return Sketches(self._store.read("daily"), self._spec, self._interval, ("day",))

    def running(self) -> Sketches:
        """Return the cumulative sketch up to and including each ``as_of_date``."""
        running_df = (
            self._store.read("running")
            .drop("revision")
            .withColumnRenamed("day", "as_of_date")
        )
        return Sketches(running_df, self._spec, self._interval, ("as_of_date",))

    def _accumulate(self, increments_df: DataFrame) -> DataFrame:
        """Compute cumulative sums by day, using a window partitioned by counter position."""
        running_window = Window.partitionBy("position").orderBy("day")
        cells_df = increments_df.select(
            "day",
            "n_in_range",
            F.posexplode(F.flatten("counters")).alias("position", "counter"),
        )
        cumulative_df = cells_df.withColumns(
            {
                "counter": F.sum("counter").over(running_window),
                "n_in_range": F.when(
                    F.col("position") == 0, F.sum("n_in_range").over(running_window)
                ),
            }
        )
        return pack_cells(
            cumulative_df, ["day"], self._spec.depth, self._spec.stored_width
        )
