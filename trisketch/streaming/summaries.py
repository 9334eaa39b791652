"""Streaming summaries whose state size is independent of the number of distinct items."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.arguments import require_positive
from trisketch.functions.interval import Interval
from trisketch.functions.sketching import SketchSpec
from trisketch.operators.frequencies import in_interval
from trisketch.operators.sketches import SKETCH_COLUMNS, Sketches, sketch_settings
from trisketch.plans.scratch import materialize
from trisketch.sources.store import ChangeSet, TableSpec, TableStore
from trisketch.streaming.base import StatefulStreamJob


class StoredSketch:
    """A Count Sketch persisted in a store's ``sketch`` table."""

    tables = {"sketch": TableSpec(SKETCH_COLUMNS)}

    def __init__(self, store: TableStore, spec: SketchSpec, interval: Interval):
        self._store = store
        self.spec = spec
        self.interval = interval

    def read(self) -> Sketches:
        """Return the last committed sketch, or an all-zero sketch before the first commit."""
        sketch_df = self._store.read("sketch")
        if self._store.is_blank("sketch"):
            return Sketches.of_items(
                sketch_df.sparkSession.range(0).toDF("item"), self.spec, self.interval
            )
        return Sketches(sketch_df, self.spec, self.interval)

    def plus(self, other: Sketches) -> dict[str, DataFrame]:
        """Return the replacement ``sketch`` table after merging ``other`` with the stored sketch."""
        return {
            "sketch": (
                other if self._store.is_blank("sketch") else self.read().merge(other)
            ).table
        }


class RunningSketch(StatefulStreamJob):
    """Maintain a Count Sketch of the ``item`` column.

    Each micro-batch is sketched separately and merged into the stored sketch. A streaming aggregation
    over the cells could not pre-aggregate by item, and would hash every occurrence for every sketch row.
    """

    tables = StoredSketch.tables

    def __init__(
        self, spark: SparkSession, folder: str, spec: SketchSpec, interval: Interval
    ):
        super().__init__(spark, folder, sketch_settings(spec, interval))
        self._sketch = StoredSketch(self.store, spec, interval)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return in_interval(stream_df, self._sketch.interval).select("item")

    def changes(self, batch_df: DataFrame) -> ChangeSet:
        return ChangeSet(
            replace=self._sketch.plus(
                Sketches.of_items(batch_df, self._sketch.spec, self._sketch.interval)
            )
        )

    def result(self) -> Sketches:
        return self._sketch.read()


class HeavyHitters(StatefulStreamJob):
    """Track frequent values of the ``item`` column with a mergeable Misra-Gries summary (Agarwal et al., 2012).

    Each micro-batch's counts are merged into at most ``capacity`` counters, which are then decremented by
    the largest evicted count. The sum of these decrements bounds every item's error, and is at most
    ``n / (capacity + 1)`` for ``n`` items in any order.
    """

    tables = {"counters": TableSpec("item bigint, counter bigint")}

    def __init__(self, spark: SparkSession, folder: str, capacity: int):
        require_positive(capacity=capacity)
        super().__init__(spark, folder, {"capacity": capacity})
        self._capacity = capacity

    @property
    def n_items(self) -> int:
        return self.store.notes.get("n_items", 0)

    @property
    def max_error(self) -> int:
        """The maximum overestimate of any item's frequency. Frequencies are never underestimated."""
        return self.store.notes.get("cuts", 0)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(F.col("item").isNotNull()).select(
            "item", F.lit(1).alias("counter")
        )

    def changes(self, batch_df: DataFrame) -> ChangeSet:
        stored_df = self.store.read("counters").withColumn("arrived", F.lit(0))
        combined_df = stored_df.unionByName(batch_df.withColumn("arrived", F.lit(1)))
        # The rollup's grand total row sorts first and provides the batch size without a second scan.
        merged_df = combined_df.rollup("item").agg(
            F.sum("counter").alias("counter"), F.sum("arrived").alias("arrived")
        )
        top_counters = materialize(
            merged_df.orderBy(F.desc("counter"), F.asc_nulls_first("item")).limit(
                self._capacity + 2
            ),
            smallest=F.min("counter"),
            n_items=F.max("arrived"),
        )
        decrement = (
            top_counters.stats["smallest"]
            if top_counters.n_rows > self._capacity + 1
            else 0
        )
        retained_df = top_counters.frame.withColumn(
            "counter", F.col("counter") - decrement
        ).where("counter > 0 AND item IS NOT NULL")
        metadata = {
            "n_items": self.n_items + (top_counters.stats["n_items"] or 0),
            "cuts": self.max_error + decrement,
        }
        return ChangeSet(replace={"counters": retained_df}, notes=metadata)

    def result(self, min_support: Fraction) -> DataFrame:
        """Return ``item, est_freq`` for every item with a relative frequency of at least ``min_support``.

        Items just below the threshold may also be included.
        """
        if min_support <= Fraction(1, self._capacity + 1):
            raise ValueError(
                f"{self._capacity} counters cannot find every item with a share of {min_support}"
            )
        estimate = F.col("counter") + self.max_error
        return (
            self.store.read("counters")
            .where(estimate >= ceil(self.n_items * min_support))
            .select("item", estimate.cast("double").alias("est_freq"))
        )


class DistinctCounts(StatefulStreamJob):
    """Track the item count and approximate distinct count of each ``port``, with one HyperLogLog sketch per port.

    The relative standard error is ``1.04 / sqrt(2 ** precision)``: 0.6% using 32 KiB at the default precision.
    """

    tables = {
        "counts": TableSpec(
            "port bigint, n_items bigint, est_distinct bigint",
            lambda df: df.groupBy("port").agg(
                F.max("n_items").alias("n_items"),
                F.max_by("est_distinct", "n_items").alias("est_distinct"),
            ),
        )
    }

    def __init__(self, spark: SparkSession, folder: str, precision: int = 15):
        super().__init__(spark, folder, {"precision": precision})
        self._precision = precision

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg("item", self._precision))
        return stream_df.groupBy("port").agg(
            F.count("item").alias("n_items"), estimate.alias("est_distinct")
        )

    def changes(self, batch_df: DataFrame) -> ChangeSet:
        return ChangeSet(append={"counts": batch_df})

    def result(self) -> DataFrame:
        """Return ``port, n_items, est_distinct`` for each port."""
        return self.store.read("counts")
