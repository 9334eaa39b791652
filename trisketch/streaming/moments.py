"""Track a stream's exact and sketch-estimated second moment after every batch."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trisketch.functions.columns import array_median, divide_by_square, square, total
from trisketch.functions.interval import Interval
from trisketch.functions.sketching import SketchSpec, coordinates
from trisketch.operators.frequencies import item_count_key
from trisketch.operators.sketches import sketch_settings
from trisketch.plans.scratch import materialize
from trisketch.plans.windows import running_totals
from trisketch.sources.store import ChangeSet, TableSpec, merge_by_latest_revision
from trisketch.streaming.base import StatefulStreamJob
from trisketch.streaming.items import ITEM_COUNTS


class SecondMomentTrace(StatefulStreamJob):
    """Maintain one row of cumulative second-moment statistics per batch of a ``batch_time, item`` stream.

    Each micro-batch upserts the rows from its earliest batch time onward. For in-order data these are
    only its own rows; late-arriving items also cause all subsequent rows to be recomputed.
    """

    tables = {
        "batches": TableSpec("batch_time timestamp_ntz, item bigint, freq bigint"),
        "totals": ITEM_COUNTS,
        "trace": TableSpec(
            "batch_time timestamp_ntz, revision bigint,"
            " n_in_range bigint, n_distinct bigint, f2 double, f2_estimate double",
            merge_by_latest_revision("batch_time"),
        ),
    }

    def __init__(
        self, spark: SparkSession, folder: str, spec: SketchSpec, interval: Interval
    ):
        super().__init__(spark, folder, sketch_settings(spec, interval))
        self._spec, self._interval = spec, interval

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(F.col("item").isNotNull()).select(
            "batch_time", item_count_key(self._interval)
        )

    def changes(self, batch: DataFrame) -> ChangeSet:
        counts = batch.groupBy("batch_time", "item").agg(F.count("*").alias("freq"))
        new_counts = materialize(counts, first=F.min("batch_time").cast("string"))
        if not new_counts.n_rows:
            return ChangeSet()
        min_time = F.lit(new_counts.stats["first"]).cast("timestamp_ntz")
        later_df = self.store.read("batches").where(F.col("batch_time") > min_time)
        # Collapse all stored counts up to the earliest new batch into a single baseline at that time.
        baseline_df = (
            self.store.read("totals")
            .union(later_df.select("item", -F.col("freq")))
            .withColumn("batch_time", min_time)
        )
        trace_df = self._trace(
            baseline_df.unionByName(later_df).unionByName(new_counts.frame)
        )
        return ChangeSet(
            append={
                "batches": new_counts.frame,
                "totals": ITEM_COUNTS.combine(new_counts.frame),
                "trace": trace_df.withColumn("revision", F.lit(self.store.version)),
            }
        )

    def result(self) -> DataFrame:
        """Return ``batch_time, n_in_range, n_distinct, f2, f2_estimate`` for each batch."""
        return self.store.read("trace").drop("revision")

    def _trace(self, freq_deltas: DataFrame) -> DataFrame:
        """Accumulate per-batch deltas of the sums of squares, to avoid squaring every counter after every batch."""
        row_index = F.col("lane")
        delta = F.col("step")
        counter = F.col("counter")
        exact_index = self._spec.depth
        square_delta = square(counter) - square(counter - delta)
        delta_aggs = {
            "n_in_range": total(F.when(row_index == exact_index, delta)),
            "n_distinct": F.count_if(
                (row_index == exact_index) & (delta > 0) & (counter == delta)
            ),
            **{
                f"squares_{i}": total(F.when(row_index == i, square_delta))
                for i in range(exact_index + 1)
            },
        }
        per_batch = self._counter_steps(freq_deltas).groupBy("batch_time")
        batch_deltas = materialize(
            per_batch.agg(
                *(agg.alias(f"new_{name}") for name, agg in delta_aggs.items())
            )
        )
        *row_estimates, f2 = (
            divide_by_square(F.col(f"squares_{i}"), F.col("n_in_range"))
            for i in range(exact_index + 1)
        )
        return running_totals(
            batch_deltas.frame,
            "batch_time",
            {name: f"new_{name}" for name in delta_aggs},
        ).withColumns(
            {
                "f2": f2,
                "f2_estimate": array_median(
                    F.array(*row_estimates), len(row_estimates)
                ),
            }
        )

    def _counter_steps(self, freq_deltas: DataFrame) -> DataFrame:
        """Return each counter's per-batch delta and running total as ``lane, cell, batch_time, step, counter``.

        ``lane`` is the sketch row index. An extra final row holds the exact frequencies, with one cell per item.
        """
        exact_coords = F.expr(
            "array(struct(-1L AS row_id, item AS bucket, int(item IS NOT NULL) AS sign))"
        )
        exploded_coords = F.posexplode(
            F.concat(coordinates(self._spec, "item"), exact_coords)
        ).alias("lane", "place")
        return (
            freq_deltas.select("*", exploded_coords)
            .selectExpr(
                "batch_time",
                "lane",
                "place.bucket AS cell",
                "place.sign * freq AS step",
            )
            .groupBy("cell", "lane", "batch_time")
            .agg(total("step").alias("step"))
            .withColumn(
                "counter",
                F.sum("step").over(
                    Window.partitionBy("cell", "lane").orderBy("batch_time")
                ),
            )
        )
