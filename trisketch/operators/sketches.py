"""Build, persist, merge and query tables of Count Sketches."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trisketch.functions import sketching
from trisketch.functions.columns import array_median, total
from trisketch.functions.interval import ALL_ITEMS, Interval
from trisketch.functions.sketching import SketchSpec
from trisketch.operators.frequencies import ItemCounts, count_in_interval, in_interval
from trisketch.plans.joins import fits_one_task, union_by_name, join_group_values
from trisketch.sources.files import HadoopPath
from trisketch.sources.store import require_same_settings

SKETCH_COLUMNS = "n_in_range bigint, counters array<array<bigint>>"
_METADATA_FILE = "_sketch.json"


@dataclass(frozen=True)
class Sketches:
    """One sketch per group. ``table`` has the grouping columns, ``n_in_range`` and ``counters``."""

    table: DataFrame
    spec: SketchSpec
    interval: Interval
    by: tuple[str, ...] = ()

    @classmethod
    def build(cls, counts: ItemCounts, spec: SketchSpec) -> Sketches:
        """Build sketches from pre-aggregated counts, hashing each item once regardless of its frequency."""
        return cls(build_sketch_table(counts, spec), spec, counts.interval, counts.by)

    @classmethod
    def of_items(
        cls, items: DataFrame, spec: SketchSpec, interval: Interval = ALL_ITEMS
    ) -> Sketches:
        """Build a single sketch of the ``item`` column when exact counts are not needed.

        Items in a narrow interval are pre-aggregated, which avoids most of the hashing. Items in a wide
        interval are aggregated directly into sketch cells, so each task shuffles at most one sketch.
        """
        if fits_one_task(items.sparkSession, interval.size):
            return cls.build(count_in_interval(items, interval), spec)
        occurrences = in_interval(items, interval).select(
            "item", F.lit(1).alias("freq")
        )
        return cls.build(ItemCounts(occurrences, interval), spec)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Sketches:
        """Load sketches saved by :meth:`write`, along with their build parameters."""
        metadata = json.loads((HadoopPath(spark, path) / _METADATA_FILE).read_text())
        table = spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(path)
        return cls(
            table,
            SketchSpec.from_dict(metadata),
            Interval(**metadata["interval"]),
            tuple(metadata["by"]),
        )

    def write(self, path: str) -> Sketches:
        """Write the sketches and their metadata (hashes, width, interval) to a new directory, then reload them."""
        spark = self.table.sparkSession
        self.table.write.parquet(path)
        metadata = {
            **self.settings,
            "by": self.by,
            "schema": self.table.schema.jsonValue(),
        }
        (HadoopPath(spark, path) / _METADATA_FILE).publish_text(json.dumps(metadata))
        return Sketches.read(spark, path)

    @property
    def settings(self) -> dict:
        return sketch_settings(self.spec, self.interval)

    def where(self, condition: Column) -> Sketches:
        """Return the sketches of the groups that match ``condition``."""
        return replace(self, table=self.table.where(condition))

    def merge(self, *others: Sketches) -> Sketches:
        """Sum sketches per group. The result is identical to sketching the combined input."""
        for other in others:
            require_same_settings(
                {**self.settings, "by": self.by}, {**other.settings, "by": other.by}
            )
        return replace(
            self,
            table=merge_sketches(
                union_by_name(self.table, *(other.table for other in others)), self.by
            ),
        )

    def cells(self, keep: Sequence[str] = ()) -> DataFrame:
        """Return ``row_id, bucket, counter`` and the ``keep`` columns for every cell, including zeros."""
        zero_padding = F.array_repeat(
            F.lit(0).cast("long"), self.spec.width - self.spec.stored_width
        )
        cells = F.posexplode(F.concat("counters", zero_padding)).alias(
            "bucket", "counter"
        )
        sketch_rows = self.table.select(
            *self.by, *keep, F.posexplode("counters").alias("row", "counters")
        )
        return sketch_rows.select(*self.by, self._row_id("row"), cells, *keep)

    def attach_to(self, df: DataFrame, max_group_rows: int | None = None) -> DataFrame:
        """Join each group's ``n_in_range`` and ``counters`` onto ``df``."""
        return join_group_values(df, self.table, self.by, max_group_rows)

    def estimate(self, df: DataFrame, max_group_rows: int | None = None) -> DataFrame:
        """Add ``est_freq`` for the ``item`` of every row whose group has a sketch.

        A single sketch is broadcast, so ``df`` is not shuffled.
        """
        return self.attach_to(df, max_group_rows).select(
            *df.columns, estimated_frequency(self.spec)
        )

    def f2(self, keep: Sequence[str] = ()) -> DataFrame:
        """Return ``f2_estimate``, the median of the sketch rows' estimates of the normalised second moment."""
        return self._with_f2().select(*self.by, *keep, "f2_estimate")

    def f2_by_row(self) -> DataFrame:
        """Return each sketch row's estimate and the overall median as ``row_id, row_estimate, f2_estimate``."""
        sketch_rows = self._with_f2().select(
            "*", F.posexplode("row_estimates").alias("row", "row_estimate")
        )
        return sketch_rows.select(
            *self.by, self._row_id("row"), "row_estimate", "f2_estimate"
        )

    def _with_f2(self) -> DataFrame:
        estimates = sketching.row_f2("counters", "n_in_range").alias("row_estimates")
        median = array_median(F.col("row_estimates"), self.spec.depth)
        return self.table.select("*", estimates).withColumn("f2_estimate", median)

    def _row_id(self, index_column: str) -> Column:
        return (
            F.lit([row.row_id for row in self.spec.rows])[F.col(index_column)]
            .cast("long")
            .alias("row_id")
        )


def sketch_settings(spec: SketchSpec, interval: Interval) -> dict:
    """Return the settings that must match for two sketches to be merged."""
    return {**asdict(spec), "interval": asdict(interval)}


def estimated_frequency(spec: SketchSpec) -> Column:
    """Compute ``est_freq`` from the ``item`` and ``counters`` columns."""
    return sketching.point_estimate(spec, "counters", "item").alias("est_freq")


def item_coordinates(items: DataFrame, spec: SketchSpec) -> DataFrame:
    """Return ``item, row_id, bucket, sign`` for every distinct item and sketch row."""
    distinct_items = items.where(F.col("item").isNotNull()).select("item").distinct()
    return distinct_items.select("item", F.inline(sketching.coordinates(spec, "item")))


def build_sketch_table(
    counts: ItemCounts, spec: SketchSpec, width_column: str | None = None
) -> DataFrame:
    """Build the table for :meth:`Sketches.build`. The grouping column ``width_column`` can reduce each group's width."""
    width = (
        f"least({width_column}, {spec.stored_width})"
        if width_column
        else spec.stored_width
    )
    # Keep out-of-range items with weight 0 so that their group still gets an empty sketch.
    weighted_counts = counts.tally.selectExpr(
        "*", "if(item IS NULL, 0, freq) AS weight"
    )
    cells = (
        weighted_counts.select(
            "*",
            F.posexplode(sketching.coordinates(spec, "coalesce(item, 0)", width)).alias(
                "row", "cell"
            ),
        )
        .groupBy(*counts.by, F.expr(f"row * {width} + cell.bucket AS position"))
        .agg(
            F.expr("sum(cell.sign * weight) AS counter"),
            F.expr("sum(if(row = 0, weight, 0)) AS n_in_range"),
        )
    )
    return pack_cells(cells, counts.by, spec.depth, width)


def pack_cells(
    cells: DataFrame, by: Sequence[str], depth: int, width: int | str
) -> DataFrame:
    """Aggregate ``position, counter, n_in_range`` rows (at most ``depth * width`` per group) into dense sketches."""
    grouped_cells = cells.groupBy(*by).agg(
        total("n_in_range").alias("n_in_range"),
        F.expr("sort_array(collect_list(struct(position, counter))) AS cells"),
    )
    row_slices = ", ".join(
        f"slice(flat, {row} * {width} + 1, {width})" for row in range(depth)
    )
    dense_cells = grouped_cells.withColumn(
        "flat", sketching.to_dense("cells", f"{depth} * {width}")
    )
    return dense_cells.select(
        *by, "n_in_range", F.expr(f"array({row_slices}) AS counters")
    )


def merge_sketches(
    table: DataFrame, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Sum each group's sketches and compute any ``extra_aggs``. Assumes only a few sketches per group."""
    return (
        table.groupBy(*by)
        .agg(
            F.sum("n_in_range").alias("n_in_range"),
            F.collect_list("counters").alias("counters"),
            *extra_aggs,
        )
        .withColumn("counters", sketching.sum_sketches("counters"))
    )
