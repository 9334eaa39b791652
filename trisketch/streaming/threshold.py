"""Streaming jobs that ingest whole batches of lines until an item count threshold is reached."""

from collections.abc import Callable, Mapping
from dataclasses import asdict
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.columns import total
from trisketch.functions.interval import Interval
from trisketch.functions.parsing import is_accepted, raising_malformed_input
from trisketch.functions.sketching import SketchSpec
from trisketch.operators.frequencies import ItemCounts, item_count_key
from trisketch.operators.sketches import Sketches, sketch_settings
from trisketch.plans.joins import join_aggregates
from trisketch.plans.scratch import ScratchTable, materialize
from trisketch.plans.windows import running_totals
from trisketch.sources.store import ChangeSet, TableSpec
from trisketch.sources.streams import (
    LINE_SCHEMA,
    read_line_stream,
    iter_time_range_filters,
)
from trisketch.streaming.base import StatefulStreamJob
from trisketch.streaming.items import BATCH_SIZES, ITEM_COUNTS, parse_item_lines
from trisketch.streaming.summaries import StoredSketch

_POLL_SECONDS = 0.05


class FirstNItems(StatefulStreamJob):
    """Compute exact counts of the first ``threshold`` items of a line stream, in whole batches.

    A batch is accepted if fewer than ``threshold`` items of any value precede it, so the batch that
    crosses the threshold is included in full. Micro-batches must arrive in time order, but may contain several
    batches or part of one. Malformed lines in accepted batches are quarantined, or raise
    ``MalformedInput`` if ``strict`` is set.
    """

    tables = {
        "batches": BATCH_SIZES,
        "tally": ITEM_COUNTS,
        "quarantine": TableSpec(
            "line_id bigint, batch_time timestamp_ntz, line string, n_lines bigint"
        ),
    }
    # Optional callback, invoked with each batch's timestamp and item count as soon as it is accepted.
    on_batch: Callable[[datetime, int], None] | None = None

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: Interval,
        threshold: int,
        strict: bool = False,
        settings: Mapping[str, Any] | None = None,
    ):
        if threshold < 0:
            raise ValueError(f"threshold must not be negative, got {threshold}")
        super().__init__(
            spark,
            folder,
            {"interval": asdict(interval), "threshold": threshold, **(settings or {})},
        )
        self.interval = interval
        self.threshold = threshold
        self._strict = strict

    @property
    def n_total(self) -> int:
        """The number of items accepted so far."""
        return self.store.notes.get("n_total", 0)

    @property
    def is_full(self) -> bool:
        return self.n_total >= self.threshold

    def run(self, lines_df: DataFrame, every: str | None = None) -> bool:
        """Consume the stream until the threshold is reached or, if ``every`` is not set, the input ends.

        Returns whether the threshold was reached. The query stops once the last batch is known to be
        complete: when a later batch arrives or the source has no more data.
        """
        if not self._is_closed:
            query = self.start(lines_df, every)
            try:
                with raising_malformed_input():
                    while not query.awaitTermination(_POLL_SECONDS):
                        if self._is_closed or (
                            every and self.is_full and _is_idle(query.status)
                        ):
                            break
            finally:
                query.stop()
        return self.is_full

    def play(self, recording_path: str) -> bool:
        """Replay a Parquet recording in place, resuming from the last batch that this job stored.

        Time ranges are read in order, so data far beyond the threshold is never parsed.
        Later batches may be appended to the recording between calls. Returns whether the threshold was reached.
        """
        lines_df = read_line_stream(self.spark, recording_path)
        static_df = self.spark.read.schema(LINE_SCHEMA).parquet(recording_path)
        time_filters = iter_time_range_filters(
            static_df, self.store.notes.get("last_time"), 2 * self.threshold
        )
        while (
            not self.is_full and (time_filter := next(time_filters, None)) is not None
        ):
            self._switch_stream()
            self.run(lines_df.where(time_filter))
        return self.is_full

    def counts(self) -> ItemCounts:
        return ItemCounts(self.store.read("tally"), self.interval)

    def batches(self) -> DataFrame:
        """Return ``batch_time, batch_size`` for each accepted batch."""
        return self.store.read("batches")

    def quarantine(self) -> DataFrame:
        """Return malformed lines as ``line_id, batch_time, line, n_lines``; duplicates without an ID share a row."""
        return self.store.read("quarantine")

    def summary(self) -> DataFrame:
        """Return a single row of ``threshold, n_batches, last_batch_time, n_total, n_in_range, n_distinct, f2``."""
        batch_stats_df = self.batches().agg(
            F.lit(self.threshold).cast("long").alias("threshold"),
            F.count("*").alias("n_batches"),
            F.max("batch_time").alias("last_batch_time"),
        )
        return join_aggregates(batch_stats_df, self.counts().moments(), ())

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_malformed = F.col("item").isNull()
        quarantine_cols = (
            F.when(is_malformed, F.col(name)).alias(name)
            for name in ("line_id", "line")
        )
        return parse_item_lines(stream_df).select(
            "batch_time",
            item_count_key(self.interval),
            is_malformed.alias("malformed"),
            *quarantine_cols,
        )

    def changes(self, batch_df: DataFrame) -> ChangeSet:
        if self._is_closed:
            return ChangeSet()
        # Scan the input lines only once. All later steps use the aggregated counts.
        batch_counts = materialize(
            batch_df.groupBy(*batch_df.columns).agg(F.count("*").alias("freq")),
            n_items=_count_valid_items(),
            last_time=self._latest_time(),
        )
        n_items, last_time = self._admit(batch_counts)
        accepted_df = batch_counts.frame.where(
            F.col("batch_time") <= F.lit(last_time).cast("timestamp_ntz")
        )
        valid_df = accepted_df.where(~F.col("malformed"))
        malformed_df = accepted_df.where(F.col("malformed"))
        if self._strict:
            malformed_df.select(
                is_accepted(~F.col("malformed"), F.col("line"), strict=True)
            ).first()
        counts = ItemCounts(ITEM_COUNTS.combine(valid_df), self.interval)
        return ChangeSet(
            append={
                "batches": valid_df.groupBy("batch_time").agg(
                    F.sum("freq").alias("batch_size")
                ),
                "tally": counts.tally,
                "quarantine": malformed_df.withColumnRenamed("freq", "n_lines"),
            },
            replace=self._derived_tables(counts),
            notes={
                "n_total": self.n_total + n_items,
                "last_time": last_time,
                "closed": last_time != batch_counts.stats["last_time"],
            },
        )

    def committed(self, changes: ChangeSet) -> None:
        if self.on_batch and changes.append:
            for batch_time, batch_size in (
                changes.append["batches"].orderBy("batch_time").toLocalIterator()
            ):
                self.on_batch(batch_time, batch_size)

    def _derived_tables(self, counts: ItemCounts) -> dict[str, DataFrame]:
        """Return replacement contents for derived tables, given the counts of the newly accepted items."""
        return {}

    @property
    def _is_closed(self) -> bool:
        """Whether a batch has been rejected, after which no more input is accepted."""
        return self.store.notes.get("closed", False)

    def _admit(self, batch_counts: ScratchTable) -> tuple[int, str | None]:
        """Return the number of items accepted from this micro-batch and the last accepted batch time."""
        if self.n_total + batch_counts.stats["n_items"] < self.threshold:
            return batch_counts.stats["n_items"], batch_counts.stats["last_time"]
        batch_sizes_df = batch_counts.frame.groupBy("batch_time").agg(
            _count_valid_items().alias("size")
        )
        starts_below_threshold = (
            F.col("through") - F.col("size") + self.n_total < self.threshold
        )
        accepted_df = running_totals(
            batch_sizes_df, "batch_time", {"through": "size"}
        ).where(starts_below_threshold | (F.col("batch_time") <= self._last_time()))
        return tuple(accepted_df.agg(total("size"), self._latest_time()).first())

    def _last_time(self) -> Column:
        return F.lit(self.store.notes.get("last_time")).cast("timestamp_ntz")

    def _latest_time(self) -> Column:
        return F.greatest(F.max("batch_time"), self._last_time()).cast("string")


class FirstNItemsSketch(FirstNItems):
    """:class:`FirstNItems` with a Count Sketch that is committed together with the exact counts."""

    tables = {**FirstNItems.tables, **StoredSketch.tables}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: SketchSpec,
        interval: Interval,
        threshold: int,
        strict: bool = False,
    ):
        super().__init__(
            spark, folder, interval, threshold, strict, sketch_settings(spec, interval)
        )
        self._sketch = StoredSketch(self.store, spec, interval)

    def sketch(self) -> Sketches:
        return self._sketch.read()

    def _derived_tables(self, counts: ItemCounts) -> dict[str, DataFrame]:
        return self._sketch.plus(Sketches.build(counts, self._sketch.spec))


def _count_valid_items() -> Column:
    return total(F.when(~F.col("malformed"), F.col("freq")))


def _is_idle(status: Mapping[str, Any]) -> bool:
    return status["message"].startswith("Waiting") and not status["isDataAvailable"]
