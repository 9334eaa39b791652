"""Exact aggregations over unbounded item streams, independent of arrival order and micro-batch boundaries."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.columns import truncate_to_hour
from trisketch.functions.interval import Interval
from trisketch.functions.parsing import is_accepted, parse_item
from trisketch.operators.frequencies import ItemCounts, count_in_interval
from trisketch.plans.joins import fits_one_task
from trisketch.plans.windows import running_totals
from trisketch.sources.store import ChangeSet, TableSpec, merge_by_key
from trisketch.sources.streams import ingest
from trisketch.streaming.base import StatefulStreamJob

BATCH_SIZES = TableSpec(
    "batch_time timestamp_ntz, batch_size bigint",
    merge_by_key("batch_time", batch_size=F.sum),
)
ITEM_COUNTS = TableSpec("item bigint, freq bigint", merge_by_key("item", freq=F.sum))


@dataclass(frozen=True)
class IngestedItems:
    """All input lines, split into valid ``items`` and ``quarantine``, each with ``line_id`` and ``batch_time``."""

    items: DataFrame
    quarantine: DataFrame


def parse_item_lines(lines: DataFrame) -> DataFrame:
    """Add an ``item`` column, null for malformed lines, to a batch or streaming DataFrame."""
    # The generator blocks predicate pushdown, so each line is parsed once however many filters follow.
    return lines.select(
        "*", F.explode(F.array(parse_item(F.col("line")))).alias("item")
    )


def ingest_items(lines: DataFrame, folder: str, strict: bool = False) -> IngestedItems:
    """Incrementally load a line stream into a typed table in ``folder``.

    With ``strict``, a malformed line raises ``MalformedInput``.
    """
    well_formed = F.col("item").isNotNull()
    line = F.col("line")
    parsed_df = parse_item_lines(lines).withColumns(
        {
            "accepted": is_accepted(well_formed, line, strict),
            "line": F.when(~well_formed, line),
        }
    )
    items, quarantine = ingest(parsed_df, folder)
    metadata_cols = "line_id", "batch_time"
    return IngestedItems(
        items.select(*metadata_cols, "item"), quarantine.select(*metadata_cols, "line")
    )


class BatchSizeTracker(StatefulStreamJob):
    """Count the items in each batch of a ``batch_time, item`` stream."""

    tables = {"batches": BATCH_SIZES}

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(F.col("item").isNotNull()).select("batch_time")

    def changes(self, batch: DataFrame) -> ChangeSet:
        return ChangeSet(
            append={
                "batches": batch.groupBy("batch_time").agg(
                    F.count("*").alias("batch_size")
                )
            }
        )

    def result(self) -> DataFrame:
        """Return ``batch_time, batch_size, n_total``, where ``n_total`` is the cumulative item count."""
        return running_totals(
            self.store.read("batches"), "batch_time", {"n_total": "batch_size"}
        )


class RunningFrequencies(StatefulStreamJob):
    """Maintain exact frequencies of the items within an interval, using Spark's state store.

    Each micro-batch appends its updated totals. Totals only increase, so an item's maximum is its latest.
    """

    tables = {
        "frequencies": TableSpec(
            "item bigint, freq bigint", merge_by_key("item", freq=F.max)
        )
    }

    def __init__(self, spark: SparkSession, folder: str, interval: Interval):
        super().__init__(spark, folder, {"interval": asdict(interval)})
        self._interval = interval
        self.has_large_state = not fits_one_task(spark, interval.size)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return count_in_interval(stream, self._interval).tally

    def changes(self, batch: DataFrame) -> ChangeSet:
        return ChangeSet(append={"frequencies": batch})

    def result(self) -> DataFrame:
        """Return ``item, freq``, counted from the start of the stream."""
        return self.store.read("frequencies")


class HourlyTopItems(StatefulStreamJob):
    """Track the ``k`` most frequent items, with ties, per port and clock hour of a ``port, batch_time, item`` stream.

    There is no watermark, so late rows always update their hour. Counts only increase, so an item
    can enter the top k only in a micro-batch that updates its count. The new top k is therefore computed
    from the previous top k and the updated items, without rereading the hour's other counts.
    """

    has_large_state = True
    _GROUP = ("port", "hour_start")

    def __init__(self, spark: SparkSession, folder: str, interval: Interval, k: int):
        self._interval, self._k = interval, k
        schema = "port bigint, hour_start timestamp_ntz, item bigint, freq bigint, freq_rank int"
        self.tables = {"top": TableSpec(schema, self._merge_lists)}
        super().__init__(spark, folder, {"interval": asdict(interval), "k": k})

    def prepare(self, stream: DataFrame) -> DataFrame:
        hourly_df = stream.withColumn(
            "hour_start", truncate_to_hour(F.col("batch_time"))
        )
        return count_in_interval(hourly_df, self._interval, self._GROUP).tally

    def changes(self, batch: DataFrame) -> ChangeSet:
        return ChangeSet(append={"top": self._top(batch)})

    def result(self) -> DataFrame:
        """Return the top items as ``port, hour_start, item, freq, freq_rank``."""
        return self.store.read("top")

    def _top(self, counts: DataFrame) -> DataFrame:
        return ItemCounts(counts, self._interval, self._GROUP).top_with_ties(self._k)

    def _merge_lists(self, candidates: DataFrame) -> DataFrame:
        return self._top(
            candidates.groupBy(*self._GROUP, "item").agg(F.max("freq").alias("freq"))
        )
