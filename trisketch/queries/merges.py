"""Queries that incrementally merge batches of archived data into stored tables and read back the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.jobs.merges import EdgeTable, FrequencyTable, SketchHistory
from trisketch.operators.sketches import Sketches
from trisketch.plans.scratch import resolve_output_path
from trisketch.queries.items import INTERVAL
from trisketch.queries.sketches import count_archived_items
from trisketch.queries.sql import GRAPH_CTES, IN_RANGE_PREDICATE, sketch_ctes
from trisketch.sources.streams import split_by_key_range
from trisketch.sources.tables import read_sketch_spec, read_table

N_DELIVERIES = 3


def edge_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the ``edge_changes`` changelog into ``graph_edges`` in arrival order and return the current edges
    with their last change timestamps.

    Columns: src, dst, changed_at.
    """
    table = EdgeTable(spark, resolve_output_path(spark, "edge-table"))
    table.load(read_table(spark, data_dir, "graph_edges"))
    batches = split_by_key_range(
        read_table(spark, data_dir, "edge_changes"), "change_id", N_DELIVERIES
    )
    for batch_index, changes in enumerate(batches):
        table.merge(changes, f"delivery {batch_index}")
    table.compact()
    return table.edges()


EDGE_CHANGES_MERGE_SQL = f"""
WITH {GRAPH_CTES},
decided AS (
    SELECT least(src, dst) AS low, greatest(src, dst) AS high, changed_at, is_add FROM edge_changes WHERE src <> dst
    QUALIFY row_number() OVER (PARTITION BY low, high ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT coalesce(low, src) AS src, coalesce(high, dst) AS dst, changed_at
FROM edges FULL JOIN decided ON low = src AND high = dst WHERE coalesce(is_add, true)"""


def frequency_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ``stream_items`` in chronological batches and return the stored counts of all items per
    stream.

    Columns: port, item, freq, first_seen, last_seen.
    """
    table = FrequencyTable(spark, resolve_output_path(spark, "frequency-table"))
    batches = split_by_key_range(
        read_table(spark, data_dir, "stream_items"), "batch_time", N_DELIVERIES
    )
    for batch_index, items in enumerate(batches):
        table.upsert(items, f"delivery {batch_index}")
    table.compact()
    return table.frequencies()


FREQUENCY_UPSERT_SQL = """
SELECT port, item, count(*) AS freq, min(batch_time) AS first_seen, max(batch_time) AS last_seen
FROM stream_items WHERE item IS NOT NULL GROUP BY port, item"""


def sketch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored daily sketches and return a snapshot of the cumulative sketch for each date.

    Earlier dates are merged in a single backfill, then the latest date as a daily incremental load.
    Columns: as_of_date, row_id, bucket, counter, n_in_range.
    """
    spec = read_sketch_spec(spark, data_dir, 100)
    batch_date = F.col("batch_date")
    counts = count_archived_items(spark, data_dir, ["batch_date"])
    daily_sketches = Sketches.build(counts, spec).write(
        resolve_output_path(spark, "daily-sketches")
    )
    latest_date = daily_sketches.table.agg(F.max(batch_date)).scalar()
    history = SketchHistory(
        spark, resolve_output_path(spark, "sketch-history"), spec, INTERVAL
    )
    history.merge(daily_sketches.where(batch_date < latest_date))
    history.merge(daily_sketches.where(batch_date == latest_date))
    return history.running().cells(keep=["n_in_range"])


_ITEMS_UP_TO_EACH_DATE = f"""
WITH dated AS (SELECT batch_time::DATE AS day, item FROM stream_items WHERE {IN_RANGE_PREDICATE})
SELECT g, item FROM (SELECT DISTINCT day AS g FROM dated) JOIN dated ON day <= g"""

SKETCH_MERGE_SQL = f"""
WITH {sketch_ctes(_ITEMS_UP_TO_EACH_DATE, 100)},
grid AS (SELECT g, n, row_id, bucket::INTEGER AS bucket FROM totals, sketch_hashes, range(100) AS buckets(bucket))
SELECT g AS as_of_date, row_id, bucket, coalesce(counter, 0) AS counter, n AS n_in_range
FROM grid LEFT JOIN cells USING (g, row_id, bucket)"""
