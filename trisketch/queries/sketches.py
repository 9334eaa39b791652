"""Queries that build Count Sketches of the archived streams and compute estimates from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.columns import truncate_to_hour
from trisketch.functions.sketching import SketchSpec
from trisketch.operators import sketch_algebra
from trisketch.operators.frequencies import ItemCounts, count_in_interval, count_items
from trisketch.operators.sketches import Sketches, item_coordinates
from trisketch.plans.scratch import resolve_output_path
from trisketch.queries.items import INTERVAL, PER_PORT
from trisketch.queries.sql import (
    IN_RANGE_PREDICATE,
    SIGN_EXPR,
    bucket,
    sketch_ctes,
    per_port_sketch_ctes,
    global_sketch_ctes,
)
from trisketch.sources.tables import read_sketch_spec, read_table


def count_archived_items(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ()
) -> ItemCounts:
    """Count in-range items in ``stream_items``, grouped by any of ``port``, ``batch_date`` and ``hour_start``."""
    batch_time = F.col("batch_time")
    period_columns = {
        "batch_date": batch_time.cast("date"),
        "hour_start": truncate_to_hour(batch_time),
    }
    return count_in_interval(
        read_table(spark, data_dir, "stream_items").withColumns(period_columns),
        INTERVAL,
        by,
    )


def _build_port_sketches(spark: SparkSession, data_dir: str, width: int) -> Sketches:
    counts = count_items(
        read_table(spark, data_dir, "stream_items"), INTERVAL, PER_PORT
    )
    return Sketches.build(counts, read_sketch_spec(spark, data_dir, width))


def sketch_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bucket and sign of each distinct item in ``probe_items`` for every row of a width-100 sketch.

    Columns: item, row_id, bucket, sign.
    """
    return item_coordinates(
        read_table(spark, data_dir, "probe_items"),
        read_sketch_spec(spark, data_dir, 100),
    )


SKETCH_COORDINATES_SQL = f"""
SELECT item, row_id, {bucket(100)} AS bucket, {SIGN_EXPR} AS sign
FROM (SELECT DISTINCT item FROM probe_items WHERE item IS NOT NULL), sketch_hashes"""


def count_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a width-100 sketch per stream, write it with its hashes, interval and item count, and return one
    row per cell.

    Columns: port, row_id, bucket, counter.
    """
    return (
        _build_port_sketches(spark, data_dir, 100)
        .write(resolve_output_path(spark, "sketches"))
        .cells()
    )


COUNT_SKETCH_SQL = f"""
WITH {per_port_sketch_ctes(100)},
grid AS (
    SELECT g, row_id, bucket::INTEGER AS bucket
    FROM (SELECT DISTINCT port AS g FROM stream_items), sketch_hashes, range(100) AS buckets(bucket)
)
SELECT g AS port, row_id, bucket, coalesce(counter, 0) AS counter FROM grid LEFT JOIN cells USING (g, row_id, bucket)"""


def sketch_point_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the item frequency for each row of ``probe_items`` using one width-100 sketch of all streams.

    Estimates can be negative.
    Columns: probe_id, item, est_freq.
    """
    sketch = Sketches.build(
        count_archived_items(spark, data_dir), read_sketch_spec(spark, data_dir, 100)
    )
    return sketch.estimate(read_table(spark, data_dir, "probe_items"))


SKETCH_POINT_ESTIMATES_SQL = f"""
WITH {global_sketch_ctes(100)},
requests AS (SELECT probe_id, item, row_id, {bucket(100)} AS bucket, {SIGN_EXPR} AS sign FROM probe_items, sketch_hashes)
SELECT probe_id, item, median(sign * coalesce(counter, 0)) AS est_freq
FROM requests LEFT JOIN cells USING (row_id, bucket) GROUP BY probe_id, item"""


def wide_sketch_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the item frequency for each row of ``probe_items`` using a stored 9 x 4096 sketch with seeded
    hashes that covers the full 64-bit range.

    Columns: probe_id, item, est_freq.
    """
    sketch = Sketches.of_items(
        read_table(spark, data_dir, "stream_items"),
        SketchSpec.draw(9, 4096, prime=None),
    )
    return sketch.write(resolve_output_path(spark, "wide-sketch")).estimate(
        read_table(spark, data_dir, "probe_items")
    )


def f2_row_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stream's normalized second moment from every row of a width-100 sketch, and include the
    median across rows.

    Columns: port, row_id, row_estimate, f2_estimate.
    """
    return _build_port_sketches(spark, data_dir, 30).f2_by_row()


F2_ROW_ESTIMATES_SQL = f"""
WITH {per_port_sketch_ctes(30)},
grid AS (SELECT g, row_id FROM (SELECT DISTINCT port AS g FROM stream_items), sketch_hashes)
SELECT g AS port, row_id, row_estimate, f2_estimate
FROM grid LEFT JOIN row_moments USING (g, row_id) LEFT JOIN moments USING (g)"""


def f2_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stream's normalized second moment using a width-100 sketch.

    Columns: port, f2_estimate.
    """
    return _build_port_sketches(spark, data_dir, 100).f2()


F2_ESTIMATE_SQL = f"""
WITH {per_port_sketch_ctes(100)}
SELECT g AS port, f2_estimate FROM (SELECT DISTINCT port AS g FROM stream_items) LEFT JOIN moments USING (g)"""


def sketch_heavy_changers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten items by absolute frequency change, estimated by subtracting the prior day's sketch.

    Columns: batch_date, item, est_change, true_change.
    """
    counts = count_archived_items(spark, data_dir, ["batch_date"]).saved()
    daily_sketches = Sketches.build(counts, read_sketch_spec(spark, data_dir, 100))
    return sketch_algebra.heavy_changers(counts, daily_sketches, "batch_date", 10)


SKETCH_HEAVY_CHANGERS_SQL = f"""
WITH {sketch_ctes(f"SELECT batch_time::DATE AS g, item FROM stream_items WHERE {IN_RANGE_PREDICATE}", 100)},
changes AS (
    SELECT today.g AS batch_date, item, sum(if(freqs.g = today.g, freq, -freq))::BIGINT AS true_change
    FROM totals today JOIN totals yesterday ON yesterday.g = today.g - 1 JOIN freqs ON freqs.g IN (today.g, yesterday.g)
    GROUP BY ALL
),
located AS (SELECT changes.*, row_id, {bucket(100)} AS bucket, {SIGN_EXPR} AS sign FROM changes, sketch_hashes)
SELECT batch_date, item, median(sign * (coalesce(new.counter, 0) - coalesce(old.counter, 0))) AS est_change, true_change
FROM located l
LEFT JOIN cells new ON new.g = batch_date AND new.row_id = l.row_id AND new.bucket = l.bucket
LEFT JOIN cells old ON old.g = batch_date - 1 AND old.row_id = l.row_id AND old.bucket = l.bucket
GROUP BY batch_date, item, true_change
QUALIFY row_number() OVER (PARTITION BY batch_date ORDER BY abs(est_change) DESC, item) <= 10"""


def sketch_join_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact join cardinality on ``item`` for each pair of streams, and estimate it from the inner
    product of their sketches.

    Columns: port_a, port_b, join_size, join_estimate.
    """
    counts = count_archived_items(spark, data_dir, PER_PORT).saved()
    return sketch_algebra.join_sizes(
        counts, Sketches.build(counts, read_sketch_spec(spark, data_dir, 100))
    )


SKETCH_JOIN_SIZES_SQL = f"""
WITH {per_port_sketch_ctes(100)},
by_row AS (
    SELECT x.g AS port_a, y.g AS port_b,
           (SELECT coalesce(sum(p.counter::HUGEINT * q.counter), 0)::DOUBLE
            FROM cells p JOIN cells q USING (row_id, bucket)
            WHERE p.g = x.g AND q.g = y.g AND p.row_id = h.row_id) AS product
    FROM totals x, totals y, sketch_hashes h WHERE x.g < y.g
)
SELECT port_a, port_b,
       (SELECT coalesce(sum(p.freq::HUGEINT * q.freq), 0)::DOUBLE FROM freqs p JOIN freqs q USING (item)
        WHERE p.g = port_a AND q.g = port_b) AS join_size,
       median(product) AS join_estimate
FROM by_row GROUP BY port_a, port_b"""


def sketch_sliding_f2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stream's second moment over a six-hour window that slides hourly.

    Hourly sketches are written once and summed per window.
    Columns: port, hour_start, n_in_range, f2_estimate.
    """
    counts = count_archived_items(spark, data_dir, ["port", "hour_start"])
    hourly_sketches = Sketches.build(counts, read_sketch_spec(spark, data_dir, 100))
    stored_sketches = hourly_sketches.write(
        resolve_output_path(spark, "hourly-sketches")
    )
    return sketch_algebra.sliding_window_sketches(stored_sketches, "hour_start", 6).f2(
        keep=["n_in_range"]
    )


_WINDOWED_ITEMS = f"""
WITH hourly AS (SELECT port, date_trunc('hour', batch_time) AS hour_start, item FROM stream_items WHERE {IN_RANGE_PREDICATE})
SELECT struct_pack(w.port, w.hour_start) AS g, item
FROM (SELECT DISTINCT port, hour_start FROM hourly) w
JOIN hourly h ON h.port = w.port AND h.hour_start BETWEEN w.hour_start - INTERVAL 5 HOUR AND w.hour_start"""

SKETCH_SLIDING_F2_SQL = f"""
WITH {sketch_ctes(_WINDOWED_ITEMS, 100)}
SELECT totals.g.port, totals.g.hour_start, n AS n_in_range, f2_estimate FROM totals JOIN moments USING (g)"""
