"""Queries that compare sketches with exact counts: accuracy reports, alerts and parameter sweeps."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from trisketch.functions.interval import Interval
from trisketch.functions.sketching import SketchSpec
from trisketch.operators import accuracy, sketch_studies
from trisketch.operators.frequencies import (
    ItemCounts,
    bucketize_values,
    count_in_interval,
    count_items,
)
from trisketch.operators.graph import degrees
from trisketch.operators.sketch_studies import SweepSetting
from trisketch.operators.sketches import Sketches
from trisketch.plans.scratch import resolve_output_path
from trisketch.queries.items import INTERVAL, PER_PORT
from trisketch.queries.sketches import count_archived_items
from trisketch.queries.sql import (
    GRAPH_CTES,
    IN_RANGE_PREDICATE,
    SIGN_EXPR,
    bucket,
    sketch_report_sql,
    sketch_ctes,
    per_port_sketch_ctes,
    global_sketch_ctes,
)
from trisketch.sources.files import write_table
from trisketch.sources.tables import read_sketch_spec, read_table

REPORT_COLUMNS = (
    "n_total",
    "n_in_range",
    "n_distinct",
    "avg_rel_error",
    "f2",
    "f2_estimate",
)

# Three sweeps, each varying one parameter: the interval, the width or the number of top items.
SWEEP_SETTINGS = (
    *(SweepSetting(1, hi, 30, 10) for hi in (1000, 5000, 10000, 15000)),
    *(SweepSetting(1, 10000, width, 30) for width in (15, 20, 50, 100)),
    *(SweepSetting(1, 10000, 100, k) for k in (10, 50, 100, 200)),
)

# Hash coefficients for the event value sketch: row_id, ha, hb, ga, gb.
EVENT_SKETCH_ROWS = (
    (0, 1237, 4099, 6011, 77),
    (1, 5003, 17, 911, 5323),
    (2, 2741, 6007, 3571, 1009),
    (3, 7151, 313, 4447, 7919),
    (4, 389, 2953, 1789, 2221),
)


def _materialize_and_sketch(
    counts: ItemCounts, spec: SketchSpec
) -> tuple[ItemCounts, Sketches]:
    materialized_counts = counts.saved()
    return materialized_counts, Sketches.build(materialized_counts, spec)


def top_k_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stream's top 10 items with exact and estimated counts, at sketch width 30.

    Ties are broken by ascending item.
    Columns: port, place, item, freq, est_freq.
    """
    counts, sketches = _materialize_and_sketch(
        count_archived_items(spark, data_dir, PER_PORT),
        read_sketch_spec(spark, data_dir, 30),
    )
    return accuracy.top_k_estimates(counts, sketches, 10)


TOP_K_LISTING_SQL = f"""
WITH {per_port_sketch_ctes(30)}
SELECT g AS port, place::INTEGER AS place, item, freq, est_freq FROM estimates WHERE place <= 10"""


def top_k_avg_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean relative error of each stream's top 10 items, including ties, at sketch width 30.

    Columns: port, n_top, avg_rel_error.
    """
    counts, sketches = _materialize_and_sketch(
        count_archived_items(spark, data_dir, PER_PORT),
        read_sketch_spec(spark, data_dir, 30),
    )
    return accuracy.top_k_error(counts, sketches, 10)


TOP_K_AVG_ERROR_SQL = f"""
WITH {per_port_sketch_ctes(30)}
SELECT g AS port, count(*) AS n_top, avg(rel_error) AS avg_rel_error FROM estimates WHERE freq_rank <= 10 GROUP BY g"""


def sketch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accuracy of a width-50 sketch on each stream's top 30 items and second moment.

    The report is also written to storage along with its parameters.
    Columns: port, n_total, n_in_range, n_distinct, n_top, avg_rel_error, f2, f2_estimate.
    """
    items_df = read_table(spark, data_dir, "stream_items")
    counts, sketches = _materialize_and_sketch(
        count_items(items_df, INTERVAL, PER_PORT), read_sketch_spec(spark, data_dir, 50)
    )
    report_df = write_table(
        accuracy.accuracy_report(counts, sketches, 30),
        resolve_output_path(spark, "sketch-report"),
    )
    return report_df.drop("depth", "width", "lo", "hi", "k")


SKETCH_REPORT_SQL = f"""
WITH {per_port_sketch_ctes(50)},
errors AS (SELECT g, count(*) AS n_top, avg(rel_error) AS avg_rel_error FROM estimates WHERE freq_rank <= 30 GROUP BY g)
SELECT g AS port, n_total, coalesce(n, 0) AS n_in_range, coalesce(n_distinct, 0) AS n_distinct,
       coalesce(n_top, 0) AS n_top, avg_rel_error, f2, f2_estimate
FROM (SELECT port AS g, count(item) AS n_total FROM stream_items GROUP BY port)
LEFT JOIN totals USING (g) LEFT JOIN errors USING (g) LEFT JOIN moments USING (g)"""


def event_value_sketch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accuracy of a 5 x 30 sketch of ``events.value``, binned into unit-width buckets 1..200.

    Columns: n_total, n_in_range, n_distinct, avg_rel_error, f2, f2_estimate.
    """
    counts, sketch = _materialize_and_sketch(
        count_items(
            bucketize_values(read_table(spark, data_dir, "events"), "value"),
            Interval(1, 200),
        ),
        SketchSpec.from_coefficients(EVENT_SKETCH_ROWS, 30),
    )
    return accuracy.accuracy_report(counts, sketch, 10).select(*REPORT_COLUMNS)


EVENT_VALUE_SKETCH_REPORT_SQL = f"""
WITH hashes(row_id, ha, hb, ga, gb) AS (VALUES {", ".join(map(str, EVENT_SKETCH_ROWS))}),
{sketch_ctes("SELECT 0 AS g, floor(value)::BIGINT + 1 AS item FROM events WHERE value >= 0 AND value < 200", 30, "hashes")}
{sketch_report_sql("SELECT count(*) FROM events WHERE isfinite(value)", 10)}"""


def sketch_hub_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 highest-degree vertices in ``graph_edges``, with estimates from a sketch of all edge endpoints.

    Columns: vertex, degree, est_degree.
    """
    endpoint_counts = ItemCounts(
        degrees(read_table(spark, data_dir, "graph_edges")).toDF("item", "freq")
    )
    counts, sketch = _materialize_and_sketch(
        endpoint_counts, read_sketch_spec(spark, data_dir, 100)
    )
    return (
        accuracy.top_k_estimates(counts, sketch, 10)
        .drop("place")
        .toDF("vertex", "degree", "est_degree")
    )


SKETCH_HUB_DEGREES_SQL = f"""
WITH {GRAPH_CTES}, {sketch_ctes("SELECT 0 AS g, vertex AS item FROM arcs", 100)}
SELECT item AS vertex, freq AS degree, est_freq AS est_degree FROM estimates WHERE place <= 10"""


def sketch_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate alerts from a width-100 sketch at a threshold of 1% of each stream, reporting hits, misses and
    false alarms.

    Columns: port, item, freq, est_freq, verdict.
    """
    counts, sketches = _materialize_and_sketch(
        count_archived_items(spark, data_dir, PER_PORT),
        read_sketch_spec(spark, data_dir, 100),
    )
    return accuracy.evaluate_threshold_alerts(counts, sketches, Fraction(1, 100))


SKETCH_THRESHOLD_ALERTS_SQL = f"""
WITH {per_port_sketch_ctes(100)},
asked AS (
    SELECT g, n, item, row_id, {bucket(100)} AS bucket, {SIGN_EXPR} AS sign
    FROM totals, range(1, 10001) AS items(item), sketch_hashes
),
answers AS (
    SELECT g, n, item, median(sign * coalesce(counter, 0)) AS est_freq
    FROM asked LEFT JOIN cells USING (g, row_id, bucket) GROUP BY ALL
),
judged AS (SELECT answers.*, coalesce(freq, 0) AS freq FROM answers LEFT JOIN freqs USING (g, item))
SELECT g AS port, item, freq, est_freq,
       CASE WHEN 100 * est_freq < n THEN 'missed' WHEN 100 * freq < n THEN 'false_alarm' ELSE 'hit' END AS verdict
FROM judged WHERE 100 * greatest(freq, est_freq) >= n"""


def sketch_error_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute estimation errors per power-of-two frequency band, at sketch width 100.

    Shows where collision noise from frequent items dominates the estimates of rare ones.
    Columns: band_start, n_items, n_negative, avg_abs_error, max_abs_error, avg_rel_error.
    """
    counts, sketch = _materialize_and_sketch(
        count_archived_items(spark, data_dir), read_sketch_spec(spark, data_dir, 100)
    )
    return accuracy.error_by_frequency(counts, sketch)


SKETCH_ERROR_BY_FREQUENCY_SQL = f"""
WITH {global_sketch_ctes(100)}
SELECT (2 ** floor(log2(freq)))::BIGINT AS band_start,
       count(*) AS n_items, count(*) FILTER (est_freq < 0) AS n_negative,
       avg(abs(freq - est_freq)) AS avg_abs_error, max(abs(freq - est_freq)) AS max_abs_error,
       avg(rel_error) AS avg_rel_error
FROM estimates GROUP BY band_start"""


def sketch_accuracy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a global sketch of all streams for each setting in ``SWEEP_SETTINGS``.

    Columns: hi, width, k, avg_rel_error, f2, f2_estimate.
    """
    widest_interval = Interval(1, max(setting.hi for setting in SWEEP_SETTINGS))
    counts = count_in_interval(
        read_table(spark, data_dir, "stream_items"), widest_interval
    ).saved()
    return sketch_studies.settings_sweep(
        counts, read_sketch_spec(spark, data_dir, 100), SWEEP_SETTINGS
    ).drop("lo")


SKETCH_ACCURACY_SWEEP_SQL = f"""
WITH settings AS (
    SELECT struct_pack(lo, hi, width, k) AS g
    FROM (VALUES {", ".join(str(tuple(setting)) for setting in SWEEP_SETTINGS)}) AS given(lo, hi, width, k)
),
{sketch_ctes("SELECT g, item FROM stream_items JOIN settings ON item BETWEEN g.lo AND g.hi", "g.width")},
errors AS (SELECT g, avg(rel_error) AS avg_rel_error FROM estimates WHERE freq_rank <= g.k GROUP BY g)
SELECT settings.g.hi, settings.g.width, settings.g.k, avg_rel_error, f2, f2_estimate
FROM settings LEFT JOIN errors USING (g) LEFT JOIN totals USING (g) LEFT JOIN moments USING (g)"""


def sketch_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-30 error and second-moment estimate at each depth of a width-100 sketch.

    Columns: depth, avg_rel_error, f2_estimate.
    """
    counts, sketch = _materialize_and_sketch(
        count_archived_items(spark, data_dir), read_sketch_spec(spark, data_dir, 100)
    )
    return sketch_studies.depth_sweep(counts, sketch, 30)


SKETCH_DEPTH_SWEEP_SQL = f"""
WITH {global_sketch_ctes(100)},
depths AS (SELECT row_id AS last_row, (row_number() OVER (ORDER BY row_id))::INTEGER AS depth FROM sketch_hashes),
errors AS (
    SELECT depth, abs(freq - median(sign * counter)) / freq AS rel_error
    FROM coordinates JOIN cells USING (row_id, bucket) JOIN depths ON row_id <= last_row
    WHERE item IN (SELECT item FROM estimates WHERE freq_rank <= 30) GROUP BY depth, item, freq
)
SELECT depth,
       (SELECT avg(rel_error) FROM errors WHERE errors.depth = depths.depth) AS avg_rel_error,
       (SELECT median(row_estimate) FROM row_moments WHERE row_id <= last_row) AS f2_estimate
FROM depths"""


def sketch_width_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest width in 15, 30, ... 15360 with a top-30 error of at most 5% for each stream, returning
    every attempt up to that width.

    Columns: port, width, avg_rel_error, met.
    """
    counts = count_archived_items(spark, data_dir, PER_PORT).saved()
    return sketch_studies.width_search(
        counts, read_sketch_spec(spark, data_dir, 15), 15360, 30, 0.05
    )


_ITEMS_PER_WIDTH = f"""
SELECT struct_pack(port, width := (15 << step)::INTEGER) AS g, item
FROM stream_items, range(11) AS steps(step) WHERE {IN_RANGE_PREDICATE}"""

SKETCH_WIDTH_SEARCH_SQL = f"""
WITH {sketch_ctes(_ITEMS_PER_WIDTH, "g.width")},
tried AS (
    SELECT g.port AS port, g.width AS width, avg(rel_error) AS avg_rel_error, round(avg_rel_error, 6) <= 0.05 AS met
    FROM estimates WHERE freq_rank <= 30 GROUP BY g
)
SELECT * FROM tried t WHERE NOT EXISTS (SELECT 1 FROM tried s WHERE s.port = t.port AND s.width < t.width AND s.met)"""
