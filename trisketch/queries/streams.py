"""Queries that run streaming jobs to completion over archived tables and return their final stored results."""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.jobs.sketch import THRESHOLD, run_sketch
from trisketch.operators.accuracy import top_k_estimates
from trisketch.plans.scratch import resolve_output_path, new_scratch_path
from trisketch.queries.accuracy import REPORT_COLUMNS
from trisketch.queries.items import INTERVAL
from trisketch.queries.sql import (
    GRAPH_CTES,
    IN_RANGE_PREDICATE,
    LINE_ITEM_CTES,
    same_color,
    sketch_report_sql,
    sketch_ctes,
    global_sketch_ctes,
)
from trisketch.sources.streams import count_replay_steps, replay
from trisketch.sources.tables import (
    read_colorings,
    read_sketch_spec,
    read_table,
    stream_table,
    table_path,
)
from trisketch.streaming.items import (
    BatchSizeTracker,
    HourlyTopItems,
    RunningFrequencies,
    ingest_items,
    parse_item_lines,
)
from trisketch.streaming.moments import SecondMomentTrace
from trisketch.streaming.summaries import DistinctCounts, HeavyHitters, RunningSketch
from trisketch.streaming.threshold import FirstNItems, FirstNItemsSketch
from trisketch.streaming.triangles import DailyTriangleCounts, RunningTriangleEstimate


def _accepted_items_ctes(threshold: int | str) -> str:
    return f"""
accepted_batches AS (SELECT * FROM batches WHERE n_total - batch_size < {threshold}),
accepted AS (SELECT item FROM line_items JOIN accepted_batches USING (batch_time))"""


def _read_item_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_item_lines(stream_table(spark, data_dir, "stream_lines"))


def item_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid stream lines as integers, append them to a table, and read the table back.

    Malformed lines are quarantined.
    Columns: line_id, batch_time, item.
    """
    return ingest_items(
        stream_table(spark, data_dir, "stream_lines"),
        resolve_output_path(spark, "items"),
    ).items


ITEM_STREAM_SCAN_SQL = (
    f"WITH {LINE_ITEM_CTES} SELECT line_id, batch_time, item FROM line_items"
)


def stream_batch_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item count and running total for each batch of ``stream_lines``.

    Columns: batch_time, batch_size, n_total.
    """
    return (
        BatchSizeTracker(spark, resolve_output_path(spark, "ledger"))
        .catch_up(_read_item_stream(spark, data_dir))
        .result()
    )


STREAM_BATCH_SIZES_SQL = (
    f"WITH {LINE_ITEM_CTES} SELECT batch_time, batch_size, n_total FROM batches"
)


def stream_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact cumulative counts of items in 1..10000 over ``stream_lines``.

    Columns: item, freq.
    """
    job = RunningFrequencies(spark, resolve_output_path(spark, "frequencies"), INTERVAL)
    return job.catch_up(_read_item_stream(spark, data_dir)).result()


STREAM_FREQUENCIES_SQL = f"""
WITH {LINE_ITEM_CTES} SELECT item, count(*) AS freq FROM line_items WHERE {IN_RANGE_PREDICATE} GROUP BY item"""


def stream_count_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a width-100 sketch over ``stream_lines`` without per-item state and return its cells.

    Columns: row_id, bucket, counter.
    """
    job = RunningSketch(
        spark,
        resolve_output_path(spark, "sketch"),
        read_sketch_spec(spark, data_dir, 100),
        INTERVAL,
    )
    return job.catch_up(_read_item_stream(spark, data_dir)).result().cells()


STREAM_COUNT_SKETCH_SQL = f"""
WITH {LINE_ITEM_CTES}, {global_sketch_ctes(100, "line_items")},
grid AS (SELECT row_id, bucket::INTEGER AS bucket FROM sketch_hashes, range(100) AS buckets(bucket))
SELECT row_id, bucket, coalesce(counter, 0) AS counter FROM grid LEFT JOIN cells USING (row_id, bucket)"""


def stream_f2_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the exact second moment of ``stream_lines`` and its width-100 sketch estimate after each batch.

    Columns: batch_time, n_in_range, n_distinct, f2, f2_estimate.
    """
    job = SecondMomentTrace(
        spark,
        resolve_output_path(spark, "trace"),
        read_sketch_spec(spark, data_dir, 100),
        INTERVAL,
    )
    return job.catch_up(_read_item_stream(spark, data_dir)).result()


_ITEMS_SO_FAR = f"""
SELECT b.batch_time AS g, item FROM batches b JOIN line_items i ON i.batch_time <= b.batch_time WHERE {IN_RANGE_PREDICATE}"""

STREAM_F2_TRACE_SQL = f"""
WITH {LINE_ITEM_CTES}, {sketch_ctes(_ITEMS_SO_FAR, 100)}
SELECT batch_time, coalesce(n, 0) AS n_in_range, coalesce(n_distinct, 0) AS n_distinct, f2, f2_estimate
FROM batches LEFT JOIN totals ON totals.g = batch_time LEFT JOIN moments ON moments.g = batch_time"""


def stream_first_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``stream_lines`` until the item count reaches half the line count, and summarize the consumed items.

    Batches are consumed whole, in chronological order.
    Columns: threshold, n_batches, last_batch_time, n_total, n_in_range, n_distinct, f2.
    """
    archived_lines = read_table(spark, data_dir, "stream_lines")
    job = FirstNItems(
        spark,
        resolve_output_path(spark, "first-items"),
        INTERVAL,
        (archived_lines.count() + 1) // 2,
    )
    for lines in replay(archived_lines, 3, new_scratch_path(spark, "inbox")):
        if job.run(lines):
            break
    return job.summary()


_HALF_THE_LINES = "(SELECT (count(*) + 1) // 2 FROM stream_lines)"

STREAM_FIRST_N_SQL = f"""
WITH {LINE_ITEM_CTES}, {_accepted_items_ctes(_HALF_THE_LINES)}
SELECT {_HALF_THE_LINES} AS threshold,
       (SELECT count(*) FROM accepted_batches) AS n_batches,
       (SELECT max(batch_time) FROM accepted_batches) AS last_batch_time,
       (SELECT count(*) FROM accepted) AS n_total,
       coalesce(sum(freq), 0)::BIGINT AS n_in_range,
       count(*) AS n_distinct,
       sum(freq::HUGEINT * freq) / sum(freq) ** 2 AS f2
FROM (SELECT count(*) AS freq FROM accepted WHERE {IN_RANGE_PREDICATE} GROUP BY item)"""


def stream_sketch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sketch job on ``stream_lines`` with a threshold of ten million items, width 100 and k = 10.

    Columns: n_total, n_in_range, n_distinct, avg_rel_error, f2, f2_estimate.
    """
    spec = read_sketch_spec(spark, data_dir, 100)
    source_path = table_path(data_dir, "stream_lines")
    output_path = resolve_output_path(spark, "sketch-program")
    result = run_sketch(
        spark,
        spec.depth,
        spec.width,
        INTERVAL.lo,
        INTERVAL.hi,
        10,
        source_path,
        output_path,
        spec=spec,
    )
    return result.report.select(*REPORT_COLUMNS)


STREAM_SKETCH_JOB_SQL = f"""
WITH {LINE_ITEM_CTES}, {_accepted_items_ctes(THRESHOLD)}, {global_sketch_ctes(100, "accepted")}
{sketch_report_sql("SELECT count(*) FROM accepted", 10)}"""


def stream_sketch_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a sketch job partway through its input, resume it from persisted state, and return the top ten
    items.

    Columns: item, freq, est_freq, n_total.
    """
    spec = read_sketch_spec(spark, data_dir, 100)
    state_dir = resolve_output_path(spark, "restarted-sketch")
    archived_lines = read_table(spark, data_dir, "stream_lines")
    n_replay_steps = max(count_replay_steps(archived_lines, THRESHOLD // 2), 2)
    # Simulate a restart: each new job instance restores its state only from state_dir.
    create_job = partial(FirstNItemsSketch, spark, state_dir, spec, INTERVAL, THRESHOLD)
    for lines in replay(
        archived_lines, n_replay_steps, new_scratch_path(spark, "inbox")
    ):
        if create_job().run(lines):
            break
    job = create_job()
    top_items = top_k_estimates(job.counts(), job.sketch(), 10)
    return top_items.select(
        "item", "freq", "est_freq", F.lit(job.n_total).cast("long").alias("n_total")
    )


STREAM_SKETCH_RESTART_SQL = f"""
WITH {LINE_ITEM_CTES}, {_accepted_items_ctes(THRESHOLD)}, {global_sketch_ctes(100, "accepted")}
SELECT item, freq, est_freq, (SELECT count(*) FROM accepted) AS n_total FROM estimates WHERE place <= 10"""


def stream_hourly_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items, including ties, per stream and hourly tumbling window.

    Rows are counted in their event-time window no matter how late they arrive.
    Columns: port, hour_start, item, freq, freq_rank.
    """
    job = HourlyTopItems(spark, resolve_output_path(spark, "hourly-top"), INTERVAL, 10)
    return job.catch_up(stream_table(spark, data_dir, "stream_items")).result()


STREAM_HOURLY_TOP_ITEMS_SQL = f"""
SELECT port, hour_start, item, count(*) AS freq,
       (rank() OVER (PARTITION BY port, hour_start ORDER BY count(*) DESC))::INTEGER AS freq_rank
FROM (SELECT port, date_trunc('hour', batch_time) AS hour_start, item FROM stream_items WHERE {IN_RANGE_PREDICATE})
GROUP BY port, hour_start, item QUALIFY freq_rank <= 10"""


def stream_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that make up at least 1/200 of the combined streams, using 2000 counters and no range filter.

    Columns: item, est_freq.
    """
    job = HeavyHitters(
        spark, resolve_output_path(spark, "heavy-hitters"), capacity=2000
    )
    return job.catch_up(stream_table(spark, data_dir, "stream_items")).result(
        Fraction(1, 200)
    )


def stream_distinct_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stream's item count and approximate distinct count, using 32 KiB of state per stream.

    Columns: port, n_items, est_distinct.
    """
    job = DistinctCounts(spark, resolve_output_path(spark, "distinct-counts"))
    return job.catch_up(stream_table(spark, data_dir, "stream_items")).result()


def stream_triangle_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally estimate the edge stream's triangle count for each archived coloring, using eight colors.

    Columns: run_id, kept_edges, estimate.
    """
    job = RunningTriangleEstimate(
        spark,
        resolve_output_path(spark, "estimates"),
        read_colorings(spark, data_dir, 8),
    )
    return job.catch_up(stream_table(spark, data_dir, "graph_edges")).result()


STREAM_TRIANGLE_ESTIMATE_SQL = f"""
WITH {GRAPH_CTES}
SELECT run_id,
       (SELECT count(*) FROM edges WHERE {same_color(8, "src", "dst")}) AS kept_edges,
       64 * (SELECT count(*) FROM triangles WHERE {same_color(8, "v1", "v2", "v3")}) AS estimate
FROM colorings"""


def stream_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``edge_changes`` to ``graph_edges`` and return exact end-of-day edge and triangle counts.

    Columns: change_date, n_edges, triangles.
    """
    job = DailyTriangleCounts(
        spark,
        resolve_output_path(spark, "daily-counts"),
        read_table(spark, data_dir, "graph_edges"),
    )
    return job.catch_up(stream_table(spark, data_dir, "edge_changes")).result()


STREAM_TRIANGLE_COUNTS_SQL = f"""
WITH {GRAPH_CTES},
days AS (SELECT DISTINCT changed_at::DATE AS change_date FROM edge_changes),
history AS (
    SELECT src, dst, '-infinity'::TIMESTAMP AS changed_at, 0 AS change_id, true AS is_add FROM edges
    UNION ALL
    SELECT least(src, dst), greatest(src, dst), changed_at, change_id, is_add FROM edge_changes WHERE src <> dst
),
present AS MATERIALIZED (
    SELECT change_date AS day, src, dst FROM days JOIN history ON changed_at::DATE <= change_date
    GROUP BY ALL HAVING last(is_add ORDER BY changed_at, change_id)
),
closed AS (
    SELECT x.day, count(*) AS n
    FROM present x
    JOIN present y ON y.day = x.day AND y.src = x.dst
    JOIN present z ON z.day = x.day AND z.src = x.src AND z.dst = y.dst
    GROUP BY x.day
)
SELECT change_date, (SELECT count(*) FROM present WHERE day = change_date) AS n_edges, coalesce(n, 0) AS triangles
FROM days LEFT JOIN closed ON closed.day = change_date"""
