"""Test that streaming jobs match batch results regardless of micro-batch boundaries, restarts and replays."""

import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.support import (
    MicroBatchSource,
    read_table_rows,
    assert_same_rows,
    make_timestamp,
    frame,
    rows,
    run_sql,
)
from trisketch.functions.interval import Interval
from trisketch.functions.parsing import MalformedInput
from trisketch.functions.sampling import draw_colorings
from trisketch.functions.sketching import SketchSpec
from trisketch.queries import streams as queries
from trisketch.queries.items import INTERVAL
from trisketch.sources.store import SettingsMismatch, TableStore
from trisketch.sources.streams import LINE_SCHEMA, replay
from trisketch.sources.tables import SCHEMAS, read_sketch_spec, read_table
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

SPEC = SketchSpec.draw(3, 4)


@pytest.fixture(autouse=True)
def merge_parts_early(monkeypatch):
    """Lower the compaction threshold so three micro-batches leave one merged part and one appended part."""
    monkeypatch.setattr("trisketch.sources.store.PARTS_PER_MERGE", 2)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Stream rows to a job in three micro-batches, simulating a crash and restart after the first commit."""

    def run_job(build_job, table_name, data, parse=lambda stream: stream):
        source = MicroBatchSource(spark, tmp_path / "inbox", SCHEMAS[table_name])
        job_dir = str(tmp_path / "job")
        stream = parse(source.deliver(data[0::3], data[1::3], data[2::3]))
        job = build_job(job_dir)
        crash_after_next_commit(job, monkeypatch, lambda: job.catch_up(stream))
        return build_job(job_dir).catch_up(stream)

    return run_job


def crash_after_next_commit(job, monkeypatch, run_job):
    def commit_then_fail(*args):
        TableStore.commit(job.store, *args)
        raise RuntimeError("made-up crash")

    monkeypatch.setattr(job.store, "commit", commit_then_fail)
    with pytest.raises(Exception, match="made-up crash"):
        run_job()


@pytest.fixture
def feed_lines(feed, awkward_archive):
    lines = read_table_rows(awkward_archive, "stream_lines")
    return lambda build_job: feed(build_job, "stream_lines", lines, parse_item_lines)


@pytest.fixture
def check(awkward_archive):
    return lambda result_df, sql: assert_same_rows(
        rows(result_df), rows(run_sql(sql, awkward_archive))
    )


def test_batch_size_tracker(spark, feed_lines, check):
    check(
        feed_lines(lambda job_dir: BatchSizeTracker(spark, job_dir)).result(),
        queries.STREAM_BATCH_SIZES_SQL,
    )


def test_running_frequencies(spark, feed_lines, check):
    job = feed_lines(lambda job_dir: RunningFrequencies(spark, job_dir, INTERVAL))
    check(job.result(), queries.STREAM_FREQUENCIES_SQL)


def test_running_sketch(spark, feed_lines, check, awkward_archive):
    spec = read_sketch_spec(spark, awkward_archive, 100)
    job = feed_lines(lambda job_dir: RunningSketch(spark, job_dir, spec, INTERVAL))
    check(job.result().cells(), queries.STREAM_COUNT_SKETCH_SQL)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_second_moment_trace_in_order_and_with_late_batches(
    spark, tmp_path, check, awkward_archive, order
):
    lines = sorted(
        read_table_rows(awkward_archive, "stream_lines"), key=lambda line: line[1]
    )
    batches = [lines[:300], lines[300:600], lines[600:]]
    stream = MicroBatchSource(spark, tmp_path / "inbox", LINE_SCHEMA).deliver(
        *(batches[index] for index in order)
    )
    job = SecondMomentTrace(
        spark,
        str(tmp_path / "job"),
        read_sketch_spec(spark, awkward_archive, 100),
        INTERVAL,
    )
    check(job.catch_up(parse_item_lines(stream)).result(), queries.STREAM_F2_TRACE_SQL)


def test_hourly_top_items_are_updated_by_late_rows(spark, feed, check, awkward_archive):
    items = read_table_rows(awkward_archive, "stream_items")
    job = feed(
        lambda job_dir: HourlyTopItems(spark, job_dir, INTERVAL, 10),
        "stream_items",
        items,
    )
    check(job.result(), queries.STREAM_HOURLY_TOP_ITEMS_SQL)


def test_distinct_counts(spark, feed):
    items = [(value % 50, 1, make_timestamp()) for value in range(200)] + [
        (None, 2, make_timestamp()),
        (5, 3, make_timestamp()),
    ]
    job = feed(lambda job_dir: DistinctCounts(spark, job_dir), "stream_items", items)
    assert rows(job.result()) == [(1, 200, 50), (2, 0, 0), (3, 1, 1)]


def test_heavy_hitters_with_few_counters(spark, feed):
    rng = random.Random(0)
    values = [8191 * int(rng.paretovariate(0.5)) for _ in range(3000)]
    job = feed(
        lambda job_dir: HeavyHitters(spark, job_dir, 20),
        "stream_items",
        [(value, 1, make_timestamp()) for value in values],
    )
    freq = Counter(values)
    heavy_hitters = dict(rows(job.result(Fraction(1, 20))))
    assert (
        job.n_items == 3000
        and 0 < job.max_error <= 3000 / 21
        and job.store.read("counters").count() <= 20
    )
    assert {
        item for item, count in freq.items() if count >= 150
    } <= heavy_hitters.keys()
    assert all(
        0 <= estimate - freq[item] <= job.max_error
        for item, estimate in heavy_hitters.items()
    )


def test_triangle_estimate_combines_and_deduplicates_edges_across_batches(
    spark, feed, either_plan
):
    edges = brute.make_edge_case_graph()
    colorings = draw_colorings(2, 3)
    job = feed(
        lambda job_dir: RunningTriangleEstimate(spark, job_dir, colorings),
        "graph_edges",
        edges,
    )
    sampled_edge_counts = [
        sum(
            len({brute.modular_hash(coloring.hash, v, 2) for v in e}) == 1
            for e in brute.canonicalize_edges(edges)
        )
        for coloring in colorings
    ]
    assert rows(job.result()) == [
        (
            i,
            sampled_edge_counts[i],
            4 * len(brute.single_color_triangles(edges, colorings[i])),
        )
        for i in range(3)
    ]
    assert job.store.read("edges").count() == sum(sampled_edge_counts)


def test_daily_triangle_counts_are_updated_by_late_changes(
    spark, feed, check, awkward_archive
):
    edges_df = read_table(spark, awkward_archive, "graph_edges")
    changes = read_table_rows(awkward_archive, "edge_changes")
    job = feed(
        lambda job_dir: DailyTriangleCounts(spark, job_dir, edges_df),
        "edge_changes",
        changes,
    )
    check(job.result(), queries.STREAM_TRIANGLE_COUNTS_SQL)


def test_rows_written_per_change_do_not_grow_with_history(
    spark, tmp_path, either_plan, rows_written
):
    source = MicroBatchSource(spark, tmp_path / "inbox", SCHEMAS["edge_changes"])
    job = DailyTriangleCounts(
        spark, str(tmp_path / "job"), frame(spark, [(1, 2), (2, 3), (11, 12), (12, 13)])
    )
    written_counts = []
    for unrelated_vertices, closing_edge in (
        (range(100, 200), (1, 3)),
        (range(200, 1100), (11, 13)),
    ):
        job.catch_up(
            source.deliver(
                [
                    (vertex, make_timestamp(), vertex, vertex + 1, True)
                    for vertex in unrelated_vertices
                ]
            )
        )
        rows_written.clear()
        job.catch_up(
            source.deliver([(closing_edge[0], make_timestamp(), *closing_edge, True)])
        )
        written_counts.append(sum(rows_written))
    assert 0 < written_counts[1] <= written_counts[0] < 50
    assert rows(job.result()) == [(make_timestamp().date(), 1006, 2)]


def test_earlier_changes_are_matched_on_either_endpoint(spark, tmp_path):
    source = MicroBatchSource(spark, tmp_path / "inbox", SCHEMAS["edge_changes"])
    job = DailyTriangleCounts(
        spark, str(tmp_path / "job"), frame(spark, [(2, 5), (2, 7)])
    )
    # Edge 5-7 closes triangles with vertices below, between and above its endpoints, but not with 2 (2-7 is deleted).
    earlier_changes = [
        (vertex, endpoint, True) for vertex in (1, 6, 9) for endpoint in (5, 7)
    ] + [(2, 7, False)]
    job.catch_up(
        source.deliver(
            [
                (change_id, make_timestamp(), *change)
                for change_id, change in enumerate(earlier_changes)
            ]
        )
    )
    job.catch_up(source.deliver([(100, make_timestamp(), 7, 5, True)]))
    assert rows(job.result()) == [(make_timestamp().date(), 8, 3)]


def test_ingestion_resumes_and_parses_or_quarantines_every_line(
    spark, tmp_path, check, awkward_archive
):
    lines = read_table_rows(awkward_archive, "stream_lines")
    source = MicroBatchSource(spark, tmp_path / "inbox", LINE_SCHEMA)
    ingest_items(source.deliver(lines[:400]), str(tmp_path / "table"))
    table = ingest_items(source.deliver(lines[400:]), str(tmp_path / "table"))
    check(table.items, queries.ITEM_STREAM_SCAN_SQL)
    parsed_ids = {line_id for line_id, _, _ in rows(table.items)}
    assert rows(table.quarantine) == [
        line for line in lines if line[0] not in parsed_ids
    ]
    with pytest.raises(MalformedInput):
        ingest_items(source.stream, str(tmp_path / "strict"), strict=True)


def make_batch_rows(*sizes):
    batch_times = [
        make_timestamp(second) for second, size in enumerate(sizes) for _ in range(size)
    ]
    return [
        (line_id, batch_time, str(line_id % 5))
        for line_id, batch_time in enumerate(batch_times)
    ]


@pytest.mark.parametrize(
    "threshold, n_batches, n_total", [(6, 2, 8), (8, 2, 8), (9, 3, 12), (100, 4, 14)]
)
def test_ingests_whole_batches_until_threshold_is_reached(
    spark, tmp_path, threshold, n_batches, n_total
):
    lines = make_batch_rows(4, 4, 4, 2)
    stream = MicroBatchSource(spark, tmp_path / "inbox", LINE_SCHEMA).deliver(
        lines[:7], lines[7:9], lines[9:]
    )
    job = FirstNItems(spark, str(tmp_path / "job"), Interval(1, 3), threshold)
    assert job.run(stream) == (threshold <= n_total)
    n_in_range = sum(1 <= line_id % 5 <= 3 for line_id in range(n_total))
    assert rows(job.summary().drop("f2")) == [
        (threshold, n_batches, make_timestamp(n_batches - 1), n_total, n_in_range, 3)
    ]


def test_restart_after_threshold_ignores_new_batches(spark, tmp_path):
    lines = make_batch_rows(4, 4, 4)
    source = MicroBatchSource(spark, tmp_path / "inbox", LINE_SCHEMA)
    for start in (0, 4, 8):
        job = FirstNItems(spark, str(tmp_path / "job"), INTERVAL, 4)
        assert job.run(source.deliver(lines[start : start + 4]))
    assert job.n_total == 4 and rows(job.batches()) == [(make_timestamp(0), 4)]


def test_unbounded_stream_stops_at_threshold(spark, tmp_path):
    rate_stream = spark.readStream.load(format="rate-micro-batch", rowsPerBatch=100)
    lines_df = rate_stream.select(
        F.col("value").alias("line_id"),
        F.col("timestamp").cast("timestamp_ntz").alias("batch_time"),
        F.col("value").cast("string").alias("line"),
    )
    job = FirstNItems(spark, str(tmp_path), INTERVAL, 150)
    assert job.run(lines_df, every="100 milliseconds")
    assert job.n_total == 200 and not spark.streams.active


def test_stream_stops_when_source_goes_idle_at_threshold(spark, tmp_path):
    stream = MicroBatchSource(spark, tmp_path / "inbox", LINE_SCHEMA).deliver(
        make_batch_rows(4)
    )
    assert FirstNItems(spark, str(tmp_path / "job"), INTERVAL, 4).run(
        stream, every="100 milliseconds"
    )


def test_malformed_lines_are_reported_only_for_accepted_batches(spark, tmp_path):
    # "second" and "third" are synthetic malformed lines.
    lines = [
        *make_batch_rows(2, 2, 2),
        (10, make_timestamp(1), "second"),
        (11, make_timestamp(2), "third"),
    ]
    stream = MicroBatchSource(spark, tmp_path / "inbox", LINE_SCHEMA).deliver(lines)
    lenient_job = FirstNItems(spark, str(tmp_path / "lenient"), INTERVAL, 3)
    assert lenient_job.run(stream) and rows(lenient_job.quarantine()) == [
        (10, make_timestamp(1), "second", 1)
    ]
    assert FirstNItems(spark, str(tmp_path / "early"), INTERVAL, 2, strict=True).run(
        stream
    )
    with pytest.raises(MalformedInput, match="second"):
        FirstNItems(spark, str(tmp_path / "strict"), INTERVAL, 3, strict=True).run(
            stream
        )


def test_sketch_job_resumes_after_crash_only_with_matching_settings(
    spark, tmp_path, monkeypatch
):
    lines = make_batch_rows(6, 6, 6)
    job_dir = str(tmp_path / "job")
    stream = MicroBatchSource(spark, tmp_path / "inbox", LINE_SCHEMA).deliver(
        lines[:6], lines[6:]
    )
    failing_job = FirstNItemsSketch(spark, job_dir, SPEC, INTERVAL, 10)
    crash_after_next_commit(failing_job, monkeypatch, lambda: failing_job.run(stream))

    wider_spec = replace(SPEC, width=5)
    reseeded_spec = SketchSpec.draw(3, 4, seed=1)
    for spec, interval in (
        (wider_spec, INTERVAL),
        (reseeded_spec, INTERVAL),
        (SPEC, Interval(1, 9)),
    ):
        with pytest.raises(SettingsMismatch):
            FirstNItemsSketch(spark, job_dir, spec, interval, 10)

    job = FirstNItemsSketch(spark, job_dir, SPEC, INTERVAL, 10)
    assert job.n_total == 6 and job.run(stream) and job.n_total == 12
    items = [line_id % 5 for line_id in range(12) if line_id % 5]
    estimates = brute.sketch_estimates(SPEC, items, set(items))
    expected = [(item, items.count(item), estimates[item]) for item in range(1, 5)]
    assert rows(job.sketch().estimate(job.counts().frequencies)) == expected


def test_interrupted_replay_resumes_after_last_delivered_batch(spark, tmp_path):
    recorded_df = frame(spark, make_batch_rows(3, 3, 3, 3)[::-1], LINE_SCHEMA)
    input_dir = str(tmp_path / "inbox")
    job = FirstNItems(spark, str(tmp_path / "job"), INTERVAL, 100)
    job.run(next(replay(recorded_df, 2, input_dir)))
    assert rows(job.batches()) == [(make_timestamp(0), 3), (make_timestamp(1), 3)]
    for lines_df in replay(recorded_df, 2, input_dir):
        job.run(lines_df)
    assert rows(job.batches()) == [(make_timestamp(second), 3) for second in range(4)]
