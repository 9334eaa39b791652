"""End-to-end tests for the jobs and the CLI, using text files on disk."""

import gzip
import os
from itertools import combinations
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tests import brute
from tests.support import arrow_table, make_timestamp, rows, settings
from trisketch.cli import main
from trisketch.functions.parsing import MalformedInput
from trisketch.functions.sampling import draw_colorings
from trisketch.jobs.sketch import run_sketch
from trisketch.jobs.triangles import APPROXIMATE, EXACT, run_count, run_estimates
from trisketch.operators.sketches import Sketches
from trisketch.sources.edge_files import load_edge_files
from trisketch.sources.streams import (
    BYTES_PER_TRIGGER_CONF,
    LINE_SCHEMA,
    read_line_stream,
)
from trisketch.sources.tables import read_sketch_spec
from trisketch.streaming.threshold import FirstNItems

COMPLETE_GRAPH = list(combinations(range(12), 2))


@pytest.fixture
def graphs(tmp_path):
    input_dir = tmp_path / "graphs"
    input_dir.mkdir()
    (input_dir / "complete 12+.txt").write_text(
        "".join(f"{u},{v}\n" for u, v in COMPLETE_GRAPH)
    )
    # The header and the blank line are synthetic malformed records.
    (input_dir / "dirty.txt").write_bytes(
        b"src,dst\n100,101\r\n\n101, 102\n+102,0100\n100,100"
    )
    return input_dir


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_exact_count_writes_report_and_quarantine(spark, graphs, output):
    run_count(spark, 3, 2, EXACT, str(graphs), output)
    expected_report = [
        ("complete 12+.txt", 66, 0, 3, 2, 220),
        ("dirty.txt", 4, 2, 3, 2, 1),
    ]
    assert rows(spark.read.parquet(f"{output}/report")) == expected_report
    assert rows(spark.read.parquet(f"{output}/quarantine")) == [
        ("dirty.txt", ""),
        ("dirty.txt", "src,dst"),
    ]
    with pytest.raises(FileExistsError):
        run_count(spark, 3, 2, EXACT, str(graphs), output)


def test_combines_multiple_files_into_one_graph(spark, graphs, output):
    (graphs / "more.txt.gz").write_bytes(gzip.compress(b"0,100\n1,100\n"))
    run = run_estimates(spark, 1, 2, str(graphs), output, dataset="all")
    assert rows(run.report) == [("all", 72, 2, 1, 2, 222.0, 222)]


def test_approximate_count_uses_seeded_colorings(spark, graphs, output):
    run = run_count(
        spark, 2, 3, APPROXIMATE, str(graphs / "complete*"), output, seed=7, strict=True
    )
    estimates = sorted(
        4 * len(brute.single_color_triangles(COMPLETE_GRAPH, c))
        for c in draw_colorings(2, 3, seed=7)
    )
    assert rows(run.report.select("estimate")) == [(estimates[1],)]


def test_strict_mode_error_includes_malformed_line(spark, graphs, output):
    with pytest.raises(MalformedInput, match="src,dst"):
        run_count(spark, 1, 1, EXACT, str(graphs), output, strict=True)
    with pytest.raises(MalformedInput, match="src,dst"):
        load_edge_files(spark, str(graphs / "dirty.txt"), output, strict=True)


@pytest.mark.parametrize(
    "n_colors, n_runs, mode", [(0, 1, 0), (1, 0, 1), (1, 1, 2), (1, 1, -1)]
)
def test_count_job_rejects_invalid_arguments(
    spark, graphs, output, n_colors, n_runs, mode
):
    with pytest.raises(ValueError):
        run_count(spark, n_colors, n_runs, mode, str(graphs), output)


def test_rejects_missing_input_path(spark, tmp_path, output):
    with pytest.raises(FileNotFoundError):
        run_estimates(spark, 2, 1, str(tmp_path / "missing.txt"), output)
    with pytest.raises(FileNotFoundError):
        run_sketch(spark, 1, 1, 1, 1, 1, str(tmp_path / "missing.txt"), output)


def test_load_edge_files_is_idempotent(spark, graphs, output):
    assert load_edge_files(spark, str(graphs), output).edges.count() == 70
    (graphs / "new.txt").write_text("2,1\n")
    for _ in range(2):
        loaded = load_edge_files(spark, str(graphs), output)
        assert (loaded.edges.count(), loaded.quarantine.count()) == (71, 2)
    assert rows(loaded.edges.where("dataset = 'new.txt'")) == [("new.txt", 2, 1)]


def test_sketch_job_processes_text_file(spark, tmp_path, output):
    source = tmp_path / "items.txt"
    # The "x" lines are synthetic malformed records.
    source.write_text("1\n1\n+1\n2\n02\n3\n99\nx\nx\n")
    run = run_sketch(spark, 3, 8191, 1, 10, 2, str(source), output)
    assert rows(run.report) == [
        (3, 8191, 1, 10, 2, 7, 6, 3, 2, 0.0, 14 / 36, 14 / 36, str(source), 10_000_000)
    ]
    assert rows(spark.read.parquet(f"{output}/top_items")) == [
        (1, 1, 3, 3.0),
        (2, 2, 2, 2.0),
    ]
    assert rows(run.batches.select("batch_size")) == [(7,)]
    assert rows(run.quarantine.select("line", "n_lines")) == [("x", 2)]


def test_sketch_job_stops_replay_after_threshold(spark, tmp_path, output, monkeypatch):
    source = tmp_path / "recording.parquet"
    parsed_counts = []
    original_changes = FirstNItems.changes
    monkeypatch.setattr(
        FirstNItems,
        "changes",
        lambda job, batch: parsed_counts.append(batch.count())
        or original_changes(job, batch),
    )
    pq.write_table(
        arrow_table(
            [(i, make_timestamp(i * 37 % 100), "5") for i in range(1000)], LINE_SCHEMA
        ),
        source,
    )
    run = run_sketch(spark, 2, 4, 1, 10, 1, str(source), output, threshold=35)
    assert rows(run.batches) == [(make_timestamp(second), 10) for second in range(4)]
    assert sum(parsed_counts) < 100


def test_replay_continues_past_leading_malformed_lines(spark, tmp_path, output):
    source = tmp_path / "recording.parquet"
    # The "x" lines are synthetic malformed records.
    pq.write_table(
        arrow_table(
            [(i, make_timestamp(i // 4), "5" if i > 10 else "x") for i in range(40)],
            LINE_SCHEMA,
        ),
        source,
    )
    run = run_sketch(spark, 2, 4, 1, 10, 1, str(source), output, threshold=6)
    assert (
        rows(run.batches)
        == [(make_timestamp(2), 1), (make_timestamp(3), 4), (make_timestamp(4), 4)]
        and run.quarantine.count() == 11
    )


@pytest.mark.parametrize(
    "n_rows, grown_file",
    [(390, "more.parquet"), (400, "more.parquet"), (400, "first.parquet")],
)
def test_replay_counts_rows_exactly_once_when_source_grows_after_crash(
    spark, tmp_path, output, monkeypatch, n_rows, grown_file
):
    source = tmp_path / "recording.parquet"
    lines = [(i, make_timestamp(i // 10), str(i + 1)) for i in range(n_rows)]
    source.mkdir()
    pq.write_table(arrow_table(lines[:50], LINE_SCHEMA), source / "first.parquet")
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(
            "trisketch.jobs.sketch.accuracy_report",
            Mock(side_effect=RuntimeError("made-up crash")),
        )
        run_sketch(spark, 2, 4, 1, 1000, 1, str(source), output, threshold=100)

    pq.write_table(
        arrow_table(lines[0 if grown_file == "first.parquet" else 50 :], LINE_SCHEMA),
        source / grown_file,
    )
    run = run_sketch(spark, 2, 4, 1, 1000, 1, str(source), output, threshold=100)
    assert rows(run.report.select("n_total", "n_distinct", "f2")) == [(100, 100, 0.01)]
    assert rows(run.batches) == [(make_timestamp(second), 10) for second in range(10)]


@pytest.mark.parametrize("bytes_per_trigger", ["100", "1000000000"])
def test_file_batches_are_ordered_by_mtime_and_name_at_any_trigger_size(
    spark, tmp_path, output, bytes_per_trigger
):
    input_dir, callback_calls = tmp_path / "items", []
    input_dir.mkdir()
    for item in (5, 2, 7, 1, 9, 3, 8, 4, 6):
        (input_dir / f"{item}.txt").write_text(f"{item}\n" * (100 + item))
        os.utime(input_dir / f"{item}.txt", (1_700_000_000 - (item == 7),) * 2)

    def record_batch(_, size):
        callback_calls.append((size, (tmp_path / "output" / "report").exists()))

    with settings(spark, {BYTES_PER_TRIGGER_CONF: bytes_per_trigger}):
        run = run_sketch(
            spark,
            2,
            64,
            1,
            10,
            5,
            str(input_dir),
            output,
            threshold=150,
            on_batch=record_batch,
        )
    assert rows(run.top_items.select("item", "freq")) == [(1, 101), (7, 107)]
    assert callback_calls == [(107, False), (101, False)]


@pytest.mark.parametrize(
    "arguments",
    [
        (0, 1, 1, 1, 1),
        (1, 0, 1, 1, 1),
        (1, 1, 0, 1, 1),
        (1, 1, 2, 1, 1),
        (1, 1, 1, 1, 0),
    ],
)
def test_sketch_job_rejects_invalid_arguments(spark, graphs, output, arguments):
    with pytest.raises(ValueError):
        run_sketch(spark, *arguments, str(graphs), output)


def test_read_line_stream_accepts_tcp_address(spark):
    # The host is a placeholder. The stream is never started, so no connection is opened.
    lines_df = read_line_stream(spark, "tcp://feed.invalid:8888")
    assert (
        lines_df.isStreaming
        and ", ".join(map(" ".join, lines_df.dtypes)) == LINE_SCHEMA
    )
    with pytest.raises(ValueError):
        read_line_stream(spark, "tcp://feed.invalid")


def test_cli_subcommands(spark, graphs, tmp_path, output, small_archive, capsys):
    main(["count", "8", "3", "1", str(graphs / "complete 12+.txt")])
    assert "|220 " in capsys.readouterr().out
    main(["estimate", "1", "1", str(graphs / "complete 12+.txt")])
    assert "|220.0 " in capsys.readouterr().out
    (tmp_path / "items.txt").write_text("4\n4\n")
    main(["sketch", "3", "10", "1", "100", "5", str(tmp_path / "items.txt")])
    stdout = capsys.readouterr().out
    assert ": 2 items" in stdout and "f2_estimate   | 1.0" in stdout
    main(["query", "edge_count", small_archive, "--output", output])
    n_edges = pq.read_metadata(f"{small_archive}/graph_edges.parquet").num_rows
    assert rows(spark.read.parquet(f"{output}/result")) == [(n_edges,)]
    with pytest.raises(SystemExit):
        main(["estimate", "0", "1", str(graphs)])
    assert "n_colors must be an integer of at least 1" in capsys.readouterr().err


def test_cli_prints_full_result_without_output_path(spark, tmp_path, capsys):
    (tmp_path / "items.txt").write_text("".join(f"{item}\n" for item in range(1, 201)))
    main(["sketch", "1", "8191", "1", "200", "200", str(tmp_path / "items.txt")])
    stdout = capsys.readouterr().out
    assert all(f"\n{item}\t{item}\t1\t1.0\n" in stdout for item in range(1, 201))


def test_query_saves_sketch_with_hash_coefficients(spark, small_archive, output):
    main(["query", "count_sketch", small_archive, "--output", output])
    sketches = Sketches.read(spark, f"{output}/sketches")
    assert sketches.spec == read_sketch_spec(spark, small_archive, 100)
    assert rows(sketches.cells()) == rows(spark.read.parquet(f"{output}/result"))


@pytest.mark.parametrize("name", ["link_prediction", "fake_vertex_scores"])
def test_query_saves_and_prints_model_metrics(
    spark, small_archive, output, capsys, name
):
    main(["query", name, small_archive, "--output", output])
    metrics = spark.read.parquet(f"{output}/model-quality").first()
    assert (
        metrics.n_rows
        == spark.read.parquet(f"{output}/result").where("held_out").count()
    )
    assert metrics.auc > 0.5 and str(metrics.auc) in capsys.readouterr().out
