"""Test that commits to stored tables are idempotent, order-independent and atomic."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import make_timestamp, frame, rows
from trisketch.functions.interval import Interval
from trisketch.functions.sketching import SketchSpec
from trisketch.jobs.merges import EdgeTable, FrequencyTable, SketchHistory
from trisketch.operators.frequencies import count_items
from trisketch.operators.sketches import Sketches
from trisketch.sources import store as store_module
from trisketch.sources.store import (
    ChangeSet,
    SettingsMismatch,
    TableSpec,
    TableStore,
    list_expired_paths,
)
from trisketch.sources.tables import SCHEMAS

SUMS = {"sums": TableSpec("n bigint", lambda df: df.agg(F.sum("n").alias("n")))}


def add(spark, store, value):
    return store.commit(
        ChangeSet(append={"sums": frame(spark, [(value,)], "n bigint")}), "feed", value
    )


def test_long_running_writer_compacts_and_deletes_only_its_own_expired_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "PARTS_PER_MERGE", 2)
    monkeypatch.setattr(store_module, "GRACE_COMMITS", 1)
    add(spark, TableStore(spark, str(tmp_path), SUMS), 0)
    (previous_writer_part,) = (tmp_path / "data").iterdir()
    store = TableStore(spark, str(tmp_path), SUMS)
    assert [add(spark, store, value) for value in (0, *range(1, 10), 4)] == [
        False,
        *[True] * 9,
        False,
    ]
    assert rows(TableStore(spark, str(tmp_path), SUMS).read("sums")) == [(45,)]
    assert (
        previous_writer_part.exists() and len(list((tmp_path / "data").iterdir())) <= 4
    )


def test_deleting_expired_paths_bounds_store_size_across_restarts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "GRACE_COMMITS", 1)
    for value in range(5):
        store = TableStore(spark, str(tmp_path), SUMS)
        add(spark, store, value)
        pre_compaction_df = store.read("sums")
        store.compact("sums")
        for path in map(Path, list_expired_paths(spark, str(tmp_path))):
            (shutil.rmtree if path.is_dir() else Path.unlink)(path)
        assert (
            rows(pre_compaction_df)
            == rows(store.read("sums"))
            == [(sum(range(value + 1)),)]
        )
        assert len(list((tmp_path / "data").iterdir())) <= 3


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer, second_writer = (
        TableStore(spark, str(tmp_path), SUMS) for _ in range(2)
    )
    add(spark, first_writer, 1)
    with pytest.raises(FileExistsError):
        add(spark, second_writer, 2)
    assert rows(TableStore(spark, str(tmp_path), SUMS).read("sums")) == [(1,)]


def test_late_change_does_not_override_newer_insert_or_delete(spark, tmp_path):
    newer = [
        (1, make_timestamp(5), 2, 1, False),
        (2, make_timestamp(5), 4, 5, True),
        (3, make_timestamp(7), 6, 7, True),
        (9, make_timestamp(7), 8, 8, True),
    ]
    older = [
        (4, make_timestamp(1), 1, 2, True),
        (5, make_timestamp(1), 5, 4, False),
        (6, make_timestamp(7), 7, 6, False),
        (7, make_timestamp(1), None, 3, False),
    ]
    table = EdgeTable(spark, str(tmp_path))
    assert table.load(frame(spark, [(1, 2), (3, 2), (2, 3), (9, 9)]))
    assert table.merge(frame(spark, newer, SCHEMAS["edge_changes"]), "monday")
    table.compact()

    table = EdgeTable(spark, str(tmp_path))
    assert not table.load(frame(spark, [(10, 11)]))
    assert table.merge(frame(spark, older, SCHEMAS["edge_changes"]), "tuesday")
    assert not table.merge(frame(spark, newer, SCHEMAS["edge_changes"]), "monday")
    assert table.merge(
        frame(spark, newer, SCHEMAS["edge_changes"]),
        "monday, sent again under another name",
    )
    assert rows(table.edges()) == [(2, 3, None), (4, 5, make_timestamp(5))]


def test_upsert_increments_inserts_and_recovers_from_failure(spark, tmp_path):
    def make_batch(*data):
        return frame(spark, data, SCHEMAS["stream_items"])

    assert FrequencyTable(spark, str(tmp_path)).upsert(
        make_batch(
            (7, 1, make_timestamp(5)),
            (7, 1, make_timestamp(6)),
            (None, 1, make_timestamp()),
        ),
        "a",
    )
    second_batch_df = make_batch((7, 1, make_timestamp(1)), (8, 1, make_timestamp(9)))
    with pytest.raises(PySparkException):
        failing_df = second_batch_df.withColumn(
            "port", F.raise_error("made-up failure").cast("long")
        )
        FrequencyTable(spark, str(tmp_path)).upsert(failing_df, "b")

    table = FrequencyTable(spark, str(tmp_path))
    assert rows(table.frequencies()) == [
        (1, 7, 2, make_timestamp(5), make_timestamp(6))
    ]
    assert table.upsert(second_batch_df, "b") and not table.upsert(second_batch_df, "b")
    assert rows(table.frequencies()) == [
        (1, 7, 3, make_timestamp(1), make_timestamp(6)),
        (1, 8, 1, make_timestamp(9), make_timestamp(9)),
    ]


def test_daily_sketch_merge_is_idempotent_and_handles_late_days(spark, tmp_path):
    spec = SketchSpec.draw(2, 5)
    interval = Interval(1, 50)
    schema = "day date, item bigint"
    days = [make_timestamp(days=offset).date() for offset in (0, 1, 4)]
    items = [
        (day, item * (index + 2) % 40 + 1)
        for index, day in enumerate(days)
        for item in range(20)
    ]

    def build_sketches(data, spec=spec):
        return Sketches.build(
            count_items(frame(spark, data, schema), interval, ["day"]), spec
        )

    def merge_day(day):
        return SketchHistory(spark, str(tmp_path), spec, interval).merge(
            build_sketches(items).where(F.col("day") == day)
        )

    assert [merge_day(days[index]) for index in (0, 2, 0, 1)] == [
        True,
        True,
        False,
        True,
    ]
    history = SketchHistory(spark, str(tmp_path), spec, interval)
    cumulative = [
        (as_of, item) for as_of in days for day, item in items if day <= as_of
    ]
    assert rows(history.running().table) == rows(build_sketches(cumulative).table)
    assert rows(history.daily().table) == rows(build_sketches(items).table)

    with pytest.raises(SettingsMismatch, match="width"):
        history.merge(build_sketches(items, replace(spec, width=6)))
    with pytest.raises(SettingsMismatch, match="interval"):
        SketchHistory(spark, str(tmp_path), spec, Interval(1, 51))
