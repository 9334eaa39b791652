"""Test that skew-aware joins and windows match their standard equivalents, and check physical plans."""

import random
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import make_timestamp, frame, rows, settings
from trisketch.plans import joins, windows
from trisketch.plans.scratch import materialize, scratch_scope
from trisketch.queries.catalog import catalog


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_skewed_df(spark, size, value_col):
    """Build a DataFrame in which a third of the rows have key 0."""
    return spark.range(size).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", f"id AS {value_col}"
    )


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        partition_id for (partition_id,) in rows(df.select(F.spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, either_plan, how):
    facts_df = make_skewed_df(spark, 600, "fact")
    lookup = materialize(spark.range(0, 600, 2).selectExpr("id AS key", "-id AS value"))
    assert rows(joins.lookup_join(facts_df, lookup, ["key"], how)) == rows(
        facts_df.join(lookup.frame, "key", how)
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, as_if_huge):
    facts_df = make_skewed_df(spark, 30_000, "fact")
    lookup = materialize(spark.range(30_000).toDF("key"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert largest_task_share(facts_df.join(lookup.frame, "key")) > 1 / 3
        assert (
            largest_task_share(joins.lookup_join(facts_df, lookup, ["key"], "inner"))
            < 1 / 6
        )


def test_detects_hot_keys_from_approximate_counts(spark):
    assert rows(
        joins.detect_hot_keys(make_skewed_df(spark, 900_000, "fact"), ["key"])
    ) == [(0, pytest.approx(300_000, rel=0.15))]


def test_inner_join_handles_skew_on_both_sides(spark, as_if_huge):
    left = make_skewed_df(spark, 900, "a")
    right = materialize(make_skewed_df(spark, 600, "b"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.inner_join(left, right, ["key"])
        assert rows(joined_df) == rows(left.join(right.frame, "key"))
        assert largest_task_share(joined_df) < 1 / 3


def test_broadcasts_only_tables_below_size_threshold(spark):
    narrow, wide = (
        materialize(spark.range(10).withColumn("text", F.lit("x" * length)))
        for length in (1, 1000)
    )
    with settings(spark, {joins.BROADCAST_BYTES_CONF: "5000"}):
        assert "SortMergeJoin" not in get_executed_plan(
            joins.lookup_join(spark.range(5), narrow, ["id"])
        )
        assert "SortMergeJoin" in get_executed_plan(
            joins.lookup_join(spark.range(5), wide, ["id"])
        )


@pytest.mark.parametrize("k", [1, 7, 1200])
@pytest.mark.parametrize("by", [(), ("g",)])
def test_top_with_ties(spark, as_if_huge, k, by):
    rng = random.Random(k)
    data = [
        (rng.choice([0, 0, 1]) if by else 0, i, int(rng.paretovariate(1)))
        for i in range(2500)
    ]
    counts = Counter((g, score) for g, _, score in data)
    ranks = {
        (g, score): 1 + sum(n for (h, s), n in counts.items() if h == g and s > score)
        for g, score in counts
    }
    expected = sorted(
        (g, i, score, ranks[g, score]) for g, i, score in data if ranks[g, score] <= k
    )
    df = frame(spark, data, "g int, id int, score bigint")
    assert rows(windows.top_with_ties(df, "score", k, "rank", by)) == expected


def test_row_numbers_are_consecutive_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_rows = rows(
            windows.with_row_numbers(make_skewed_df(spark, 3000, "id"), ["id"], ["key"])
        )
    assert numbered_rows[:1000] == [(0, 3 * i, i + 1, 1000) for i in range(1000)]
    assert {row[2:] for row in numbered_rows[1000:]} == {(1, 1)}


def test_running_totals_accumulate_across_days(spark):
    data = [(make_timestamp(hours=7 * i * i), i) for i in range(12)]
    totals_df = windows.running_totals(
        frame(spark, data, "time timestamp_ntz, n bigint"), "time", {"total": "n"}
    )
    assert [row.total for row in totals_df.orderBy("time").collect()] == list(
        accumulate(range(12))
    )


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_scratch_tables(
    spark, tmp_path
):
    (tmp_path / "other.txt").write_text("kept")
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}), scratch_scope():
            table = materialize(spark.range(5), top=F.max("id"))
            table_dir = Path(str(table.folder))
            assert (
                tmp_path in table_dir.parents
                and table_dir.exists()
                and (table.n_rows, table.stats["top"]) == (5, 4)
            )
    assert not table_dir.exists() and (tmp_path / "other.txt").exists()


def test_result_is_recomputed_after_shuffle_output_loss(
    spark, small_archive, as_if_huge
):
    result_df = catalog()["edge_support"].run(spark, small_archive)
    expected = sorted(result_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result_df.collect()) == expected


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_archive):
    plan = get_executed_plan(catalog()["item_frequencies"].run(spark, small_archive))
    assert "GreaterThanOrEqual(item,1), LessThanOrEqual(item,10000)" in plan
    assert (
        "ReadSchema: struct<item:bigint,port:bigint>" in plan
        and "partial_count" in plan
    )


def test_point_estimates_do_not_shuffle_requests(spark, small_archive):
    plan = get_executed_plan(
        catalog()["sketch_point_estimates"].run(spark, small_archive)
    )
    assert not [
        line
        for line in plan.splitlines()
        if "Exchange" in line and not line.lstrip().startswith(":")
    ]


@pytest.mark.parametrize(
    "name", ["triangle_count", "vertex_clustering", "triangles_per_split"]
)
def test_adjacency_list_shuffle_is_reused(spark, small_archive, either_plan, name):
    result_df = catalog()[name].run(spark, small_archive)
    result_df.collect()
    assert (
        get_executed_plan(result_df)
        .split("== Initial Plan ==")[0]
        .count("partial_collect_set")
        == 1
    )
