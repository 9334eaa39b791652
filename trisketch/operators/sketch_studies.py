"""Parameter sweeps for tuning a sketch's interval, width and depth on a dataset.

Items are counted once. Each setting then becomes a group over those counts, so the whole grid runs
as a single query plan without rescanning the input.
"""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trisketch.arguments import require_positive
from trisketch.functions import sketching
from trisketch.functions.columns import array_median, explode_rows
from trisketch.functions.sketching import SketchSpec
from trisketch.operators.accuracy import relative_error, top_k_error
from trisketch.operators.frequencies import ItemCounts
from trisketch.operators.sketches import Sketches, build_sketch_table
from trisketch.plans.joins import lookup_join, union_by_name
from trisketch.plans.scratch import materialize

_WIDTHS_PER_BATCH = 6


class SweepSetting(NamedTuple):
    """An interval, a sketch width, and the number of top items whose error is measured."""

    lo: int
    hi: int
    width: int
    k: int


def settings_sweep(
    counts: ItemCounts, spec: SketchSpec, settings: Sequence[SweepSetting]
) -> DataFrame:
    """Return ``lo, hi, width, k, avg_rel_error, f2, f2_estimate`` per setting, using the hash functions of ``spec``."""
    for setting in settings:
        require_positive(width=setting.width, k=setting.k)
        if not counts.interval.lo <= setting.lo <= setting.hi <= counts.interval.hi:
            raise ValueError(f"{setting} does not lie inside the counted interval")
    counts_df = counts.tally
    if not counts.by:
        # Add a placeholder row so that every setting has a result even when the input is empty.
        counts_df = union_by_name(
            counts_df, counts_df.sparkSession.range(1).toDF("freq")
        )
    in_range_item = F.when(
        F.col("item").between(F.col("lo"), F.col("hi")), F.col("item")
    )
    counts_df = counts_df.select(
        "*", explode_rows(SweepSetting._fields, *sorted(set(settings)))
    ).withColumn("item", in_range_item)
    grid = replace(counts, tally=counts_df, by=(*counts.by, *SweepSetting._fields))

    sketches = _sketch_by_width(grid, spec, max(setting.width for setting in settings))
    top_items = grid.top_with_ties(max(setting.k for setting in settings)).where(
        F.col("freq_rank") <= F.col("k")
    )
    estimated = sketches.estimate(top_items, counts.interval.size)
    errors = estimated.groupBy(*grid.by).agg(
        F.avg(relative_error()).alias("avg_rel_error")
    )
    return (
        grid.moments()
        .join(errors, list(grid.by), "left")
        .join(sketches.f2(), list(grid.by))
        .select(*grid.by, "avg_rel_error", "f2", "f2_estimate")
    )


def depth_sweep(counts: ItemCounts, sketches: Sketches, k: int) -> DataFrame:
    """Return ``depth, avg_rel_error, f2_estimate`` for each depth, using the first ``depth`` rows of each sketch."""
    by, spec = counts.by, sketches.spec

    def add_median_by_depth(
        df: DataFrame, row_estimates: Column, output_col: str
    ) -> DataFrame:
        depths = F.explode(F.sequence(F.lit(1), F.lit(spec.depth)))
        median = array_median(F.slice("by_row", 1, F.col("depth")), F.col("depth"))
        return (
            df.withColumn("by_row", row_estimates)
            .withColumn("depth", depths)
            .withColumn(output_col, median)
        )

    top_items = sketches.attach_to(counts.top_with_ties(k), counts.interval.size)
    estimates = add_median_by_depth(
        top_items, sketching.row_estimates(spec, "counters", "item"), "est_freq"
    )
    errors = estimates.groupBy(*by, "depth").agg(
        F.avg(relative_error()).alias("avg_rel_error")
    )
    moments = add_median_by_depth(
        sketches.table, sketching.row_f2("counters", "n_in_range"), "f2_estimate"
    )
    return moments.join(errors, [*by, "depth"], "left").select(
        *by, "depth", "avg_rel_error", "f2_estimate"
    )


def width_search(
    counts: ItemCounts, spec: SketchSpec, max_width: int, k: int, target_error: float
) -> DataFrame:
    """Double the width, starting from ``spec.width``, until the top-``k`` error is at most ``target_error``.

    Returns ``width, avg_rel_error, met`` for each group's widths up to the first that meets the
    target, or up to ``max_width``. Errors are rounded to six decimals for comparison. Widths are evaluated
    in batches, and each batch includes only the groups that have not yet met the target.
    """
    if max_width < spec.width:
        raise ValueError(
            f"max_width {max_width} is below the starting width {spec.width}"
        )
    widths = [
        spec.width << step for step in range((max_width // spec.width).bit_length())
    ]
    batches = []
    for start in range(0, len(widths), _WIDTHS_PER_BATCH):
        batch_widths = widths[start : start + _WIDTHS_PER_BATCH]
        is_pending = (F.col("width") == batch_widths[-1]) & ~F.col("met")
        batches.append(
            batch := materialize(
                _evaluate_widths(counts, spec, batch_widths, k, target_error),
                n_open=F.count_if(is_pending),
            )
        )
        if not batch.stats["n_open"]:
            break
        if counts.by:
            pending_groups = batch.derive(batch.frame.where(is_pending))
            counts = replace(
                counts,
                tally=lookup_join(counts.tally, pending_groups, counts.by, "left_semi"),
            )
    return union_by_name(*(batch.frame for batch in batches))


def _evaluate_widths(
    counts: ItemCounts, spec: SketchSpec, widths: list[int], k: int, target_error: float
) -> DataFrame:
    grid = replace(
        counts,
        tally=counts.tally.withColumn("width", F.explode(F.lit(widths))),
        by=(*counts.by, "width"),
    )
    min_passing_width = F.min(F.when(F.col("met"), F.col("width"))).over(
        Window.partitionBy(*counts.by)
    )
    return (
        top_k_error(grid, _sketch_by_width(grid, spec, widths[-1]), k)
        .withColumn("met", F.round("avg_rel_error", 6) <= target_error)
        .withColumn("last_width", F.coalesce(min_passing_width, F.lit(widths[-1])))
        .where(F.col("width") <= F.col("last_width"))
        .select(*grid.by, "avg_rel_error", "met")
    )


def _sketch_by_width(grid: ItemCounts, spec: SketchSpec, max_width: int) -> Sketches:
    """Build sketches sized by the ``width`` grouping column. Estimates infer the width from the counters."""
    max_width_spec = replace(spec, width=max_width)
    return Sketches(
        build_sketch_table(grid, max_width_spec, "width"),
        max_width_spec,
        grid.interval,
        grid.by,
    )
