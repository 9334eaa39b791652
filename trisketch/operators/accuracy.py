"""Sketch accuracy metrics, measured against exact counts of the same items."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.operators.frequencies import ItemCounts
from trisketch.operators.sketches import Sketches, estimated_frequency
from trisketch.plans.joins import join_aggregates

# Items per block in a full interval scan. Also the maximum number of blocks.
_SCAN_BLOCK = 2**20


def relative_error() -> Column:
    """Return the relative error ``|freq - est_freq| / freq``."""
    return F.abs(F.col("freq") - F.col("est_freq")) / F.col("freq")


def top_k_estimates(counts: ItemCounts, sketches: Sketches, k: int) -> DataFrame:
    """Return ``place, item, freq, est_freq`` for exactly the ``k`` most frequent items."""
    return sketches.estimate(counts.top(k), k).select(
        *counts.by, "place", "item", "freq", "est_freq"
    )


def top_k_error(counts: ItemCounts, sketches: Sketches, k: int) -> DataFrame:
    """Compute ``n_top, avg_rel_error`` over the ``k`` most frequent items, including ties."""
    return (
        sketches.estimate(counts.top_with_ties(k), counts.interval.size)
        .groupBy(*counts.by)
        .agg(
            F.count("*").alias("n_top"), F.avg(relative_error()).alias("avg_rel_error")
        )
    )


def accuracy_report(counts: ItemCounts, sketches: Sketches, k: int) -> DataFrame:
    """Return one row per group with the parameters ``depth, width, lo, hi, k`` and the metrics ``n_total,
    n_in_range, n_distinct, n_top, avg_rel_error, f2, f2_estimate``.

    The last three are null for a group with no items in the interval.
    """
    by = counts.by
    spec = sketches.spec
    interval = counts.interval
    parameters = {
        "depth": spec.depth,
        "width": spec.width,
        "lo": interval.lo,
        "hi": interval.hi,
        "k": k,
    }
    report = join_aggregates(
        join_aggregates(counts.moments(), top_k_error(counts, sketches, k), by),
        sketches.f2(),
        by,
    )
    return report.fillna(0, ["n_top"]).select(
        *by,
        *(F.lit(value).cast("long").alias(name) for name, value in parameters.items()),
        *(
            "n_total",
            "n_in_range",
            "n_distinct",
            "n_top",
            "avg_rel_error",
            "f2",
            "f2_estimate",
        ),
    )


def error_by_frequency(counts: ItemCounts, sketches: Sketches) -> DataFrame:
    """Aggregate the estimation error of all items into frequency bands that start at powers of two."""
    abs_error = F.abs(F.col("freq") - F.col("est_freq"))
    # Use the exact bit length, since log2 has rounding errors near a power of two.
    band_start = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.length(F.bin("freq")) - 1
    )
    return (
        sketches.estimate(counts.frequencies, counts.interval.size)
        .groupBy(*counts.by, band_start.alias("band_start"))
        .agg(
            F.count("*").alias("n_items"),
            F.count_if(F.col("est_freq") < 0).alias("n_negative"),
            F.avg(abs_error).alias("avg_abs_error"),
            F.max(abs_error).alias("max_abs_error"),
            F.avg(relative_error()).alias("avg_rel_error"),
        )
    )


def evaluate_threshold_alerts(
    counts: ItemCounts, sketches: Sketches, min_share: Fraction
) -> DataFrame:
    """Return ``item, freq, est_freq, verdict`` for items whose exact or estimated group share reaches ``min_share``.

    The verdict is ``hit``, ``missed`` or ``false_alarm``. The sketch is queried for every integer
    in the interval, since it can flag an item that never occurred.
    """
    by, interval = counts.by, counts.interval
    if interval.size > _SCAN_BLOCK**2:
        raise ValueError(f"an interval of {interval.size} items is too wide to scan")

    def meets_threshold(column: str) -> Column:
        return (
            F.col(column) * min_share.denominator
            >= F.col("n_in_range") * min_share.numerator
        )

    lo = F.lit(interval.lo).cast("long")
    hi = F.lit(interval.hi).cast("long")
    start = F.col("start")
    blocks = sketches.table.where(F.col("n_in_range") > 0).withColumn(
        "start", F.explode(F.sequence(lo, hi, F.lit(_SCAN_BLOCK)))
    )
    if interval.size > _SCAN_BLOCK:
        blocks = blocks.repartition(
            blocks.sparkSession.sparkContext.defaultParallelism, *by, "start"
        )
    end = start + F.least(hi - start, F.lit(_SCAN_BLOCK - 1))
    all_items = blocks.withColumn("item", F.explode(F.sequence(start, end)))
    observed_items = sketches.attach_to(counts.frequencies, interval.size)
    verdict = (
        F.when(~meets_threshold("est_freq"), "missed")
        .when(meets_threshold("freq"), "hit")
        .otherwise("false_alarm")
    )
    return (
        observed_items.unionByName(all_items.withColumn("freq", F.lit(0)).drop("start"))
        .select(*by, "item", "freq", "n_in_range", estimated_frequency(sketches.spec))
        .where(meets_threshold("freq") | meets_threshold("est_freq"))
        .groupBy(*by, "item", "n_in_range", "est_freq")
        .agg(F.max("freq").alias("freq"))
        .select(*by, "item", "freq", "est_freq", verdict.alias("verdict"))
    )
