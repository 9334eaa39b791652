"""Exact item frequencies and derived statistics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.functions.columns import all_not_null, divide_by_square, square, total
from trisketch.functions.hashing import DEFAULT_PRIME
from trisketch.functions.interval import ALL_ITEMS, Interval
from trisketch.plans.scratch import materialize
from trisketch.plans.windows import top_k_per_group, top_with_ties, with_row_numbers


@dataclass(frozen=True)
class ItemCounts:
    """Per-group frequencies of the items in an interval.

    ``tally`` has the grouping columns, ``item`` and ``freq``. A row with a null item counts the
    group's out-of-range items, so groups with no in-range items still appear in the results.
    """

    tally: DataFrame
    interval: Interval = ALL_ITEMS
    by: tuple[str, ...] = ()

    @property
    def frequencies(self) -> DataFrame:
        """``item, freq`` for every observed item in the interval."""
        return self.tally.where(F.col("item").isNotNull())

    def saved(self) -> ItemCounts:
        """Return a materialized copy so that several statistics can share one scan of the input."""
        return replace(self, tally=materialize(self.tally).frame)

    def moments(self) -> DataFrame:
        """Return ``n_total, n_in_range, n_distinct, f2``, where ``f2`` is the sum of squared relative frequencies."""
        freq = F.when(F.col("item").isNotNull(), F.col("freq"))
        return self.tally.groupBy(*self.by).agg(
            total("freq").alias("n_total"),
            total(freq).alias("n_in_range"),
            F.count("item").alias("n_distinct"),
            divide_by_square(F.sum(square(freq)), F.sum(freq)).alias("f2"),
        )

    def top(self, k: int) -> DataFrame:
        """Return ``item, freq, place`` for the ``k`` most frequent items, breaking ties by smallest item."""
        return top_k_per_group(
            self.frequencies, [F.desc("freq"), F.asc("item")], k, self.by
        )

    def top_with_ties(self, k: int) -> DataFrame:
        """Return ``item, freq, freq_rank`` for the ``k`` most frequent items, including ties."""
        return top_with_ties(
            self.frequencies, "freq", k, "freq_rank", self.by, self.interval.size
        )


def in_interval(items: DataFrame, interval: Interval) -> DataFrame:
    """Filter a batch or streaming DataFrame to rows whose ``item`` is in the interval."""
    return items.where(interval.contains(F.col("item")))


def item_count_key(interval: Interval) -> Column:
    """Return the grouping key for item counts: ``item`` if it is in the interval, otherwise null."""
    return F.when(interval.contains(F.col("item")), F.col("item").cast("long")).alias(
        "item"
    )


def count_items(
    items: DataFrame, interval: Interval = ALL_ITEMS, by: Sequence[str] = ()
) -> ItemCounts:
    """Count each item in the interval, grouping all out-of-range items under a null key.

    With partial aggregation, a hot key contributes only one row per task to the shuffle.
    """
    counts_df = (
        items.where(all_not_null(by))
        .groupBy(*by, item_count_key(interval))
        .agg(F.count("item").alias("freq"))
    )
    return ItemCounts(counts_df, interval, tuple(by))


def count_totals(
    items: DataFrame, interval: Interval, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_total, n_in_range`` without computing per-item counts."""
    totals = F.count("item").alias("n_total"), F.count_if(
        interval.contains(F.col("item"))
    ).alias("n_in_range")
    return items.where(all_not_null(by)).groupBy(*by).agg(*totals)


def count_in_interval(
    items: DataFrame, interval: Interval, by: Sequence[str] = ()
) -> ItemCounts:
    """Count only the items in the interval, so the filter can be pushed down to the scan."""
    in_range = in_interval(items, interval).where(all_not_null(by))
    counts_df = in_range.groupBy(*by, F.col("item").cast("long").alias("item")).agg(
        F.count("*").alias("freq")
    )
    return ItemCounts(counts_df, interval, tuple(by))


def bucketize_values(df: DataFrame, value_col: str) -> DataFrame:
    """Bucketize a numeric column as ``item = floor(value) + 1``, dropping null, NaN and infinite values.

    Values outside the 64-bit range are clamped to the outermost buckets.
    """
    value = F.col(value_col).cast("double")
    limit = float(2**63 - 1024)
    item = F.floor(F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))) + 1
    return df.where(F.abs(value) < float("inf")).withColumn("item", item)


def power_law_fit(counts: ItemCounts) -> DataFrame:
    """Fit ``ln(freq) = intercept - exponent * ln(rank)`` by least squares.

    Returns ``n_distinct, exponent, intercept, r_squared``; the fit is null where all frequencies are
    equal. The larger the exponent, the narrower a sketch can be.
    """
    ranked = with_row_numbers(
        counts.frequencies, [F.desc("freq"), "item"], counts.by, counts.interval.size
    )
    y, x = F.ln("freq"), F.ln("position")
    has_variance = F.min("freq") < F.max("freq")
    return ranked.groupBy(*counts.by).agg(
        F.count("*").alias("n_distinct"),
        F.when(has_variance, -F.regr_slope(y, x)).alias("exponent"),
        F.when(has_variance, F.regr_intercept(y, x)).alias("intercept"),
        F.when(has_variance, F.regr_r2(y, x)).alias("r_squared"),
    )


def find_residue_collisions(
    counts: ItemCounts, prime: int = DEFAULT_PRIME
) -> DataFrame:
    """Find items that are congruent mod ``prime`` and therefore always collide in a modular sketch.

    Returns ``residue, n_distinct, n_items, top_item, top_freq`` for each residue with multiple distinct items.
    """
    most_frequent = F.min(F.struct((-F.col("freq")).alias("rarity"), "item"))
    return (
        counts.frequencies.groupBy(
            *counts.by, F.pmod("item", F.lit(prime)).cast("int").alias("residue")
        )
        .agg(
            F.count("*").alias("n_distinct"),
            F.sum("freq").alias("n_items"),
            most_frequent["item"].alias("top_item"),
            F.max("freq").alias("top_freq"),
        )
        .where(F.col("n_distinct") > 1)
    )
