"""Operations that rely on sketch linearity: differences, inner products and sums over time windows."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.arguments import require_positive
from trisketch.functions import sketching
from trisketch.functions.columns import add_hours, explode_rows, to_decimal
from trisketch.operators.frequencies import ItemCounts
from trisketch.operators.sketches import Sketches, merge_sketches
from trisketch.plans.windows import top_k_per_group


def heavy_changers(
    counts: ItemCounts, sketches: Sketches, day_col: str, k: int
) -> DataFrame:
    """Find the ``k`` items with the largest estimated absolute frequency change since the previous calendar day.

    ``day_col`` names a date column among the grouping columns. Returns ``item, est_change,
    true_change`` for each day where both it and the previous day have a sketch. Ties are broken by smallest item.
    """
    by = list(counts.by)
    next_day = F.date_add(day_col, 1)
    previous = sketches.table.withColumn(day_col, next_day).select(
        *by, F.col("counters").alias("previous")
    )
    differences = sketches.table.join(previous.hint("merge"), by).select(
        *by,
        "n_in_range",
        sketching.difference("counters", "previous").alias("counters"),
    )
    signed_freqs = explode_rows(
        (day_col, "change"), (F.col(day_col), F.col("freq")), (next_day, -F.col("freq"))
    )
    changes = (
        counts.frequencies.select(
            *(name for name in by if name != day_col), "item", signed_freqs
        )
        .groupBy(*by, "item")
        .agg(F.sum("change").alias("true_change"))
    )
    estimated = replace(sketches, table=differences).estimate(
        changes, counts.interval.size
    )
    return top_k_per_group(
        estimated, [F.abs("est_freq").desc(), F.asc("item")], k, by
    ).select(*by, "item", F.col("est_freq").alias("est_change"), "true_change")


def join_sizes(counts: ItemCounts, sketches: Sketches) -> DataFrame:
    """Return ``join_size, join_estimate``: the exact and estimated size of an equi-join on ``item`` between streams.

    The streams are the values of the single grouping column, and appear as ``<name>_a < <name>_b``.
    The result has one row per pair of streams. The cost does not grow with stream length:
    counts are joined on item and counters on cell, so each join key has at most one row per stream.
    """
    if len(counts.by) != 1:
        raise ValueError("join sizes need exactly one grouping column")
    (stream_col,) = counts.by
    pair_cols = [f"{stream_col}_a", f"{stream_col}_b"]

    def compute_inner_products(
        vectors: DataFrame,
        join_keys: Sequence[str],
        value_col: str,
        by: Sequence[str] = (),
    ) -> DataFrame:
        left, right = (
            vectors.select(*join_keys, stream_col, value_col).toDF(
                *join_keys, name, f"{name}_value"
            )
            for name in pair_cols
        )
        product = to_decimal(F.col(f"{pair_cols[0]}_value")) * to_decimal(
            F.col(f"{pair_cols[1]}_value")
        )
        return (
            left.join(right.hint("merge"), list(join_keys))
            .where(F.col(pair_cols[0]) < F.col(pair_cols[1]))
            .groupBy(*pair_cols, *by)
            .agg(F.sum(product).cast("double").alias("product"))
        )

    exact_sizes = compute_inner_products(counts.frequencies, ["item"], "freq")
    row_estimates = compute_inner_products(
        sketches.cells(), ["bucket", "row_id"], "counter", ["row_id"]
    )
    return (
        row_estimates.groupBy(*pair_cols)
        .agg(F.median("product").alias("join_estimate"))
        .join(exact_sizes, pair_cols, "left")
        .select(
            *pair_cols,
            F.coalesce("product", F.lit(0.0)).alias("join_size"),
            "join_estimate",
        )
    )


def sliding_window_sketches(hourly: Sketches, hour_col: str, n_hours: int) -> Sketches:
    """Merge each hourly sketch with the sketches of the preceding ``n_hours - 1`` hours.

    ``hour_col`` names a timestamp column among the grouping columns.
    """
    require_positive(n_hours=n_hours)
    exploded = hourly.table.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(n_hours - 1)))
    )
    windows = merge_sketches(
        exploded.withColumn(hour_col, add_hours(F.col(hour_col), F.col("age"))),
        hourly.by,
        F.min("age").alias("age"),
    )
    return replace(hourly, table=windows.where(F.col("age") == 0).drop("age"))
