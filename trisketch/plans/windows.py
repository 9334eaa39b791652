"""Rankings and running totals that avoid sorting a large group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trisketch.arguments import require_positive
from trisketch.plans.joins import fits_one_task, lookup_join, join_group_values
from trisketch.plans.scratch import materialize

_RANKING_BUCKETS = 1024


def top_k_per_group(
    df: DataFrame, order_by: Sequence[Column], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in the ``place`` column."""
    require_positive(k=k)
    if not by:
        df = df.orderBy(*order_by).limit(k)
    elif k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Spark only limits each partition to k rows per group before the shuffle if k is within the threshold.
        salted_window = Window.partitionBy(
            *by, F.pmod(F.xxhash64(*df.columns), F.lit(_RANKING_BUCKETS))
        )
        df = df.withColumn(
            "place", F.row_number().over(salted_window.orderBy(*order_by))
        ).where(F.col("place") <= k)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= k)


def top_with_ties(
    df: DataFrame,
    score_col: str,
    k: int,
    rank_col: str,
    by: Sequence[str] = (),
    max_group_rows: int | None = None,
) -> DataFrame:
    """Return the top ``k`` rows per group by ``score_col``, including ties, with their SQL rank in ``rank_col``.

    The number of ties is unbounded, so unless groups are known to be small, only the top ``k`` scores
    are collected into an array and rows are ranked against it without a window over the whole group.
    """
    require_positive(k=k)
    if by and fits_one_task(df.sparkSession, max_group_rows):
        ranked_df = df.withColumn(
            rank_col, F.rank().over(Window.partitionBy(*by).orderBy(F.desc(score_col)))
        )
        return ranked_df.where(F.col(rank_col) <= k)
    top_scores_df = (
        top_k_per_group(df.select(*by, score_col), [F.desc(score_col)], k, by)
        .groupBy(*by)
        .agg(F.sort_array(F.collect_list(score_col), asc=False).alias("_best"))
    )
    rank = F.when(
        F.col(score_col) >= F.try_element_at("_best", F.lit(-1)),
        F.array_position("_best", F.col(score_col)),
    )
    ranked_df = join_group_values(df, top_scores_df, by).select(
        *df.columns, rank.cast("int").alias(rank_col)
    )
    return ranked_df.where(F.col(rank_col).isNotNull())


def running_totals(
    df: DataFrame, time_col: str, totals: Mapping[str, str]
) -> DataFrame:
    """Add cumulative sums ordered by ``time_col``; ``totals`` maps output columns to source columns.

    Sums are computed within each day and offset by the total of previous days, so only one row per
    day goes through the unpartitioned window.
    """
    df = df.withColumn("_day", F.col(time_col).cast("date"))
    prior_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = (
        df.groupBy("_day")
        .agg(*(F.sum(source).alias(name) for name, source in totals.items()))
        .select(
            "_day",
            F.struct(
                *(F.sum(name).over(prior_days).alias(name) for name in totals)
            ).alias("_carried"),
        )
    )
    day_window = Window.partitionBy("_day").orderBy(time_col)
    cumulative_sums = {
        name: F.sum(source).over(day_window)
        + F.coalesce(F.col("_carried")[name], F.lit(0))
        for name, source in totals.items()
    }
    return (
        df.join(offsets_df, "_day")
        .withColumns(cumulative_sums)
        .drop("_day", "_carried")
    )


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    max_group_rows: int | None = None,
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``group_size``.

    Unless groups are known to be small, range partitioning spreads each across as many tasks as needed.
    Rows are numbered within their partition and offset by the group's row count in earlier partitions.
    """
    group_window = Window.partitionBy(*by)
    if fits_one_task(df.sparkSession, max_group_rows):
        position = F.row_number().over(group_window.orderBy(*order_by)).cast("long")
        return df.withColumns(
            {"position": position, "group_size": F.count("*").over(group_window)}
        )
    numbered_df = materialize(
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumns(
            {
                "_part": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    ).frame
    partition_stats_df = numbered_df.groupBy(*by, "_part").agg(
        F.count("*").alias("_size"), F.max("_serial").alias("_last")
    )
    offsets_df = partition_stats_df.select(
        *by,
        "_part",
        (F.sum("_size").over(group_window.orderBy("_part")) - F.col("_last")).alias(
            "_shift"
        ),
        F.sum("_size").over(group_window).alias("group_size"),
    )
    return lookup_join(
        numbered_df, materialize(offsets_df), [*by, "_part"], "inner"
    ).select(
        *df.columns,
        (F.col("_serial") + F.col("_shift")).alias("position"),
        "group_size",
    )
