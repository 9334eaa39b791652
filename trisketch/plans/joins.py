"""Skew-aware equi-joins.

A side is broadcast only when its measured size is within the threshold. Otherwise both sides are shuffled
and hot keys are salted: their rows are spread across salt values and matching rows are replicated per salt.
Salts are deterministic row hashes, so a retried task sends every row to the same partition.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.plans.scratch import SizedFrame, materialize

# Session config keys and their defaults.
BROADCAST_BYTES_CONF = "spark.trisketch.broadcastBytes"
ROWS_PER_KEY_CONF = "spark.trisketch.rowsPerKey"
_DEFAULTS = {BROADCAST_BYTES_CONF: 64 * 2**20, ROWS_PER_KEY_CONF: 25_000}

# Keys outside the top MAX_HOT_KEYS each hold under 1/MAX_HOT_KEYS of the rows and are not salted.
MAX_HOT_KEYS = 100_000
MAX_SLICES = 20_000
_SAMPLES_PER_HOT_KEY = 100
_MAX_PRUNING_KEYS = 2000
_MAX_BITSET_WORDS = 2**21


def rows_per_key(spark: SparkSession) -> int:
    """Return the row count above which a key is split across tasks."""
    return _get_int_conf(spark, ROWS_PER_KEY_CONF)


def fits_one_task(spark: SparkSession, n_rows: int | None) -> bool:
    """Return whether a key with at most ``n_rows`` rows (None if unknown) is known to fit in one task."""
    return n_rows is not None and n_rows <= rows_per_key(spark)


def fits_broadcast(table: SizedFrame) -> bool:
    return table.n_bytes <= _get_int_conf(
        table.frame.sparkSession, BROADCAST_BYTES_CONF
    )


def select_hot_keys(
    loads_df: DataFrame, key_cols: Sequence[str], load_col: str
) -> DataFrame:
    """Return the hot keys and their ``load_col`` values from a DataFrame with one row per key.

    The result is bounded, so it can be broadcast, and totally ordered, so every evaluation returns the same keys.
    """
    return (
        loads_df.where(F.col(load_col) > rows_per_key(loads_df.sparkSession))
        .select(*key_cols, load_col)
        .orderBy(*(F.desc(name) for name in (load_col, *key_cols)))
        .limit(MAX_HOT_KEYS)
    )


def detect_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Detect hot keys by sampling. Rows sharing a key must differ in other columns, as salting also requires."""
    sampling_factor = max(rows_per_key(df.sparkSession) // _SAMPLES_PER_HOT_KEY, 1)
    loads_df = (
        sample_by_hash(df, sampling_factor)
        .groupBy(*key_cols)
        .agg((F.count("*") * sampling_factor).alias("_load"))
    )
    return select_hot_keys(loads_df, key_cols, "_load")


def sample_by_hash(df: DataFrame, sampling_factor: int) -> DataFrame:
    """Sample about one in ``sampling_factor`` rows by hash, for estimating the load per key.

    Exact counts would cost as much as the join itself. The estimates only affect how work is
    distributed across tasks, never the result.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit("witness"), *df.columns), 32)
    return df.where(row_hash < 2**32 // sampling_factor)


def with_salt_count(
    df: DataFrame, on: Sequence[str], hot: DataFrame, count_col: str
) -> DataFrame:
    """Add the number of salts for each row's key (1 unless hot). ``hot`` may use a prefix of the join keys."""
    on = on[: len(hot.columns) - 1]
    n_salts = F.least(
        F.ceil(F.col(count_col) / rows_per_key(df.sparkSession)), F.lit(MAX_SLICES)
    )
    salt_counts_df = hot.toDF(*on, count_col).withColumn(count_col, n_salts.cast("int"))
    return df.join(F.broadcast(salt_counts_df), list(on), "left").withColumn(
        count_col, F.coalesce(count_col, F.lit(1))
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    hot: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Sort-merge join ``left_df`` to ``right_df``, salting the ``hot`` keys of ``left_df``.

    The merge hint stops Spark from broadcasting based on its size estimate, which does not account
    for arrays or exploded rows.
    """
    if hot is None:
        return left_df.join(right_df.hint("merge"), list(on), how)
    left_df = _assign_salt(left_df, on, hot, "_salt")
    right_df = _replicate_for_salts(right_df, on, hot, "_salt")
    return left_df.join(right_df.hint("merge"), [*on, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup: SizedFrame,
    on: Sequence[str],
    how: str = "left",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with at most one row per key.

    Pass ``hot`` if the hot keys of ``df`` are known; detecting them costs an extra pass over ``df``.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup.frame), list(on), how)
    return salted_join(
        df, lookup.frame, on, detect_hot_keys(df, on) if hot is None else hot, how
    )


def filter_by_keys(
    df: DataFrame, keys: SizedFrame, on: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Semi-join ``df`` to ``keys``, or anti-join with ``left_anti``. Assumes neither side is skewed."""
    keys_df = (
        F.broadcast(keys.frame) if fits_broadcast(keys) else keys.frame.hint("merge")
    )
    return df.join(keys_df, list(on), how)


def prefilter_by_keys(df: DataFrame, keys: SizedFrame, on: Sequence[str]) -> DataFrame:
    """Filter ``df`` to the rows matching ``keys`` without shuffling it. The result may include false positives.

    Key sets too large to broadcast are hashed into a bounded bitset. Key types must match on both sides.
    """
    if fits_broadcast(keys):
        return filter_by_keys(df, keys, on)
    key_hash = F.xxhash64(*on)
    word_index = F.pmod(F.shiftright(key_hash, 6), _MAX_BITSET_WORDS).alias("_word")
    bit_index = F.pmod(key_hash, 64).cast("int")
    bitmask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    ).alias("_bits")
    joined_df = df.select("*", word_index).join(
        F.broadcast(keys.frame.groupBy(word_index).agg(bitmask)), "_word"
    )
    return joined_df.where(F.getbit("_bits", bit_index) == 1).select(*df.columns)


def pruning_filter(keys_df: DataFrame) -> Callable[[str], Column]:
    """Return a predicate builder that lets a scan sorted by the given column skip pages with no matching key.

    ``keys_df`` must have one column. With too many keys nearly every page is needed, so the predicate is always true.
    """
    values = [key for (key,) in keys_df.take(_MAX_PRUNING_KEYS + 1)]
    return lambda col_name: (
        F.col(col_name).isin(values)
        if len(values) <= _MAX_PRUNING_KEYS
        else F.lit(True)
    )


def inner_join(
    left: DataFrame | SizedFrame,
    right: SizedFrame,
    on: Sequence[str],
    unique_keys: bool = False,
) -> DataFrame:
    """Inner-join two tables, broadcasting either side if it is small enough and salting hot keys otherwise.

    Keys that are hot on both sides are salted in two dimensions. Set ``unique_keys`` if ``right`` has one
    row per key. ``left`` is materialized to measure its size, unless the size is known or not needed.
    """
    if fits_broadcast(right):
        return (left.frame if isinstance(left, SizedFrame) else left).join(
            F.broadcast(right.frame), list(on)
        )
    sized_left = left if isinstance(left, SizedFrame) else materialize(left)
    if fits_broadcast(sized_left):
        return F.broadcast(sized_left.frame).join(right.frame, list(on))
    if unique_keys:
        return lookup_join(sized_left.frame, right, on, "inner")
    hot_left = detect_hot_keys(sized_left.frame, on)
    hot_right = detect_hot_keys(right.frame, on)
    left_df = _replicate_for_salts(
        _assign_salt(sized_left.frame, on, hot_left, "_row"), on, hot_right, "_column"
    )
    right_df = _replicate_for_salts(
        _assign_salt(right.frame, on, hot_right, "_column"), on, hot_left, "_row"
    )
    return left_df.join(right_df.hint("merge"), [*on, "_row", "_column"]).drop(
        "_row", "_column"
    )


def join_group_values(
    df: DataFrame,
    group_values_df: DataFrame,
    by: Sequence[str],
    max_group_rows: int | None = None,
) -> DataFrame:
    """Add the columns of ``group_values_df``, which has one row per group, to each row of ``df``.

    Without grouping columns, a scalar subquery avoids shuffling ``df``. If group sizes are unknown,
    the shuffle is also avoided when ``group_values_df`` is small enough to broadcast.
    """
    if not by:
        values = group_values_df.select(F.struct(*group_values_df.columns)).scalar()
        return df.withColumn("_group", values).select(*df.columns, "_group.*")
    if fits_one_task(df.sparkSession, max_group_rows):
        return salted_join(df, group_values_df, by, None)
    return lookup_join(df, materialize(group_values_df), by, "inner")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Aggregating the union replaces an outer join with a single shuffle. Partial aggregation runs
    before the shuffle, so hot keys need no salting.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_aggregates(
    left_df: DataFrame, right_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Left-join two DataFrames that each have one row per group, or a single row if ``by`` is empty."""
    return (
        left_df.join(right_df, list(by), "left")
        if by
        else join_group_values(left_df, right_df, by)
    )


def _assign_salt(
    df: DataFrame, on: Sequence[str], hot: DataFrame, salt_col: str
) -> DataFrame:
    salt = F.when(
        F.col(salt_col) > 1, F.pmod(F.xxhash64(*df.columns), F.col(salt_col))
    ).otherwise(0)
    return with_salt_count(df, on, hot, salt_col).withColumn(salt_col, salt.cast("int"))


def _replicate_for_salts(
    df: DataFrame, on: Sequence[str], hot: DataFrame, salt_col: str
) -> DataFrame:
    return with_salt_count(df, on, hot, salt_col).withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), F.col(salt_col) - 1))
    )


def _get_int_conf(spark: SparkSession, key: str) -> int:
    return int(spark.conf.get(key, str(_DEFAULTS[key])))
