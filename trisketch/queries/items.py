"""Exact statistics of the streams archived in ``stream_items``. Each port identifies one stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.interval import ALL_ITEMS, Interval
from trisketch.operators.frequencies import (
    count_in_interval,
    count_items,
    count_totals,
    in_interval,
    power_law_fit,
    find_residue_collisions,
)
from trisketch.queries.sql import IN_RANGE_PREDICATE
from trisketch.sources.tables import read_table

# Item range shared by the built-in item queries.
INTERVAL = Interval(1, 10_000)
PER_PORT = ("port",)


def item_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to rows whose item is in 1..10000.

    Columns: item, port, batch_time.
    """
    return in_interval(read_table(spark, data_dir, "stream_items"), INTERVAL)


ITEM_RANGE_FILTER_SQL = (
    f"SELECT item, port, batch_time FROM stream_items WHERE {IN_RANGE_PREDICATE}"
)


def item_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each observed item in 1..10000 per stream, as ground truth for evaluating sketches.

    Columns: port, item, freq.
    """
    return count_in_interval(
        read_table(spark, data_dir, "stream_items"), INTERVAL, PER_PORT
    ).frequencies


ITEM_FREQUENCIES_SQL = f"SELECT port, item, count(*) AS freq FROM stream_items WHERE {IN_RANGE_PREDICATE} GROUP BY port, item"


def item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total items and items in 1..10000 per stream.

    Columns: port, n_total, n_in_range.
    """
    return count_totals(read_table(spark, data_dir, "stream_items"), INTERVAL, PER_PORT)


ITEM_TOTALS_SQL = f"""
SELECT port, count(item) AS n_total, count(*) FILTER ({IN_RANGE_PREDICATE}) AS n_in_range FROM stream_items GROUP BY port"""


def distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct items in 1..10000 per stream.

    Columns: port, n_distinct.
    """
    counts = count_items(
        read_table(spark, data_dir, "stream_items"), INTERVAL, PER_PORT
    )
    return counts.moments().select("port", "n_distinct")


DISTINCT_ITEMS_SQL = f"""
SELECT port, count(DISTINCT item) FILTER ({IN_RANGE_PREDICATE}) AS n_distinct FROM stream_items GROUP BY port"""


def f2_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stream's exact normalized second moment (F2), with no range filter.

    ``f2`` is the probability that two items sampled with replacement are equal.
    Columns: port, n_items, n_distinct, f2.
    """
    moments = count_items(
        read_table(spark, data_dir, "stream_items"), ALL_ITEMS, PER_PORT
    ).moments()
    return moments.select("port", F.col("n_total").alias("n_items"), "n_distinct", "f2")


F2_EXACT_SQL = """
SELECT port, sum(freq)::BIGINT AS n_items, count(item) AS n_distinct,
       sum(freq::HUGEINT * freq) / nullif(n_items, 0) ** 2 AS f2
FROM (SELECT port, item, count(item) AS freq FROM stream_items GROUP BY port, item) GROUP BY port"""


def top_k_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent items in 1..10000 per stream, including ties.

    Tied items share a rank, so a stream can have more than ten rows.
    Columns: port, item, freq, freq_rank.
    """
    return count_in_interval(
        read_table(spark, data_dir, "stream_items"), INTERVAL, PER_PORT
    ).top_with_ties(10)


TOP_K_WITH_TIES_SQL = f"""
SELECT port, item, freq, (rank() OVER (PARTITION BY port ORDER BY freq DESC))::INTEGER AS freq_rank
FROM ({ITEM_FREQUENCIES_SQL}) QUALIFY freq_rank <= 10"""


def frequency_skew_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to each stream's rank-frequency distribution using log-log linear regression.

    A narrow sketch is sufficient for a highly skewed stream.
    Columns: port, n_distinct, exponent, intercept, r_squared.
    """
    return power_law_fit(
        count_in_interval(
            read_table(spark, data_dir, "stream_items"), INTERVAL, PER_PORT
        )
    )


FREQUENCY_SKEW_FIT_SQL = f"""
WITH points AS (
    SELECT port, ln(freq) AS y, ln(row_number() OVER (PARTITION BY port ORDER BY freq DESC)) AS x
    FROM ({ITEM_FREQUENCIES_SQL})
)
SELECT port, count(*) AS n_distinct,
       if(min(y) < max(y), -regr_slope(y, x), NULL) AS exponent,
       if(min(y) < max(y), regr_intercept(y, x), NULL) AS intercept,
       if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM points GROUP BY port"""


def sketch_alias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of observed items that are congruent modulo 8191.

    Items in a group always collide under the default hashes, regardless of sketch depth or width.
    Columns: residue, n_distinct, n_items, top_item, top_freq.
    """
    return find_residue_collisions(
        count_in_interval(read_table(spark, data_dir, "stream_items"), ALL_ITEMS)
    )


SKETCH_ALIAS_AUDIT_SQL = """
SELECT ((item % 8191 + 8191) % 8191)::INTEGER AS residue, count(*) AS n_distinct, sum(freq)::BIGINT AS n_items,
       first(item ORDER BY freq DESC, item) AS top_item, max(freq) AS top_freq
FROM (SELECT item, count(*) AS freq FROM stream_items WHERE item IS NOT NULL GROUP BY item)
GROUP BY residue HAVING count(*) > 1"""
