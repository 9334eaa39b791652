"""General-purpose column expressions."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns), F.lit(True))


def explode_rows(names: Sequence[str], *rows: Sequence) -> Column:
    """Return a generator expression that explodes each input row into the given rows of columns or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in zip(names, row)))
        for row in rows
    ]
    return F.inline(F.array(*structs))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(value), F.lit(0))


def to_decimal(value: Column) -> Column:
    """Cast a 64-bit integer to decimal so that products and their sums stay exact."""
    return value.cast("decimal(19,0)")


def square(value: Column) -> Column:
    """Return the exact square of a 64-bit integer."""
    return to_decimal(value) * to_decimal(value)


def divide_by_square(value: Column, n: Column) -> Column:
    """Return ``value / n**2`` as a double, or null when ``n`` is 0."""
    return F.try_divide(value.cast("double"), square(n).cast("double"))


def array_median(values: Column, size: int | Column) -> Column:
    """Return the median of an array of ``size`` numbers, averaging the middle two when ``size`` is even."""
    sorted_values = F.sort_array(values)
    if isinstance(size, int) and size % 2:
        return sorted_values[size // 2].cast("double")
    lower = F.shiftright(F.lit(size - 1), 1)
    upper = F.shiftright(F.lit(size), 1)
    return (
        sorted_values[lower].cast("double") + sorted_values[upper].cast("double")
    ) / 2


def floor_median(values: Column, size: int) -> Column:
    """Return the median of an array of ``size`` counts, rounded down using only integer arithmetic."""
    sorted_values = F.sort_array(values)
    lower = sorted_values[(size - 1) // 2]
    upper = sorted_values[size // 2]
    return lower + F.shiftright(upper - lower, 1)


def add_hours(timestamp: Column, hours: Column) -> Column:
    """Add whole hours to a ``timestamp_ntz`` column."""
    return F.timestamp_add("HOUR", hours, timestamp)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` column to the hour.

    ``date_trunc`` would convert through the session time zone and shift timestamps that fall in a DST gap.
    """
    return add_hours(timestamp.cast("date").cast("timestamp_ntz"), F.hour(timestamp))
