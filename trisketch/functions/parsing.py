"""Strict parsers for text lines. Lines that do not match the exact format parse to null."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits, with optional surrounding ASCII whitespace.
_INTEGER = r"\s*+[+-]?[0-9]++\s*+"
ITEM_LINE = rf"\A{_INTEGER}\z"
EDGE_LINE = rf"\A{_INTEGER},{_INTEGER}\z"

_MALFORMED = "malformed line: "


class MalformedInput(ValueError):
    """Raised in strict mode for a malformed line that would otherwise be quarantined."""


def parse_item(line: Column) -> Column:
    """Parse a line as a 64-bit integer.

    The regex is checked first because a cast alone also accepts control characters as padding,
    and incurs the cost of a JVM exception for every malformed line.
    """
    return F.when(line.rlike(ITEM_LINE), line.try_cast("long"))


def parse_edge(line: Column) -> Column:
    """Parse a ``u,v`` line into ``src`` and ``dst`` columns. At least one is null if the line is malformed.

    The result is a generator expression, so downstream filters on the two columns do not repeat the parsing.
    """
    endpoints = F.struct(
        F.substring_index(line, ",", 1).try_cast("long").alias("src"),
        F.substring_index(line, ",", -1).try_cast("long").alias("dst"),
    )
    return F.inline_outer(F.when(line.rlike(EDGE_LINE), F.array(endpoints)))


def is_accepted(is_valid: Column, line: Column, strict: bool) -> Column:
    """Return the ``is_valid`` predicate. In strict mode, a malformed line fails the query instead."""
    if not strict:
        return is_valid
    return F.when(is_valid, True).otherwise(
        F.raise_error(F.format_string(f"{_MALFORMED}'%s'", line))
    )


@contextmanager
def raising_malformed_input() -> Iterator[None]:
    """Re-raise strict-mode parse errors as :class:`MalformedInput`, regardless of how Spark wraps them."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if match := re.search(
            rf"\[USER_RAISED_EXCEPTION\] ({_MALFORMED}.*?) SQLSTATE",
            str(error),
            re.DOTALL,
        ):
            raise MalformedInput(match[1]) from error
        raise
