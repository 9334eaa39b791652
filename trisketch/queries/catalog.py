"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from trisketch.queries import (
    accuracy,
    edge_files,
    estimates,
    graph,
    items,
    merges,
    sketches,
    streams,
    structure,
)

_MODULES = (
    edge_files,
    graph,
    estimates,
    structure,
    items,
    sketches,
    accuracy,
    streams,
    merges,
)


@dataclass(frozen=True)
class Query:
    """A query function and its equivalent DuckDB SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


@cache
def catalog() -> dict[str, Query]:
    """Return every public ``(spark, data_dir)`` function in the query modules, paired with its ``<NAME>_SQL``."""
    return {
        name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
