"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage, protects it from executor loss, and measures its size,
so the next step can choose a join strategy from a known size instead of an estimate.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from trisketch.sources.files import OwnedPath, HadoopPath, write_table

_application_dirs: dict[tuple[str, str], OwnedPath] = {}
_scope: ContextVar[list[ScratchTable] | None] = ContextVar(
    "scratch_scope", default=None
)
_output_root: ContextVar[str | None] = ContextVar("kept_in", default=None)


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with an upper bound on its uncompressed size."""

    frame: DataFrame
    n_bytes: int

    def derive(self, df: DataFrame, growth: int = 1) -> SizedFrame:
        """Wrap a DataFrame known to be at most ``growth`` times the size of this one."""
        return SizedFrame(df, self.n_bytes * growth)

    def select(self, *columns: Column | str) -> SizedFrame:
        """Select columns, keeping the size bound. The projection must not increase the row size."""
        return self.derive(self.frame.select(*columns))

    def renamed(self, *names: str) -> SizedFrame:
        """Rename all columns by position."""
        return self.derive(self.frame.toDF(*names))


@dataclass(frozen=True)
class ScratchTable(SizedFrame):
    """A materialized intermediate result and the metrics collected while writing it."""

    n_rows: int
    stats: dict[str, Any]
    folder: OwnedPath

    def drop(self) -> None:
        """Delete the table's files. DataFrames that read them must not be used afterwards."""
        self.folder.remove()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new path in shared storage that is deleted when the application ends."""
    return str(_get_application_dir(spark).new_child(label))


def resolve_output_path(spark: SparkSession, label: str) -> str:
    """Return the path for an output table or job state: a scratch path, unless inside :func:`keeping_products`."""
    root = _output_root.get()
    return f"{root}/{label}" if root else new_scratch_path(spark, label)


@contextmanager
def keeping_products(folder: str) -> Iterator[None]:
    """Store the sketches, state and reports of queries run inside the block permanently in ``folder``."""
    token = _output_root.set(folder)
    try:
        yield
    finally:
        _output_root.reset(token)


def materialize(df: DataFrame, **stats: Column) -> ScratchTable:
    """Write ``df`` to shared storage, computing the ``stats`` aggregates in the same pass."""
    table_dir = _get_application_dir(df.sparkSession).new_child("table")
    row_bytes = sum(
        (
            _estimate_size_bytes(F.col(field.name), field.dataType)
            for field in df.schema
        ),
        8,
    )
    metric_exprs = {"_rows": F.count("*"), "_bytes": F.sum(F.lit(row_bytes)), **stats}
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in metric_exprs.items())
    )
    written_df = write_table(observed_df, str(table_dir))
    metrics = observation.get
    table = ScratchTable(
        written_df, metrics["_bytes"] or 0, metrics["_rows"], metrics, table_dir
    )
    if (scope := _scope.get()) is not None:
        scope.append(table)
    return table


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Drop every table materialized inside the block on exit. Long-running jobs need this to free storage."""
    tables: list[ScratchTable] = []
    token = _scope.set(tables)
    try:
        yield
    finally:
        _scope.reset(token)
        for table in tables:
            table.drop()


def _estimate_size_bytes(column: Column, kind: DataType) -> Column | int:
    if isinstance(kind, (StringType, BinaryType)):
        return 16 + F.coalesce(F.octet_length(column), F.lit(0))
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_size_bytes(column[field.name], field.dataType)
                for field in kind
            ),
            16,
        )
    if isinstance(kind, ArrayType):
        item_size = _estimate_size_bytes(column[0], kind.elementType)
        zero = F.lit(0).cast("long")
        total_size = F.aggregate(
            column,
            zero,
            lambda acc, element: acc + _estimate_size_bytes(element, kind.elementType),
        )
        return 24 + F.coalesce(
            (
                F.array_size(column).cast("long") * item_size
                if isinstance(item_size, int)
                else total_size
            ),
            zero,
        )
    return 8


def _get_application_dir(spark: SparkSession) -> OwnedPath:
    key = (spark.sparkContext.applicationId, _checkpoint_root(spark))
    if key not in _application_dirs:
        app_dir = HadoopPath(spark, key[1]).new_child("trisketch")
        app_dir.remove_on_exit()
        _application_dirs[key] = app_dir
    return _application_dirs[key]


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"
