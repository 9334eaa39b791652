"""Parquet tables with atomic, exactly-once batch commits.

Each batch is written to new directories (parts) and committed by publishing a small manifest that
lists them. Nothing is overwritten, so an interrupted commit leaves the previous state readable.
A store supports one writer at a time.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trisketch.sources.files import OwnedPath, HadoopPath, write_tables

# Number of similarly sized appended parts to compact into one, which limits write amplification.
PARTS_PER_MERGE = 8
# Superseded parts and manifests are retained for this many further commits.
GRACE_COMMITS = 8


class SettingsMismatch(ValueError):
    """Raised when the requested settings differ from those used to build the stored state."""


def require_same_settings(
    stored: Mapping[str, Any], requested: Mapping[str, Any]
) -> None:
    stored, requested = json.loads(json.dumps([stored, requested]))
    if mismatched := sorted(
        key
        for key in stored.keys() | requested.keys()
        if stored.get(key) != requested.get(key)
    ):
        raise SettingsMismatch(f"these settings differ: {', '.join(mismatched)}")


@dataclass(frozen=True)
class TableSpec:
    """A stored table's DDL schema and an optional function that merges rows across batches.

    ``combine`` must give the same result regardless of how the rows were split into batches.
    """

    schema: str
    combine: Callable[[DataFrame], DataFrame] = lambda df: df


def merge_by_key(
    *keys: str, **aggregates: Callable[[str], Column]
) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that groups by ``keys`` and applies an aggregate to each named column."""
    return lambda df: df.groupBy(*keys).agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregates.items())
    )


def merge_by_latest_revision(key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that deduplicates on ``key``, keeping the row with the highest ``revision``."""

    def deduplicate(df: DataFrame) -> DataFrame:
        values = F.struct(*(name for name in df.columns if name != key))
        return (
            df.groupBy(key)
            .agg(F.max_by(values, "revision").alias("latest"))
            .select(key, "latest.*")
        )

    return deduplicate


@dataclass(frozen=True)
class ChangeSet:
    """The changes in one commit: rows to append, table contents to replace, and small metadata values."""

    append: Mapping[str, DataFrame] = field(default_factory=dict)
    replace: Mapping[str, DataFrame] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)


def list_expired_paths(spark: SparkSession, folder: str) -> list[str]:
    """List a store's parts and manifests that are past their retention period, parts first.

    A run deletes only its own files, so the directory's owner must clean up files superseded by later
    runs. Parts of an in-progress commit are never listed.
    """
    root = HadoopPath(spark, folder)
    manifests = [
        root / "manifests" / name for name in (root / "manifests" / "*.json").matches()
    ]
    min_retained_version = (
        int(manifests[-1].name.removesuffix(".json")) - GRACE_COMMITS
        if manifests
        else 0
    )
    expired = [
        path
        for path in manifests
        if int(path.name.removesuffix(".json")) < min_retained_version
    ]

    def get_referenced_parts(manifest_paths: list[HadoopPath]) -> set[str]:
        states = (json.loads(path.read_text()) for path in manifest_paths)
        return {
            part
            for state in states
            for layout in state["tables"].values()
            for part in layout["parts"]
        }

    superseded = get_referenced_parts(expired) - get_referenced_parts(
        manifests[len(expired) :]
    )
    parts = (
        root / "data" / name
        for name in (root / "data" / "*").matches()
        if name in superseded
    )
    return [str(path) for path in (*parts, *expired)]


class TableStore:
    """Tables in one directory that commit atomically. Reopening with different ``settings`` raises an error."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Mapping[str, TableSpec],
        settings: Mapping[str, Any] | None = None,
    ):
        self._spark, self._tables = spark, tables
        self._schemas = {
            name: StructType.fromDDL(table.schema) for name, table in tables.items()
        }
        root = HadoopPath(spark, folder)
        self._data = root / "data"
        self._manifests = root / "manifests"
        self._own_parts: dict[str, OwnedPath] = {}
        self._own_manifest: list[OwnedPath] = []
        self._retired: deque[list[OwnedPath]] = deque()
        self._state = {
            "version": 0,
            "settings": settings or {},
            "applied": {},
            "tables": {},
            "notes": {},
        }
        if latest_manifest := (self._manifests / "*.json").last_match():
            self._state = json.loads((self._manifests / latest_manifest).read_text())
            require_same_settings(self._state["settings"], settings or {})

    @property
    def notes(self) -> Mapping[str, Any]:
        return self._state["notes"]

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    def is_blank(self, name: str) -> bool:
        """Return True if no commit has written to the table yet."""
        return not self._parts(name)

    def has(self, source: str, batch_id: int = 0) -> bool:
        """Return whether a batch was committed. Batch IDs must increase within each source."""
        return self._state["applied"].get(source, -1) >= batch_id

    def read(self, name: str) -> DataFrame:
        """Read the table as of the latest commit. It is empty before the first commit."""
        df = self.read_uncombined(name)
        return self._tables[name].combine(df) if len(self._parts(name)) > 1 else df

    def read_uncombined(self, name: str) -> DataFrame:
        """Read all parts without merging them, so callers can filter rows before the merge."""
        return self._read_parts(name, self._parts(name))

    def commit(self, changes: ChangeSet, source: str, batch_id: int = 0) -> bool:
        """Commit a batch, whose own rows must already be merged. Return False if it was committed before."""
        if self.has(source, batch_id):
            return False
        self._apply(changes, {source: batch_id})
        return True

    def compact(self, name: str) -> None:
        """Rewrite a table as a single part to avoid merging on read."""
        if len(self._parts(name)) > 1:
            self._apply(ChangeSet(replace={name: self.read(name)}), {})

    def _apply(self, changes: ChangeSet, applied: Mapping[str, int]) -> None:
        frames_by_table = dict(changes.replace)
        layouts = {name: {"parts": [], "appends": 0} for name in frames_by_table}
        for name, df in changes.append.items():
            frames_by_table[name], layouts[name] = self._plan_append(name, df)
        for name, part in self._write_parts(frames_by_table).items():
            layouts[name]["parts"].append(part)
        replaced = {
            part
            for name in layouts
            for part in self._parts(name)
            if part not in layouts[name]["parts"]
        }

        state = {**self._state, "version": self.version + 1}
        for key, update in (
            ("applied", applied),
            ("tables", layouts),
            ("notes", changes.notes),
        ):
            state[key] = {**state[key], **update}
        superseded, self._own_manifest = self._own_manifest, [self._publish(state)]
        self._state = state
        self._retire(
            [
                *superseded,
                *(
                    self._own_parts.pop(part)
                    for part in replaced & self._own_parts.keys()
                ),
            ]
        )

    def _plan_append(
        self, name: str, df: DataFrame
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Plan an append with tiered compaction. Return the new part's rows and the layout excluding that part."""
        parts = self._parts(name)
        n_appends = self._layout(name)["appends"] + 1
        n_retained, quotient = len(parts), n_appends
        while quotient % PARTS_PER_MERGE == 0:
            n_retained = n_retained - (PARTS_PER_MERGE - 1)
            quotient = quotient // PARTS_PER_MERGE
        if parts_to_compact := parts[n_retained:]:
            df = self._tables[name].combine(
                self._read_parts(name, parts_to_compact).union(self._conform(name, df))
            )
        return df, {"parts": parts[:n_retained], "appends": n_appends}

    def _publish(self, state: Mapping[str, Any]) -> OwnedPath:
        name = f"{state['version']:012d}.json"
        if ((self._manifests / "*.json").last_match() or "") >= name:
            raise FileExistsError(f"another writer has committed to {self._manifests}")
        return (self._manifests / name).publish_text(json.dumps(state))

    def _write_parts(self, frames_by_table: Mapping[str, DataFrame]) -> dict[str, str]:
        part_dirs = {name: self._data.new_child(name) for name in frames_by_table}
        self._own_parts.update(
            {part_dir.name: part_dir for part_dir in part_dirs.values()}
        )
        write_tables(
            {
                str(part_dirs[name]): self._conform(name, df)
                for name, df in frames_by_table.items()
            }
        )
        return {name: part_dir.name for name, part_dir in part_dirs.items()}

    def _retire(self, paths: list[OwnedPath]) -> None:
        """Queue superseded paths and delete expired ones. Only paths written by this instance are ever deleted."""
        self._retired.append(paths)
        if len(self._retired) > GRACE_COMMITS:
            for path in self._retired.popleft():
                path.remove()

    def _parts(self, name: str) -> list[str]:
        return self._layout(name)["parts"]

    def _layout(self, name: str) -> dict[str, Any]:
        return self._state["tables"].get(name, {"parts": [], "appends": 0})

    def _read_parts(self, name: str, parts: list[str]) -> DataFrame:
        schema = self._schemas[name]
        if not parts:
            null_df = self._spark.range(1).selectExpr(
                *(f"NULL AS {column}" for column in schema.names)
            )
            return self._conform(name, null_df).limit(0)
        return self._spark.read.schema(schema).parquet(
            *(f"{self._data}/{part}" for part in parts)
        )

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()})"
                for f in self._schemas[name]
            )
        )
