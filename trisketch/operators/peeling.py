"""Truss peeling that keeps triangles in their partitions and shuffles only level updates.

Every triangle has a level, and an edge caps its triangles at the h-index of their levels (Sariyüce,
Seshadhri and Pinar, 2018). In each iteration, a partition lowers its triangle halves to the caps of its
local edges and sends the new levels to the partitions holding the other halves. Partitions are cached and
co-partitioned with the messages, and those with no incoming messages are skipped. Caps for shared edges
are computed by aggregating across all partitions.
"""

from collections.abc import Callable
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.functions.arrays import (
    to_list_array,
    sizes_to_offsets,
    offsets_to_row_indices,
    pack,
    concat_ranges,
    run_starts,
    unpack,
)
from trisketch.operators.graph import ENDPOINT_COLUMNS
from trisketch.operators.triangle_parts import TriangleHalves, TrianglePartitions
from trisketch.plans.joins import union_by_name
from trisketch.plans.scratch import ScratchTable, materialize

MAX_LEVEL = 2**31 - 1

_LAYOUT_COLUMNS = ("channels", "starts", "sides", "shared")
_PARTITION_SCHEMA = ", ".join(
    [
        "part int",
        *(f"{name} binary" for name in (*_LAYOUT_COLUMNS, *ENDPOINT_COLUMNS)),
        "has_hub boolean",
    ]
)
# A row is either a level update, with the delta-encoded positions of the lowered halves within a channel,
# or a partition's own state in ``changes``: its current levels XORed with the ``saved`` checkpoint.
_MESSAGE_SCHEMA = (
    "part int, channel int, gaps array<int>, levels array<int>, changes binary"
)
_LEVEL_COUNT_SCHEMA = (
    "part int, edge int, src long, dst long, shared boolean, level long, triangles long"
)
# Messages on this channel cap shared edges instead of triangle halves.
_EDGE_CAPS_CHANNEL = -1


def edge_levels(
    parts: TrianglePartitions, floor: int, ceiling: int = MAX_LEVEL
) -> DataFrame:
    """Return ``src, dst, level, triangles``: each edge's maximum triangle level and its triangle count at that level.

    Levels start at ``ceiling`` and decrease until every edge of a level-``t`` triangle has ``t`` triangles
    at that level or higher. They never drop below ``floor``.
    """
    peeler = _TrussPeeler(parts, floor, ceiling)
    try:
        level_counts = peeler.run().frame
    finally:
        peeler.release()
    local_counts = level_counts.where("NOT shared").drop("shared")
    max_level_aggs = [
        F.max("level").alias("level"),
        F.max_by("triangles", "level").alias("triangles"),
    ]
    return local_counts.union(
        _sum_level_counts(level_counts.where("shared"))
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(*max_level_aggs)
    )


class _TrussPeeler:
    def __init__(self, parts: TrianglePartitions, floor: int, ceiling: int):
        self._n_tasks, self._floor = parts.n_tasks, floor
        self._step = partial(_step, n_parts=parts.n_parts, floor=floor, ceiling=ceiling)
        self._parts = self._cached(parts.map(_serialize_partition, _PARTITION_SCHEMA))
        self._saved = self._saved_in = None

    def run(self) -> ScratchTable:
        has_hubs = not self._parts.where("has_hub").isEmpty()
        messages = self._parts.sparkSession.sql(
            f"SELECT inline(CAST(array() AS array<struct<{_MESSAGE_SCHEMA}>>))"
        )
        active_part_ids, scratch_tables = None, []
        for iteration in count(1):
            # Checkpoint the levels at power-of-two iterations to keep the deltas small in later iterations.
            must_save = iteration.bit_count() == 1
            step = partial(self._step, must_save=must_save)
            table = _materialize_messages(
                self._apply(
                    step,
                    _MESSAGE_SCHEMA,
                    messages,
                    _LAYOUT_COLUMNS,
                    None if must_save else active_part_ids,
                )
            )
            for previous in scratch_tables:
                previous.drop()
            messages, scratch_tables = table.frame, [table]
            if must_save:
                self._save(scratch_tables.pop())
                messages = messages.where("changes IS NULL")
            if has_hubs and not table.stats["woken"]:
                scratch_tables.append(table := self._shared_caps(messages))
                messages = union_by_name(messages, table.frame)
            if not (active_part_ids := table.stats["woken"]):
                level_counts = materialize(
                    self._tallies(messages, shared_only=False).drop("part", "edge")
                )
                for previous in scratch_tables:
                    previous.drop()
                return level_counts

    def release(self) -> None:
        self._drop_saved()
        self._parts.unpersist()

    def _shared_caps(self, messages: DataFrame) -> ScratchTable:
        """Build cap messages for the partitions where a shared edge has triangles above its h-index."""
        level_counts = materialize(self._tallies(messages, shared_only=True))
        caps = (
            _sum_level_counts(level_counts.frame)
            .selectExpr(
                "*",
                "sum(triangles) OVER (PARTITION BY src, dst ORDER BY level DESC) AS reach",
            )
            .groupBy(*ENDPOINT_COLUMNS)
            .agg(
                F.expr(f"int(greatest(max(least(level, reach)), {self._floor})) AS cap")
            )
        )
        over_cap = level_counts.frame.join(
            caps.hint("merge"), list(ENDPOINT_COLUMNS)
        ).where("level > cap")
        columns = (
            "part",
            f"{_EDGE_CAPS_CHANNEL} AS channel",
            "array(edge) AS gaps",
            "array(cap) AS levels",
        )
        cap_messages = _materialize_messages(over_cap.selectExpr(*columns))
        level_counts.drop()
        return cap_messages

    def _tallies(self, messages: DataFrame, shared_only: bool) -> DataFrame:
        return self._apply(
            partial(_count_triangles_by_level, shared_only=shared_only),
            _LEVEL_COUNT_SCHEMA,
            messages,
            (*_LAYOUT_COLUMNS, *ENDPOINT_COLUMNS),
        )

    def _apply(
        self,
        func: Callable,
        schema: str,
        messages: DataFrame,
        columns: tuple[str, ...],
        part_ids: list[int] | None = None,
    ) -> DataFrame:
        parts = self._parts.select("part", *columns)
        if part_ids is not None:
            parts = parts.where(f"part IN ({', '.join(map(str, part_ids))})")
        if self._saved is not None:
            parts = parts.join(self._saved.hint("merge"), "part")
        groups = parts.groupBy("part").cogroup(
            messages.repartitionById(self._n_tasks, "part").groupBy("part")
        )
        return groups.applyInArrow(lambda part, inbox: func(part, inbox), schema)

    def _save(self, messages: ScratchTable) -> None:
        """Cache the levels in ``messages``, keeping its files until the next checkpoint to recover lost blocks."""
        checkpoint = self._cached(
            messages.frame.where("changes IS NOT NULL").selectExpr(
                "part", "changes AS saved"
            )
        )
        self._drop_saved()
        self._saved, self._saved_in = checkpoint, messages

    def _drop_saved(self) -> None:
        if self._saved_in:
            self._saved.unpersist()
            self._saved_in.drop()

    def _cached(self, df: DataFrame) -> DataFrame:
        """Repartition and eagerly cache ``df``, since Spark only knows a cache's partitioning once it is materialized."""
        cached = df.repartitionById(self._n_tasks, "part").persist()
        cached.count()
        return cached


def _materialize_messages(messages: DataFrame) -> ScratchTable:
    return materialize(
        messages,
        woken=F.collect_set(F.when(F.col("channel").isNotNull(), F.col("part"))),
    )


def _sum_level_counts(level_counts: DataFrame) -> DataFrame:
    return level_counts.groupBy(*ENDPOINT_COLUMNS, "level").agg(
        F.sum("triangles").alias("triangles")
    )


def _serialize_partition(halves: TriangleHalves) -> pa.Table:
    sides, src, dst = halves.number_sides(halves.n_wings)
    shared = np.zeros(len(src), bool)
    shared[sides[np.resize(halves.at_hub, len(sides))]] = True
    starts = _run_offsets(halves.channel)
    arrays = zip(
        (*_LAYOUT_COLUMNS, *ENDPOINT_COLUMNS),
        (halves.channel[starts[:-1]], starts, sides, shared, src, dst),
    )
    packed = {name: [pack(values)] for name, values in arrays}
    return pa.table(
        {"part": np.int32([halves.part]), **packed, "has_hub": [shared.any()]}
    )


def _step(
    part: pa.Table,
    inbox: pa.Table,
    n_parts: int,
    floor: int,
    ceiling: int,
    must_save: bool,
) -> pa.Table:
    """Apply a partition's incoming messages, converge its levels, and return its outgoing updates and state."""
    if not part.num_rows:
        return inbox
    channels, starts, sides, shared = (
        _unpack_column(part, name) for name in _LAYOUT_COLUMNS
    )
    is_first_iteration = "saved" not in part.column_names
    checkpoint = (
        np.full(starts[-1], ceiling)
        if is_first_iteration
        else _unpack_column(part, "saved")
    )
    previous_levels = checkpoint ^ _unpack_column(inbox, "changes")

    channel, position, level = _decode_messages(inbox)
    synced_levels = previous_levels.copy()
    caps = np.full(len(shared), ceiling)
    is_cap = channel == _EDGE_CAPS_CHANNEL
    np.minimum.at(
        synced_levels,
        starts[np.searchsorted(channels, channel[~is_cap])] + position[~is_cap],
        level[~is_cap],
    )
    levels = synced_levels.copy()
    if is_cap.any():
        caps[position[is_cap]] = level[is_cap]
        np.minimum.at(levels, np.arange(len(sides)) % len(levels), caps[sides])
    _converge_levels(
        levels,
        np.flatnonzero((levels < previous_levels) | is_first_iteration),
        sides,
        shared == 0,
        floor,
    )

    part_id = part["part"][0].as_py()
    lowered = np.flatnonzero(levels < synced_levels)
    channel_index = np.searchsorted(starts, lowered, "right") - 1
    offsets = _run_offsets(channel_index)
    gaps = np.diff(lowered, prepend=0)
    message_starts = offsets[:-1]
    gaps[message_starts] = (
        lowered[message_starts] - starts[channel_index[message_starts]]
    )
    is_base, target_part = np.divmod(
        channels[channel_index[message_starts]].astype(np.int32), n_parts
    )
    updates = {
        "part": target_part,
        "channel": part_id + (1 - is_base) * n_parts,
        "gaps": to_list_array(gaps.astype(np.int32), offsets),
        "levels": to_list_array(levels[lowered].astype(np.int32), offsets),
    }
    state = {
        "part": np.int32([part_id]),
        "changes": [pack(levels if must_save else levels ^ checkpoint)],
    }
    return pa.concat_tables(
        [pa.table(updates), pa.table(state)], promote_options="default"
    ).combine_chunks()


def _decode_messages(inbox: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode level updates into arrays of channel, position within the channel and new level."""
    updates = inbox.filter(inbox["channel"].is_valid())
    channels, gaps, levels = (
        updates[name].combine_chunks() for name in ("channel", "gaps", "levels")
    )
    offsets = sizes_to_offsets(gaps.value_lengths().to_numpy())
    cumulative_gaps = sizes_to_offsets(gaps.flatten().to_numpy())
    row = offsets_to_row_indices(offsets)
    return (
        channels.to_numpy()[row],
        cumulative_gaps[1:] - cumulative_gaps[offsets[row]],
        levels.flatten().to_numpy().astype(np.int64),
    )


def _converge_levels(
    levels: np.ndarray,
    lowered: np.ndarray,
    sides: np.ndarray,
    is_local: np.ndarray,
    floor: int,
) -> None:
    """Lower ``levels`` in place until none exceeds a local edge's cap. Side ``i`` belongs to half ``i % len(levels)``."""
    caps = np.empty(len(is_local), np.int64)
    while len(lowered):
        lowered_sides = np.concatenate([lowered, lowered + len(levels)])
        is_dirty = np.zeros(len(is_local), bool)
        is_dirty[sides[lowered_sides[lowered_sides < len(sides)]]] = True
        dirty_sides = np.flatnonzero((is_dirty & is_local).take(sides))
        edges = sides[dirty_sides]
        halves = dirty_sides % len(levels)
        edge, level = _sort_by_edge_and_level(edges, levels[halves])
        offsets = _run_offsets(edge)
        rank = concat_ranges(np.ones(len(offsets) - 1, np.int64), np.diff(offsets))
        caps[edge[offsets[:-1]]] = np.maximum(
            np.maximum.reduceat(np.minimum(level, rank), offsets[:-1]), floor
        )
        over_cap = np.flatnonzero(levels[halves] > caps[edges])
        lowered = halves[over_cap]
        np.minimum.at(levels, lowered, caps[edges[over_cap]])


def _count_triangles_by_level(
    part: pa.Table, inbox: pa.Table, shared_only: bool
) -> pa.Table:
    """Count a partition's triangles by edge and level: all levels for shared edges, only the highest for local edges."""
    sides, shared, src, dst = (
        _unpack_column(part, name) for name in ("sides", "shared", *ENDPOINT_COLUMNS)
    )
    levels = _unpack_column(part, "saved") ^ _unpack_column(inbox, "changes")
    edge, level = _sort_by_edge_and_level(sides, np.resize(levels, len(sides)))
    offsets = _run_offsets(edge, level)
    edge = edge[offsets[:-1]]
    level = level[offsets[:-1]]
    part_ids = np.full(len(edge), part["part"][0].as_py(), np.int32)
    is_shared = shared[edge] > 0
    columns = [
        part_ids,
        edge.astype(np.int32),
        src[edge],
        dst[edge],
        is_shared,
        level,
        np.diff(offsets),
    ]
    level_counts = pa.table(
        columns, ["part", "edge", *ENDPOINT_COLUMNS, "shared", "level", "triangles"]
    )
    return level_counts.filter(
        is_shared if shared_only else is_shared | run_starts(edge)
    )


def _sort_by_edge_and_level(
    edges: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by edge ascending, then by level descending."""
    keys = np.sort(edges << 31 | (MAX_LEVEL - levels))
    return keys >> 31, MAX_LEVEL - (keys & MAX_LEVEL)


def _run_offsets(*columns: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(run_starts(*columns)), len(columns[0]))


def _unpack_column(table: pa.Table, name: str) -> np.ndarray | int:
    """Unpack the column's single non-null array, or return 0 if there is none."""
    values = table[name].drop_null()
    return unpack(values[0].as_py()) if len(values) else 0
