"""Exact substring deduplication (Lee et al., 2022) using merged Burrows-Wheeler transforms (BWTs).

A *window* is ``length`` consecutive bytes of one text. Its *anchor* is its minimizer, the substring with
the lowest hash, so equal windows have equal anchors and adjacent windows usually share one. A *fragment*
is the bytes covered by a run of windows with the same anchor.

1. Count the anchors. An anchor that occurs once cannot be part of a duplicate, so its fragment is skipped.
2. Shuffle the remaining candidate fragments by anchor. A skewed anchor with too many distinct fragments,
   such as the boundary of a passage quoted by a third of the corpus, is extended until its group is small.
3. In each task, build BWTs over small shards of fragments, merge them, and emit the unique windows,
   which fall outside every repeated interval.
4. Remove from each document the candidate windows that were not found to be unique.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.arguments import require_positive
from trisketch.functions.arrays import (
    as_python,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    offsets_to_row_indices,
    slice_by_size,
    run_starts,
    to_struct_array,
    sums_by_row,
    rebatch_by_key,
)
from trisketch.llm.bwt import find_unique_windows
from trisketch.llm.tasks import (
    ROW_KEY,
    Batches,
    make_arrow_udf,
    map_batches,
    row_key,
    split_batches,
    staged,
)
from trisketch.plans.joins import select_hot_keys, lookup_join
from trisketch.plans.scratch import ScratchTable

MAX_LENGTH = 10_000

_RUN = ["start", "size", "lead", "copies", "anchor"]
_PLACE = "key_id long, key_hash long, start long"
_RUNS = f"{_PLACE}, size long, lead long, copies long, anchor long"
_FRAGMENTS = (
    f"{_PLACE}, lead long, copies long, anchor long, crowded boolean, bytes binary"
)
_RANGES = f"{_PLACE}, end long"
_WINDOWS_PER_CHUNK = 2**15
_MERGE_BYTES = 2**16 - 2**11
_SPLIT_WAYS = 4


def remove_repeats(
    docs: DataFrame, length: int = 200, group_size: int = 1000
) -> DataFrame:
    """Remove duplicate substrings and return ``doc_id, n_bytes, spans, kept`` for every row.

    A byte of the UTF-8 text is removed if it is in a ``length``-byte window that also occurs elsewhere, in
    the same text or another. All occurrences are removed. ``spans`` lists the maximal removed ranges as
    ``start`` and exclusive ``end``; ``kept`` holds the remaining bytes, which may include partial characters.

    Null texts are treated as empty, and texts shorter than ``length`` are unchanged. Duplicate rows match
    each other. Null and duplicate ``doc_id`` values are preserved; other columns are ignored. ``group_size``
    limits the number of distinct fragments per merge and never affects the result.
    """
    annotated = _with_removal(docs, length, group_size, as_text=False)
    return annotated.select("row.doc_id", "removal.*")


def without_repeats(
    docs: DataFrame, length: int = 200, group_size: int = 1000
) -> DataFrame:
    """Remove the spans found by :func:`remove_repeats` from ``text``, preserving the other columns.

    Partially removed characters are dropped entirely. Rows left blank by the removal are dropped too,
    but texts that were already null or blank and have nothing removed are kept unchanged.
    """
    annotated = _with_removal(docs, length, group_size, as_text=True)
    is_unchanged = F.size("removal.spans") == 0
    remaining_text = F.col("removal.kept").cast("string")
    row = F.col("row").withField(
        "text", F.when(is_unchanged, F.col("row.text")).otherwise(remaining_text)
    )
    return (
        annotated.where(is_unchanged | remaining_text.rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def _with_removal(
    docs: DataFrame, length: int, group_size: int, as_text: bool
) -> DataFrame:
    require_positive(length=length, group_size=group_size)
    if not 2 <= length <= MAX_LENGTH:
        raise ValueError(f"length must be between 2 and {MAX_LENGTH}, got {length}")
    texts = docs.select(*row_key(), F.col("text").cast("binary"))
    edges = _repeat_edges(texts, length, group_size).frame
    rows = docs.select(*row_key(), F.struct("*").alias("row")).join(
        edges.hint("merge"), ROW_KEY, "left"
    )
    result_type = (
        "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    )
    remove_spans_udf = make_arrow_udf(
        docs.sparkSession,
        partial(_remove_spans, length=length, as_text=as_text),
        result_type,
    )
    return rows.select(
        "row",
        remove_spans_udf(F.col("row.text").cast("binary"), "edges").alias("removal"),
    )


def _repeat_edges(texts: DataFrame, length: int, group_size: int) -> ScratchTable:
    """For each text with candidates, return the endpoints (``edges``) of its candidate ranges and unique subranges."""
    candidates = _runs_with_repeated_anchors(texts, length, group_size)
    is_skewed = F.col("crowded")
    candidate_texts = texts.join(candidates.frame.hint("merge"), ROW_KEY)
    fragments = staged(
        map_batches(
            candidate_texts, partial(_extract_fragments, length=length), _FRAGMENTS
        ),
        any=F.bool_or(is_skewed),
    )
    groups = [fragments.frame.where(~is_skewed).drop("crowded")]
    if fragments.stats["any"]:
        groups += _split_crowds(fragments.frame.where(is_skewed), length, group_size)
    partitioned = (
        reduce(DataFrame.unionByName, groups)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "bytes")
    )
    unique_ranges = map_batches(
        partitioned, partial(_merge_groups, length=length), _RANGES
    )
    unique_edges = unique_ranges.groupBy(*ROW_KEY).agg(
        F.flatten(F.collect_list(F.array("start", "end"))).alias("cleared")
    )
    run_ends = F.transform(
        "runs", lambda run: run["start"] + run["size"] * run["copies"]
    )
    all_edges = F.concat(
        "runs.start", run_ends, F.coalesce("cleared", F.array())
    ).alias("edges")
    edges = staged(
        candidates.frame.join(unique_edges.hint("merge"), ROW_KEY, "left").select(
            *ROW_KEY, all_edges
        )
    )
    fragments.drop()
    candidates.drop()
    return edges


def _runs_with_repeated_anchors(
    texts: DataFrame, length: int, group_size: int
) -> ScratchTable:
    """Return each text's ``runs`` of windows whose anchor occurs more than once, omitting texts with none."""
    runs = staged(map_batches(texts, partial(_find_anchor_runs, length=length), _RUNS))
    counts = runs.frame.groupBy("anchor").agg(
        F.sum(F.least("copies", F.lit(2))).alias("uses")
    )
    anchors = staged(counts.where(F.col("uses") > 1))
    skew_flags = anchors.frame.select(
        "anchor", (F.col("uses") > group_size).alias("crowded")
    )
    # The list of hot keys is bounded. These anchors are known to be skewed, so their runs bypass the join.
    hot_keys_sql = ", ".join(
        str(anchor)
        for anchor, _ in select_hot_keys(anchors.frame, ["anchor"], "uses").collect()
    )
    is_hot = F.expr(f"anchor IN ({hot_keys_sql})" if hot_keys_sql else "false")
    joined = runs.frame.where(~is_hot).join(skew_flags.hint("merge"), "anchor")
    candidate_runs = joined.unionByName(
        runs.frame.where(is_hot).withColumn("crowded", F.lit(True))
    )
    run_set = F.collect_set(F.struct(*_RUN, "crowded")).alias("runs")
    candidates = staged(
        candidate_runs.groupBy(*ROW_KEY).agg(F.sort_array(run_set).alias("runs"))
    )
    runs.drop()
    anchors.drop()
    return candidates


def _split_crowds(
    fragments: DataFrame, length: int, group_size: int
) -> Iterator[DataFrame]:
    """Split skewed anchor groups into groups of at most ``group_size`` fragments, keeping equal windows together."""
    stride = length - _anchor_length(length) + 1
    while True:
        # A fragment's position is only used when it has a single copy.
        position_aggs = (F.min(name).alias(name) for name in (*ROW_KEY, "start"))
        deduplicated = staged(
            fragments.groupBy("anchor", "lead", "bytes").agg(
                F.sum("copies").alias("copies"), *position_aggs
            )
        )
        skewed_anchors = staged(
            deduplicated.frame.groupBy("anchor")
            .count()
            .where(F.col("count") > group_size)
        )
        if not skewed_anchors.n_rows or stride == 1:
            yield deduplicated.frame
            return
        joined = lookup_join(
            deduplicated.frame,
            skewed_anchors,
            ["anchor"],
            hot=select_hot_keys(skewed_anchors.frame, ["anchor"], "count"),
        )
        yield joined.where(F.col("count").isNull()).drop("count")
        stride = -(-stride // _SPLIT_WAYS)
        fragments = _with_longer_anchors(
            joined.where(F.col("count").isNotNull()), length, stride
        )


def _with_longer_anchors(fragments: DataFrame, length: int, stride: int) -> DataFrame:
    """Bucket windows by the offset of their original anchor (``lead`` for a fragment's first window).

    Each bucket spans ``stride`` offsets. Its windows share ``length - stride + 1`` bytes, which form the new anchor.
    """
    first_offset = F.col("lead")
    bucket = F.col("band")
    last_offset = first_offset - (F.octet_length("bytes") - length)
    max_offset = F.least(first_offset, bucket * stride + stride - 1)
    min_offset = F.greatest(last_offset, bucket * stride)

    def slice_fragment(anchor_offset: Column, size: Column) -> Column:
        return F.col("bytes").substr(
            (first_offset - anchor_offset + 1).cast("int"), size.cast("int")
        )

    buckets = F.sequence(F.floor(last_offset / stride), F.floor(first_offset / stride))
    return fragments.withColumn("band", F.explode(buckets)).select(
        *ROW_KEY,
        "copies",
        (F.col("start") + first_offset - max_offset).alias("start"),
        max_offset.alias("lead"),
        F.xxhash64(
            bucket, slice_fragment(bucket * stride, F.lit(length - stride + 1))
        ).alias("anchor"),
        slice_fragment(max_offset, max_offset - min_offset + length).alias("bytes"),
    )


def _anchor_length(length: int) -> int:
    return max(length // 4, 1)


def _find_anchor_runs(batches: Batches, length: int) -> Batches:
    """Yield runs of ``size`` windows from ``start``. Consecutive identical runs are collapsed and counted in ``copies``."""
    for batch in split_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        if np.diff(offsets).max() < length:
            continue
        changes, positions, anchors = _anchor_changes(data, length)
        bounds = np.sort(
            np.concatenate(
                [changes, offsets[:-1], np.maximum(offsets[1:] - length + 1, 0)]
            )
        )
        starts, sizes = bounds[:-1], np.diff(bounds)
        rows = np.searchsorted(offsets[:-1], starts, "right") - 1
        is_valid = (sizes > 0) & (starts + length <= offsets[rows + 1])
        starts = starts[is_valid]
        sizes = sizes[is_valid]
        rows = rows[is_valid]
        anchor_indices = np.searchsorted(changes, starts, "right") - 1
        first_runs = np.flatnonzero(
            _differs_from_run_before(
                data, length, starts, sizes, rows, anchors[anchor_indices]
            )
        )
        copies = np.diff(first_runs, append=len(starts))
        starts = starts[first_runs]
        sizes = sizes[first_runs]
        rows = rows[first_runs]
        anchor_indices = anchor_indices[first_runs]
        run_columns = [
            starts - offsets[rows],
            sizes,
            positions[anchor_indices] - starts,
            copies,
            anchors[anchor_indices],
        ]
        yield pa.record_batch(
            [*batch.select(ROW_KEY).take(rows).columns, *run_columns], [*ROW_KEY, *_RUN]
        )


def _anchor_changes(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Return the window offsets where the anchor changes, with the position and hash of each new anchor."""
    anchor_length = _anchor_length(length)
    position_mask = np.uint64(2 ** (_WINDOWS_PER_CHUNK + length).bit_length() - 1)
    indices = np.arange(_WINDOWS_PER_CHUNK + length, dtype=np.uint64)
    results = []
    for chunk_start in range(0, len(data) - length + 1, _WINDOWS_PER_CHUNK):
        chunk = data[
            chunk_start : chunk_start + _WINDOWS_PER_CHUNK + length - 1
        ].astype(np.uint64)
        hashes = _sliding_reduce(
            chunk,
            anchor_length,
            lambda left, right, span: left * _multiplier(span) + right,
        ) * _multiplier(0)
        keys = hashes & ~position_mask | indices[: len(hashes)]
        min_keys = _sliding_reduce(
            keys,
            length - anchor_length + 1,
            lambda left, right, _: np.minimum(left, right),
        )
        changes = np.flatnonzero(run_starts(min_keys))
        positions = (min_keys[changes] & position_mask).view(np.int64)
        results.append(
            (
                changes + chunk_start,
                positions + chunk_start,
                hashes[positions].view(np.int64),
            )
        )
    changes, positions, anchors = map(np.concatenate, zip(*results))
    is_new_anchor = run_starts(positions)
    return changes[is_new_anchor], positions[is_new_anchor], anchors[is_new_anchor]


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
):
    """Reduce each sliding window of ``width`` values in O(log width) passes. The combined ranges may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:], span)
        span = span + step
    return values


def _multiplier(span: int) -> np.uint64:
    return np.uint64(pow(0x9E3779B97F4A7C15, 2 * span + 1, 2**64))


def _differs_from_run_before(
    data: np.ndarray,
    length: int,
    starts: np.ndarray,
    sizes: np.ndarray,
    rows: np.ndarray,
    anchors: np.ndarray,
) -> np.ndarray:
    """Flag runs that differ from the previous run. Comparing the first and last windows covers every byte."""
    differs = run_starts(rows, sizes, anchors)
    candidates = np.flatnonzero(~differs)
    windows = sliding_window_view(data, length)
    for runs in np.array_split(candidates, len(candidates) * length // 2**20 + 1):
        start, size = starts[runs], sizes[runs]
        mismatches = (windows[start] != windows[start - size]) | (
            windows[start + size - 1] != windows[start - 1]
        )
        differs[runs] = mismatches.any(axis=1)
    return differs


def _extract_fragments(batches: Batches, length: int) -> Batches:
    for batch in split_batches(batches):
        runs = pa.RecordBatch.from_struct_array(batch["runs"].flatten())
        rows = offsets_to_row_indices(batch["runs"].offsets.to_numpy())
        data, offsets = flatten_bytes(batch["text"])
        text, starts = data.tobytes(), offsets[rows] + runs["start"].to_numpy()
        ends = starts + runs["size"].to_numpy() + length - 1
        fragments = pa.array(
            [text[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )
        runs = runs.drop_columns("size")
        columns = [*batch.select(ROW_KEY).take(rows).columns, *runs.columns, fragments]
        yield pa.record_batch(columns, [*ROW_KEY, *runs.column_names, "bytes"])


def _merge_groups(batches: Batches, length: int) -> Batches:
    """Yield the ranges of windows that occur exactly once. Input fragments must be sorted by anchor and bytes."""
    for batch in rebatch_by_key(batches, "anchor"):
        anchors = batch["anchor"].to_numpy()
        fragments = batch["bytes"]
        bounds = np.flatnonzero(
            np.concatenate(
                [[True], pc.not_equal(fragments[1:], fragments[:-1]), [True]]
            )
        )
        rows = bounds[:-1]
        is_duplicate = sums_by_row(batch["copies"].to_numpy(), bounds) > 1
        # Skip groups in which every fragment is a duplicate, as they have no unique windows.
        group_ids = np.cumsum(run_starts(anchors[rows]))
        needs_merge = np.bincount(group_ids, ~is_duplicate)[group_ids] > 0
        rows = rows[needs_merge]
        is_duplicate = is_duplicate[needs_merge]
        group_offsets = np.append(np.flatnonzero(run_starts(anchors[rows])), len(rows))
        results = []
        for group_slice in slice_by_size(
            sums_by_row(
                pc.binary_length(fragments).to_numpy()[rows] + 1, group_offsets
            ),
            _MERGE_BYTES,
        ):
            row_slice = slice(
                group_offsets[group_slice.start], group_offsets[group_slice.stop]
            )
            fragment_indices, starts, ends = find_unique_windows(
                fragments.take(rows[row_slice]), is_duplicate[row_slice], length
            )
            results.append((rows[row_slice][fragment_indices], starts, ends))
        if results:
            source_rows, starts, ends = map(np.concatenate, zip(*results))
            fragment_starts = batch["start"].to_numpy()[source_rows]
            columns = [
                *batch.select(ROW_KEY).take(source_rows).columns,
                starts + fragment_starts,
                ends + fragment_starts,
            ]
            yield pa.record_batch(columns, [*ROW_KEY, "start", "end"])


def _remove_spans(
    texts: pa.Array, edges: pa.ListArray, length: int, as_text: bool
) -> pa.StructArray:
    sizes, bounds_by_row, cleaned_texts = [], [], []
    for text, row_edges in zip(texts.fill_null(b""), as_python(edges)):
        text, bounds = text.as_py(), (
            [] if row_edges is None else _span_bounds(row_edges, length)
        )
        segments = (
            text[start:end]
            for start, end in zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
        )
        cleaned_texts.append(
            b"".join(
                (
                    segment.decode(errors="ignore").encode()
                    if as_text and bounds
                    else segment
                )
                for segment in segments
            )
        )
        sizes.append(len(text))
        bounds_by_row.append(bounds)
    flat_bounds = np.array(
        [bound for bounds in bounds_by_row for bound in bounds], np.int64
    )
    spans = to_list_array(
        to_struct_array(start=flat_bounds[::2], end=flat_bounds[1::2]),
        sizes_to_offsets([len(bounds) // 2 for bounds in bounds_by_row]),
    )
    return to_struct_array(
        n_bytes=np.array(sizes, np.int64),
        spans=spans,
        kept=pa.array(cleaned_texts, pa.binary()),
    )


def _span_bounds(edges: np.ndarray, length: int) -> list[int]:
    """Pair the sorted edges into window ranges and return their merged byte spans as ``[start, end, start, end, ...]``."""
    window_ranges = np.sort(edges).reshape(-1, 2)
    spans = window_ranges[window_ranges[:, 0] < window_ranges[:, 1]] + [0, length - 1]
    is_bound = np.ones(spans.shape, bool)
    is_bound[1:, 0] = is_bound[:-1, 1] = spans[1:, 0] > spans[:-1, 1]
    return spans[is_bound].tolist()
