"""Probe an inverted index with block skipping (Wang et al., 2017).

An entry ``shingle, size, position, family, label`` records that a set of that size in that family has the
shingle at that prefix position. Each posting list is split into blocks by set size, each sorted by position.
A probe scans only the blocks that pass the length filter, and skips the rest of a block at the first
entry that fails the positional filter, because all later entries in the block fail it too.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.functions.arrays import (
    slice_by_size,
    concat_ranges,
    run_starts,
    rebatch_by_key,
)
from trisketch.llm.shingles import min_required_overlap
from trisketch.llm.tasks import Batches, map_batches, staged
from trisketch.plans.joins import select_hot_keys, lookup_join


def passes_positional_filter(
    size: Column, position: Column, partner_size: Column, threshold: Fraction
) -> Column:
    """Check whether enough shingles remain from ``position`` to reach the threshold with a set of ``partner_size``."""
    numerator, denominator = threshold.as_integer_ratio()
    return (size - position) * (numerator + denominator) >= (
        size + partner_size
    ) * numerator


def find_candidate_pairs(
    entries: DataFrame, threshold: Fraction, tile_size: int
) -> DataFrame:
    """Return the distinct ``src, dst`` family pairs with different labels that pass the length and positional filters."""
    tiles = (
        _split_into_tiles(entries, threshold, tile_size)
        .repartition("tile")
        .sortWithinPartitions("tile", "size", "position")
    )
    return map_batches(
        tiles, partial(_probe, threshold=threshold), "src long, dst long"
    ).distinct()


def _split_into_tiles(
    entries: DataFrame, threshold: Fraction, tile_size: int
) -> DataFrame:
    """Partition each posting list into a grid of tiles with about ``tile_size`` probes and as many indexed entries.

    Every entry is a probe. The larger set of a pair probes for the smaller, so an entry is indexed only if it
    passes the positional filter for its own size. Entries with the list's most frequent label probe a separate
    grid that indexes only the other labels, which avoids a self-join of a large, already connected component.
    """
    size = F.col("size")
    is_probe = F.col("is_probe")
    is_major = F.col("label") == F.col("major.label")
    is_indexed = passes_positional_filter(size, F.col("position"), size, threshold)
    label_counts = entries.groupBy("shingle", "label").agg(
        F.count("*").alias("n"), F.count_if(is_indexed).alias("n_indexed")
    )
    totals = (F.sum(name).alias(name) for name in ("n", "n_indexed"))
    list_stats = label_counts.groupBy("shingle").agg(
        *totals, F.max(F.struct("n", "label", "n_indexed")).alias("major")
    )
    multi_label_lists = staged(list_stats.where("n > major.n AND n_indexed > 0"))

    def make_role(probe_side: bool, major_grid: Column) -> Column:
        return F.struct(
            F.lit(probe_side).alias("is_probe"), major_grid.alias("major_grid")
        )

    def count_splits(major_count_expr: str, other_count_expr: str) -> Column:
        return F.ceil(
            F.expr(f"IF(major_grid, {major_count_expr}, {other_count_expr})")
            / tile_size
        )

    roles = F.array(
        make_role(True, is_major),
        F.when(is_indexed, make_role(False, F.lit(False))),
        F.when(is_indexed & ~is_major, make_role(False, F.lit(True))),
    )
    n_grid_rows = count_splits("major.n", "n - major.n")
    n_grid_columns = count_splits("n_indexed - major.n_indexed", "n_indexed")
    salt = F.pmod(
        F.xxhash64("family", size),
        F.when(is_probe, n_grid_rows).otherwise(n_grid_columns),
    )
    replica = F.col("other")
    cell = F.when(is_probe, F.array(salt, replica)).otherwise(F.array(replica, salt))
    return (
        lookup_join(
            entries,
            multi_label_lists,
            ["shingle"],
            "inner",
            select_hot_keys(multi_label_lists.frame, ["shingle"], "n"),
        )
        .select("*", F.inline(F.array_compact(roles)))
        .where(n_grid_columns > 0)
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(is_probe, n_grid_columns).otherwise(n_grid_rows) - 1,
                )
            ),
        )
        .select(
            F.xxhash64("shingle", "major_grid", cell).alias("tile"),
            is_probe,
            size,
            "position",
            "family",
            "label",
        )
    )


def _probe(batches: Batches, threshold: Fraction) -> Batches:
    numerator, denominator = threshold.as_integer_ratio()
    for batch in rebatch_by_key(batches, "tile"):
        tile, is_probe, size, position, family, label = map(np.asarray, batch.columns)
        tile = np.cumsum(run_starts(tile)) << 32
        probe_rows = np.flatnonzero(is_probe)
        index_rows = np.flatnonzero(~is_probe)
        is_block_start = run_starts(tile[index_rows], size[index_rows])
        block_starts = np.append(np.flatnonzero(is_block_start), len(index_rows))
        block_keys = (tile + size)[index_rows[is_block_start]]
        entry_keys = ((np.cumsum(is_block_start) - 1) << 32) + position[index_rows]

        min_size = -(-size * numerator // denominator)
        max_size = np.minimum(
            size, (size - position) * (numerator + denominator) // numerator - size
        )
        first_block = np.searchsorted(block_keys, (tile + min_size)[probe_rows])
        stop_block = np.maximum(
            np.searchsorted(block_keys, (tile + max_size)[probe_rows], "right"),
            first_block,
        )
        for chunk in slice_by_size(
            block_starts[stop_block] - block_starts[first_block], 2**20
        ):
            n_blocks = stop_block[chunk] - first_block[chunk]
            probe = np.repeat(probe_rows[chunk], n_blocks)
            block = concat_ranges(first_block[chunk], n_blocks)
            indexed_set_size = size[index_rows[block_starts[block]]]
            max_position = indexed_set_size - min_required_overlap(
                size[probe], indexed_set_size, threshold
            )
            n_hits = (
                np.searchsorted(entry_keys, (block << 32) + max_position, "right")
                - block_starts[block]
            )
            probe = np.repeat(probe, n_hits)
            hit = index_rows[concat_ranges(block_starts[block], n_hits)]
            labels_differ = label[probe] != label[hit]
            pairs = np.sort(
                [family[probe[labels_differ]], family[hit[labels_differ]]], axis=0
            )
            pairs = pairs[:, np.lexsort(pairs)]
            yield pa.record_batch(list(pairs[:, run_starts(*pairs)]), ["src", "dst"])
