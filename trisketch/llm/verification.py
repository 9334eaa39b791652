"""Verify candidate pairs of families block by block.

Variants of a text that fall below the similarity threshold still share rare shingles, so a large group of them
produces many candidates per family. Sets are therefore never shuffled per pair. Families with common candidate
partners are packed into size-bounded blocks, and each set is replicated once per block that contains a partner.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trisketch.functions.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_starts,
    sums_by_row,
    rebatch_by_key,
)
from trisketch.functions.columns import explode_rows
from trisketch.llm.shingles import Family, min_required_overlap
from trisketch.llm.tasks import Batches, map_batches, staged
from trisketch.operators.graph import ENDPOINT_COLUMNS, symmetrize_edges
from trisketch.plans.joins import select_hot_keys, lookup_join, filter_by_keys
from trisketch.plans.scratch import ScratchTable
from trisketch.plans.workers import shuffle_partitions

# Families with at most this many members are compared one member at a time, vectorized over all partners.
_SMALL_FAMILY_SIZE = 16


def verify_candidate_pairs(
    pairs: DataFrame, families: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Return the ``src, dst`` pairs where a member of one family meets the Jaccard threshold with a member of the other.

    A block has about ``block_size`` shingles, and a task holds two blocks at a time.
    """
    candidates = staged(pairs)
    if not candidates.n_rows:
        return candidates.frame
    blocks = _blocks(candidates.frame, families, block_size)
    with_blocks = candidates.frame
    hot_keys = select_hot_keys(blocks.frame, ["family"], "n_partners")
    for endpoint in ENDPOINT_COLUMNS:
        with_blocks = lookup_join(
            with_blocks,
            blocks.select("family", "block").renamed(endpoint, f"{endpoint}_block"),
            [endpoint],
            "inner",
            hot_keys,
        )
    cell = F.xxhash64(
        F.least("src_block", "dst_block"), F.greatest("src_block", "dst_block")
    ).alias("cell")
    src, dst = map(F.col, ENDPOINT_COLUMNS)
    sets = filter_by_keys(families.select("family", "sets"), blocks, ["family"])
    cells = (
        with_blocks.select(
            cell,
            explode_rows(
                ("family", "partner"), (src, dst), (dst, F.lit(None).cast("long"))
            ),
        )
        .groupBy("family", "cell")
        .agg(F.collect_list("partner").alias("partners"))
        .join(sets.hint("merge"), "family")
        .repartition(shuffle_partitions(pairs.sparkSession), "cell")
        .sortWithinPartitions("cell", "family")
    )
    verified = staged(
        map_batches(
            cells, partial(_verify_cells, threshold=threshold), "src long, dst long"
        )
    )
    candidates.drop()
    blocks.drop()
    return verified.frame


def _blocks(pairs: DataFrame, families: DataFrame, block_size: int) -> ScratchTable:
    """Return ``family, n_partners, block`` assignments. Sorting by the min neighbor's min neighbor co-locates related families."""
    neighbor_stats = staged(
        symmetrize_edges(pairs)
        .groupBy(F.col("vertex").alias("family"))
        .agg(
            F.count("*").alias("n_partners"),
            F.min(F.least("vertex", "neighbor")).alias("lowest"),
        )
    )
    sizes = families.select(
        "family",
        (F.size("sets.leader") + F.size(F.flatten("sets.changes"))).alias("size"),
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("part").orderBy("home", "family")
    )
    return staged(
        lookup_join(
            neighbor_stats.frame,
            neighbor_stats.select("family", "lowest").renamed("lowest", "home"),
            ["lowest"],
            "inner",
        )
        .join(sizes.hint("merge"), "family")
        .repartitionByRange("home", "family")
        .withColumn("part", F.spark_partition_id().cast("long"))
        .select(
            "family",
            "n_partners",
            (F.shiftleft("part", 32) + F.floor(cumulative_size / block_size)).alias(
                "block"
            ),
        )
    )


def _verify_cells(batches: Batches, threshold: Fraction) -> Batches:
    for batch in rebatch_by_key(batches, "cell"):
        for start, end in _run_bounds(batch["cell"].to_numpy()):
            cell = batch[start:end]
            family_ids = cell["family"].to_numpy()
            partners = cell["partners"]
            src = offsets_to_row_indices(partners.offsets.to_numpy())
            dst = np.searchsorted(family_ids, partners.flatten().to_numpy())
            is_match = _PackedFamilies(
                list(map(Family.from_arrow, cell["sets"])), threshold
            ).links(src, dst)
            yield pa.record_batch(
                [family_ids[src[is_match]], family_ids[dst[is_match]]],
                list(ENDPOINT_COLUMNS),
            )


class _PackedFamilies:
    """Families packed into flat arrays, with shingles dictionary-encoded so a set can be held as a membership mask."""

    def __init__(self, families: list[Family], threshold: Fraction):
        self._families = families
        self._threshold = threshold
        self._n_members = np.array([len(family.sizes) for family in families])
        # Each family has one row for its leader, followed by one row of changes per member.
        self._first_rows = sizes_to_offsets(self._n_members + 1)
        self._offsets = sizes_to_offsets(
            _concat_groups(
                ([len(family.leader)], np.diff(family.offsets)) for family in families
            )
        )
        self._sizes = _concat_groups(
            ([len(family.leader)], family.sizes) for family in families
        )
        self._signs = _concat_groups(
            (np.ones_like(family.leader), family.signs) for family in families
        ).astype(np.int8)
        encoded = pa.array(
            _concat_groups((family.leader, family.changes) for family in families)
        ).dictionary_encode()
        self._codes = encoded.indices.to_numpy()
        self._held = np.zeros(len(encoded.dictionary), np.int8)

    def links(self, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        """Return a mask of the family pairs, given as list indices, in which some member pair meets the threshold."""
        smaller = np.where(self._n_members[src] <= self._n_members[dst], src, dst)
        larger = src + dst - smaller
        order = np.argsort(smaller, kind="stable")
        is_match = np.zeros(len(src), bool)
        for start, end in _run_bounds(smaller[order]):
            pair_indices = order[start:end]
            family_index = smaller[order[start]]
            compare = (
                self._by_member
                if self._n_members[family_index] <= _SMALL_FAMILY_SIZE
                else self._by_partner
            )
            is_match[pair_indices] = compare(family_index, larger[pair_indices])
        return is_match

    def _by_partner(self, family_index: int, partners: np.ndarray) -> list[bool]:
        family = self._families[family_index]
        return [
            (
                family.overlaps(other)
                >= min_required_overlap(
                    family.sizes[:, None], other.sizes, self._threshold
                )
            ).any()
            for other in (self._families[partner] for partner in partners)
        ]

    def _by_member(self, family_index: int, partners: np.ndarray) -> np.ndarray:
        """Flag matching partners by intersecting each member with their leaders and adjusting for their members' changes."""
        n_rows = self._n_members[partners] + 1
        rows = concat_ranges(self._first_rows[partners], n_rows)
        leader_indices = sizes_to_offsets(n_rows)[:-1]
        lengths = self._offsets[rows + 1] - self._offsets[rows]
        flat_indices = concat_ranges(self._offsets[rows], lengths)
        offsets = sizes_to_offsets(lengths)
        codes = self._codes[flat_indices]
        signs = self._signs[flat_indices]
        is_match = np.zeros(len(rows), bool)
        leader_row, *member_rows = range(
            self._first_rows[family_index], self._first_rows[family_index + 1]
        )
        self._toggle(leader_row)
        for member_row in member_rows:
            self._toggle(member_row)
            signed_overlaps = sums_by_row(self._held.take(codes) * signs, offsets)
            self._toggle(member_row)
            leader_overlaps = np.repeat(signed_overlaps[leader_indices], n_rows)
            is_match |= leader_overlaps + signed_overlaps >= min_required_overlap(
                self._sizes[member_row], self._sizes[rows], self._threshold
            )
        self._toggle(leader_row)
        is_match[leader_indices] = False
        return np.logical_or.reduceat(is_match, leader_indices)

    def _toggle(self, row: int) -> None:
        self._held[self._codes[self._offsets[row] : self._offsets[row + 1]]] ^= 1


def _concat_groups(groups) -> np.ndarray:
    return np.concatenate([part for parts in groups for part in parts])


def _run_bounds(values: np.ndarray) -> pairwise:
    return pairwise([*np.flatnonzero(run_starts(values)).tolist(), len(values)])
