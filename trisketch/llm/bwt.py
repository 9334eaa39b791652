"""Burrows-Wheeler transforms (BWTs) of string collections, merged by interleave refinement.

Suffixes are sorted once, within small shards. A merge reads only the BWTs and computes how their rows
interleave (Holt and McMillan, 2014). The depth at which adjacent rows diverge gives their longest common
prefix (LCP) (Egidi and Manzini, 2017). This implementation uses prefix doubling instead of adding one
symbol per pass, so a depth of 200 symbols takes seven passes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from trisketch.functions.arrays import (
    flatten_bytes,
    sizes_to_offsets,
    offsets_to_row_indices,
    slice_by_size,
    run_starts,
    true_ranges,
)

END = 0
_SYMBOL_BITS = 9
_SHARD_SYMBOLS = 2**15 - 1


@dataclass(frozen=True)
class MergedBwt:
    """A merged BWT, whose row ``r`` is row ``interleave[r]`` of the concatenated shard BWTs.

    ``common[r]`` is a lower bound on the LCP: the greatest pass depth at which row ``r`` still matched
    the previous row. Shorter suffixes are treated as padded with ``END``.
    """

    interleave: np.ndarray
    common: np.ndarray


def encode_with_terminators(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode each string as symbols (byte + 1) terminated by ``END``, and return the symbols and string offsets."""
    data, offsets = flatten_bytes(strings)
    return np.insert(data.astype(np.uint16) + 1, offsets[1:], END), offsets + np.arange(
        len(offsets)
    )


def transform(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the BWT and suffix array of one shard. Terminators sort in the input order of their strings."""
    size = len(symbols)
    terminators = np.flatnonzero(symbols == END)
    index_bits = size.bit_length()
    positions = np.arange(size, dtype=np.uint64)
    ranks = symbols.astype(np.uint64) + len(terminators)
    ranks[terminators] = np.arange(len(terminators))
    depth, max_rank = 1, len(terminators) + 256
    while True:
        ranks_per_key = (64 - index_bits) // max_rank.bit_length()
        keys = ranks.copy()
        for slot in range(1, ranks_per_key):
            keys <<= max_rank.bit_length()
            keys[: max(size - slot * depth, 0)] |= ranks[slot * depth :]
        keys <<= index_bits
        keys |= positions
        keys.sort()
        suffix_array = (keys & (2**index_bits - 1)).view(np.int64)
        is_new_rank = run_starts(keys >> index_bits)
        if is_new_rank.all():
            return symbols[suffix_array - 1], suffix_array
        ranks[suffix_array] = np.cumsum(is_new_rank, dtype=np.uint64)
        depth = depth * ranks_per_key
        max_rank = int(ranks[suffix_array[-1]])


def merge(bwts: Sequence[np.ndarray], depth: int) -> MergedBwt:
    """Interleave the rows of the BWTs by the first ``depth`` (at least 2) symbols of their suffixes.

    Rows with the same prefix form a block. Each pass splits a block by the block id of the suffix that
    follows the shared prefix. Each shard's rows are already in that order, so the stable sort only
    merges a few sorted runs.
    """
    shard_offsets = sizes_to_offsets([len(bwt) for bwt in bwts])
    psi = np.concatenate(
        [
            np.argsort(bwt, kind="stable") + offset
            for bwt, offset in zip(bwts, shard_offsets)
        ]
    )
    first_symbol = np.concatenate(bwts).take(psi)
    terminator_rows = np.flatnonzero(first_symbol == END)
    psi[terminator_rows] = terminator_rows
    blocks = first_symbol.astype(np.uint64)
    bits = _SYMBOL_BITS
    jump = psi
    prefix_len = 1
    lcp = np.zeros(len(blocks), np.int32)
    for digit in f"{depth:b}"[1:]:
        blocks = blocks << bits | blocks.take(jump)
        bits = 2 * bits
        jump = jump.take(jump)
        prefix_len = 2 * prefix_len
        if digit == "1":
            blocks = blocks << _SYMBOL_BITS | first_symbol.take(jump)
            bits = bits + _SYMBOL_BITS
            jump, prefix_len = psi.take(jump), prefix_len + 1
        if prefix_len == depth or 2 * bits + _SYMBOL_BITS > 64:
            interleave = np.argsort(blocks, kind="stable")
            is_block_start = run_starts(blocks.take(interleave))
            np.putmask(lcp, ~is_block_start, prefix_len)
            blocks[interleave] = np.cumsum(is_block_start, dtype=np.uint64)
            bits = len(blocks).bit_length()
    return MergedBwt(interleave, lcp)


def find_unique_windows(
    strings: pa.Array, is_duplicate: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Find the windows of ``length`` bytes that occur exactly once in ``strings``.

    Returns ``string, start, end`` arrays describing ranges of window start positions. Strings flagged
    in ``is_duplicate`` represent multiple copies, so none of their windows are unique.
    """
    symbols, offsets = encode_with_terminators(strings)
    shards = [
        (offsets[rows.start], offsets[rows.stop])
        for rows in slice_by_size(np.diff(offsets), _SHARD_SYMBOLS)
    ]
    bwts, suffix_arrays = zip(
        *(transform(symbols[start:stop]) for start, stop in shards)
    )
    merged = merge(bwts, length)
    in_lcp_interval = merged.common >= length
    in_lcp_interval[:-1] |= merged.common[1:] >= length
    positions = np.concatenate(
        [
            suffix_array + start
            for suffix_array, (start, _) in zip(suffix_arrays, shards)
        ]
    )
    is_unique = np.empty(len(symbols), bool)
    is_unique[positions.take(merged.interleave)] = ~in_lcp_interval
    start_limits = np.where(is_duplicate, 0, offsets[1:] - length)
    starts, ends = true_ranges(
        is_unique
        & (np.arange(len(symbols)) < start_limits[offsets_to_row_indices(offsets)])
    )
    string_indices = np.searchsorted(offsets, starts, "right") - 1
    return (
        string_indices,
        starts - offsets[string_indices],
        ends - offsets[string_indices],
    )
