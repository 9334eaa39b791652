"""Word shingle sets, and delta-encoded families of near-duplicate sets that are compared in bulk.

A set is a sorted array of 64-bit shingle hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trisketch.functions.arrays import offsets_to_row_indices, run_starts, sums_by_row
from trisketch.llm.words import ngram_hashes, hash_words


def shingle_sets(texts: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    """Yield each ASCII-lowercased text's shingle set. A text shorter than ``n_words`` has one shingle, or none if blank."""
    hashes, _, offsets = hash_words(pc.ascii_lower(texts))
    ngrams = ngram_hashes(hashes, n_words)
    for start, end in pairwise(offsets.tolist()):
        is_short = end - start < n_words
        shingles = (
            ngram_hashes(hashes[start:end], end - start)
            if is_short
            else ngrams[start : end - n_words + 1]
        )
        sorted_shingles = np.sort(shingles.view(np.int64))
        yield sorted_shingles[run_starts(sorted_shingles)]


def contains(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ``values`` present in ``sorted_array``."""
    if not len(sorted_array):
        return np.zeros(len(values), bool)
    return (
        sorted_array.take(np.searchsorted(sorted_array, values), mode="clip") == values
    )


def min_required_overlap(size_a, size_b, threshold: Fraction):
    """Return the minimum intersection size for sets of these sizes to reach the Jaccard ``threshold``."""
    return -(
        -(size_a + size_b)
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


@dataclass(frozen=True)
class Family:
    """A group of near-duplicate shingle sets, delta-encoded against the base set ``leader``.

    Member ``m`` is the symmetric difference of ``leader`` and ``changes[offsets[m]:offsets[m + 1]]``.
    """

    leader: np.ndarray
    changes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, sets: pa.StructScalar) -> "Family":
        changes = sets["changes"].values
        offsets = changes.offsets.to_numpy()
        return cls(
            sets["leader"].values.to_numpy(),
            changes.flatten().to_numpy(),
            offsets - offsets[0],
        )

    @cached_property
    def signs(self) -> np.ndarray:
        return np.where(contains(self.leader, self.changes), -1, 1)

    @cached_property
    def sizes(self) -> np.ndarray:
        return len(self.leader) + sums_by_row(self.signs, self.offsets)

    def overlaps(self, other: "Family") -> np.ndarray:
        """Return the matrix of intersection sizes between this family's members and those of ``other``.

        Only the leaders are intersected in full. Their overlap is then adjusted by each member's changes.
        """
        leader_overlap = np.count_nonzero(contains(self.leader, other.leader))
        changed_in_both = np.intersect1d(self.changes, other.changes)
        cross_terms = (
            self._sign_matrix(changed_in_both) @ other._sign_matrix(changed_in_both).T
        )
        return (
            leader_overlap
            + self._gains(other)[:, None]
            + other._gains(self)
            + cross_terms.astype(np.int64)
        )

    def prefix_entries(
        self, shared: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, ...]:
        """Return ``shingle, size, position``: each shingle's minimum position in the member prefixes, per member size.

        ``shared`` lists the shingles that also occur in other families, in the global order. Unshared shingles sort first.
        """
        hash_order = np.argsort(shared)
        sorted_shared = shared[hash_order]
        in_leader = contains(self.leader, shared)
        entries = []
        for size, (start, end) in zip(
            self.sizes.tolist(), pairwise(self.offsets.tolist())
        ):
            changes = self.changes[start:end]
            in_member = in_leader.copy()
            in_member[
                hash_order[
                    np.searchsorted(
                        sorted_shared, changes[contains(sorted_shared, changes)]
                    )
                ]
            ] ^= True
            member_shared = shared[in_member]
            positions = np.arange(
                size - len(member_shared), int(size * (1 - threshold)) + 1
            )
            entries.append(
                (
                    member_shared[: len(positions)],
                    np.full(len(positions), size),
                    positions,
                )
            )
        shingles, sizes, positions = map(np.concatenate, zip(*entries))
        order = np.lexsort((positions, sizes, shingles))
        earliest = order[run_starts(shingles[order], sizes[order])]
        return shingles[earliest], sizes[earliest], positions[earliest]

    def _gains(self, other: "Family") -> np.ndarray:
        return sums_by_row(
            self.signs * contains(other.leader, self.changes), self.offsets
        )

    def _sign_matrix(self, shingles: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(self.offsets) - 1, len(shingles)), np.float32)
        mask = contains(shingles, self.changes)
        matrix[
            offsets_to_row_indices(self.offsets)[mask],
            np.searchsorted(shingles, self.changes[mask]),
        ] = self.signs[mask]
        return matrix
