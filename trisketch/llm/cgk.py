"""The CGK embedding of edit distance into Hamming distance (Chakraborty, Goldenberg and Koucký, 2016).

A random walk emits the current symbol and then stays or advances, based on a random bit that depends on
the step and the symbol. Two walks over identical text stay aligned; after an edit they diverge until they
resynchronize. Sequences within a few edits therefore match at many steps, and hashing a few sampled steps
gives a locality-sensitive hash (LSH) for edit distance (Zhang and Zhang, 2017). Symbols here are word hashes.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

_STEPS_PER_KEY = 4
_KEYS_PER_WALK = 8
_MAX_WALKS = 512
_TRIALS = 1000
_CELLS_PER_PASS = 2**21


@dataclass(frozen=True)
class WalkHashes:
    """LSH functions based on CGK random walks.

    ``coins[step, walk]`` is the random multiplier that decides whether a walk advances. Key ``k`` of a
    walk samples the steps ``sampled[:, walk, k]``.
    """

    coins: np.ndarray
    sampled: np.ndarray
    mixers: np.ndarray

    @classmethod
    def draw(cls, width: int, n_walks: int, seed: int) -> "WalkHashes":
        """Generate walks of ``2 * width`` steps, the expected number needed to consume ``width`` symbols."""
        rng = np.random.default_rng([seed, width, n_walks])
        shape = (_STEPS_PER_KEY, n_walks, _KEYS_PER_WALK)
        coins = rng.integers(2**32, size=(2 * width, n_walks, 1), dtype=np.uint32) | 1
        mixers = rng.integers(2**64, size=(*shape, 1), dtype=np.uint64) | 1
        sampled_steps = rng.integers(2 * width, size=shape)
        # The first ``width`` steps never emit padding, so sampling one of them prevents an all-padding key.
        sampled_steps[0] //= 2
        return cls(coins, sampled_steps, mixers)

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Compute the hash keys for each row of ``windows``, returning one column per window."""
        n_windows, width = windows.shape
        padded = np.pad(windows.astype(np.uint32) | 1, ((0, 0), (0, 1))).ravel()
        n_steps, n_walks, _ = self.coins.shape
        positions = np.tile(np.arange(n_windows) * (width + 1), (n_walks, 1))
        embedded = np.empty((n_steps, n_walks, n_windows), np.uint32)
        for step, coin in enumerate(self.coins):
            # A walk never advances past the padding symbol 0.
            embedded[step] = symbols = padded.take(positions)
            positions += symbols * coin >> 31
        samples = embedded[self.sampled, np.arange(n_walks)[:, None]]
        return (samples * self.mixers).sum(axis=0).reshape(-1, n_windows)

    def passes(self, n_windows: int) -> list[slice]:
        """Return slices that split the windows into bounded-size batches for :meth:`keys`."""
        batch_size = max(_CELLS_PER_PASS // self.coins.size, 1)
        return [
            slice(start, start + batch_size)
            for start in range(0, n_windows, batch_size)
        ]


@cache
def calibrated_hashes(width: int, n_edits: int, recall: float, seed: int) -> WalkHashes:
    """Return hashes with enough walks to reach ``recall`` on simulated windows with ``n_edits`` random edits.

    An edited window counts as found if it shares at least one key with its original.
    """
    rng = np.random.default_rng([seed, width])
    originals = edited = rng.integers(
        2**32, size=(_TRIALS, width + n_edits), dtype=np.uint32
    )
    columns = np.arange(width + n_edits)
    for _ in range(n_edits):
        # A shift of 1 is a deletion, 0 a substitution and -1 an insertion.
        edit_pos = rng.integers(width, size=(_TRIALS, 1))
        shift = rng.integers(-1, 2, size=(_TRIALS, 1))
        shifted = np.take_along_axis(
            edited,
            np.clip(columns + shift * (columns >= edit_pos), 0, columns[-1]),
            axis=1,
        )
        new_symbols = rng.integers(2**32, size=(_TRIALS, 1), dtype=np.uint32)
        edited = np.where((columns == edit_pos) & (shift < 1), new_symbols, shifted)
    n_walks = 1
    while n_walks <= _MAX_WALKS:
        hashes = WalkHashes.draw(width, n_walks, seed)
        n_found = 0
        for batch in hashes.passes(_TRIALS):
            key_matches = hashes.keys(originals[batch, :width]) == hashes.keys(
                edited[batch, :width]
            )
            n_found += np.count_nonzero(key_matches.any(axis=0))
        if n_found >= recall * _TRIALS:
            return hashes
        n_walks += (n_walks + 1) // 2
    raise ValueError(
        f"a recall of {recall} is out of reach for {n_edits} edits in {width} words"
    )


def find_best_match(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text``, and that substring's end offset.

    Uses the bit-parallel approximate string matching algorithm of Myers (1999).
    """
    match_masks: dict[int, int] = {}
    for index, symbol in enumerate(pattern):
        match_masks[symbol] = match_masks.get(symbol, 0) | 1 << index
    row_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_plus = row_mask
    vert_minus = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = match_masks.get(symbol, 0)
        diag_zero = (
            ((match_mask & vert_plus) + vert_plus) ^ vert_plus | match_mask | vert_minus
        )
        horiz_plus = vert_minus | ~(diag_zero | vert_plus)
        horiz_minus = diag_zero & vert_plus
        distance += (horiz_plus >> last_row & 1) - (horiz_minus >> last_row & 1)
        vert_plus = (horiz_minus << 1 | ~(diag_zero | horiz_plus << 1)) & row_mask
        vert_minus = horiz_plus << 1 & diag_zero & row_mask
        if distance < best[0]:
            best = (distance, end)
    return best
