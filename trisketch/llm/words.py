"""Tokenize batches of texts into word hashes, or dictionary-encode them so expensive work runs once per word."""

from array import array
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trisketch.functions.arrays import (
    as_python,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
)

_MEMO_BYTES = 40 * 2**20
_NEW_WORDS_AT_ONCE = 20_000
# The increment, shifts and multipliers of the SplitMix64 generator.
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_SPLITMIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))

WordFunction = Callable[[list[bytes]], Iterable[bytes]]


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    Text ``t`` consists of ``distinct[c]`` for each ``c`` in ``codes[offsets[t]:offsets[t + 1]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary.cast(pa.binary()), encoded.indices.to_numpy(), offsets
        )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: tab through carriage return, and space."""
    return (data == 32) | (data - np.uint8(9) < 5)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    data, offsets = flatten_bytes(texts)
    word_mask = ~is_space(data)
    starts, sizes = _find_runs(word_mask, offsets)
    return Words.of(
        to_binary_array(data[word_mask], sizes_to_offsets(sizes)),
        np.searchsorted(starts, offsets),
    )


class HashedWords(NamedTuple):
    """The 64-bit hash and byte length of each word, with each text's offset into those arrays."""

    hashes: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray


def hash_words(
    texts: pa.Array, is_separator: Callable[[np.ndarray], np.ndarray] = is_space
) -> HashedWords:
    """Split texts on separator bytes and hash each word."""
    data, offsets = flatten_bytes(texts)
    starts, sizes = _find_runs(~is_separator(data), offsets)
    return HashedWords(
        _hash_ranges(data, starts, sizes), sizes, np.searchsorted(starts, offsets)
    )


def _hash_ranges(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash non-empty byte ranges: mix each 8-byte chunk with its distance from the range's end, then sum."""
    chunks = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        values = chunks[positions] << (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
        values += remaining.view(np.uint64) * _GOLDEN_RATIO
        for shift, factor in _SPLITMIX_STEPS:
            values ^= values >> shift
            values *= factor
        return values

    hashes = hash_chunks(starts, sizes)
    long_ids = np.flatnonzero(sizes > 8)
    n_extra = (sizes[long_ids] - 1) // 8
    word_ids = np.repeat(long_ids, n_extra)
    skipped = 8 * concat_ranges(np.ones_like(long_ids), n_extra)
    hashes[long_ids] += np.add.reduceat(
        hash_chunks(starts[word_ids] + skipped, sizes[word_ids] - skipped),
        sizes_to_offsets(n_extra)[:-1],
    )
    return hashes


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every window of ``n`` consecutive words."""
    ngrams = hashes[: max(len(hashes) - n + 1, 0)].copy()
    for step in range(1, n):
        ngrams *= _GOLDEN_RATIO
        ngrams ^= ngrams >> np.uint64(32)
        ngrams += hashes[step : step + len(ngrams)]
    return ngrams


class _StringStack:
    """A byte string buffer that appends and truncates in place, without copying other entries. Entry 0 is empty."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = array("i", [0, 0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + self._offsets.itemsize * len(self)

    def take(self, rows: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(rows)

    def extend(self, strings: pa.Array) -> None:
        data, offsets = flatten_bytes(strings)
        self._offsets.extend((offsets[1:] + len(self._data)).tolist())
        self._data += data.data

    def truncate(self, length: int) -> None:
        del self._data[self._offsets[length] :], self._offsets[length + 1 :]


class WordCache:
    """A memory-bounded cache for a function that maps words to packed 32-bit integers.

    Cache misses are computed in lexicographic order. When the cache is full, the newer half is evicted,
    since frequent words tend to be seen early.

    The function is passed on each call. Storing a bound method of the cache's owner would create a reference
    cycle, and a reused worker would then keep the previous job's model in memory alongside the next one.
    """

    def __init__(self):
        self._words = _StringStack()
        self._results = _StringStack()
        # Lookup index: word hashes in ascending order, and the cache row for each.
        self._hashes = np.zeros(1, np.uint64)
        self._rows = np.zeros(1, np.int32)

    def expand(self, words: Words, compute: WordFunction) -> pa.ListArray:
        """Map each word to its integers and concatenate them per text."""
        rows = self._rows_of(words.distinct, compute)
        data, offsets = flatten_bytes(
            self._results.take(rows).cast(pa.large_binary()).take(words.codes)
        )
        while self._words.nbytes + self._results.nbytes > _MEMO_BYTES:
            half = len(self._words) // 2
            self._words.truncate(half)
            self._results.truncate(half)
            self._hashes, self._rows = (
                self._hashes[self._rows < half],
                self._rows[self._rows < half],
            )
        return to_list_array(data.view(np.int32), offsets[words.offsets] // 4)

    def _rows_of(self, words: pa.Array, compute: WordFunction) -> np.ndarray:
        data, offsets = flatten_bytes(words)
        hashes = _hash_ranges(data, offsets[:-1], np.diff(offsets))
        hash_order = np.argsort(hashes)
        rows = np.empty(len(words), np.int32)
        positions = np.searchsorted(self._hashes, hashes[hash_order])
        rows[hash_order] = self._rows.take(positions, mode="clip")
        is_miss = np.asarray(pc.not_equal(self._words.take(rows), words))
        if is_miss.any():
            misses = np.flatnonzero(is_miss)[pc.sort_indices(words.filter(is_miss))]
            rows[misses] = len(self._words) + np.arange(len(misses))
            self._learn(words.take(misses), compute)
            added = hash_order[is_miss[hash_order]]
            positions = positions[is_miss[hash_order]]
            self._hashes = np.insert(self._hashes, positions, hashes[added])
            self._rows = np.insert(self._rows, positions, rows[added])
        return rows

    def _learn(self, words: pa.Array, compute: WordFunction) -> None:
        batches = (
            words[start : start + _NEW_WORDS_AT_ONCE]
            for start in range(0, len(words), _NEW_WORDS_AT_ONCE)
        )
        results = [
            pa.array(list(compute(as_python(batch))), pa.binary()) for batch in batches
        ]
        self._words.extend(words)
        self._results.extend(pa.concat_arrays(results))


def _find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of True values, splitting runs at text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return starts, np.flatnonzero(mask & ~continues_run[1:]) - starts + 1
