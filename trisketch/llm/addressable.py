"""Directly addressable codes: variable-length integers with random access (Brisaboa et al., 2013).

Level 0 stores the low-order bits of every value and a continuation bitmap that flags values with more
bits. Level 1 stores the next bits of the flagged values only, and so on. A value's position in the next
level is the number of set bits before its own, which a rank directory provides in constant time.

The layout is little-endian, and every section is padded to a multiple of 8 bytes::

    u64 number of levels, then for each level:
        u64 number of chunks, u64 bits per chunk
        the chunks, packed least significant bit first
        except in the last level: the bitmap, then a u32 count of the set bits before every 512th chunk
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

_CHUNK_BITS = (1, 2, 4, 8, 16)
_WORDS_PER_BLOCK = 8
_BITS_PER_MARK = 1 + 32 / (64 * _WORDS_PER_BLOCK)


def encode(values: np.ndarray) -> bytes:
    """Encode fewer than 2**32 unsigned 32-bit integers, using the chunk widths that minimize encoded size."""
    remaining = values.astype(np.uint32, copy=False)
    widths = _choose_chunk_widths(remaining)
    sections = [np.array([len(widths)], "<u8")]
    for level, width in enumerate(widths, 1):
        sections += [
            np.array([len(remaining), width], "<u8"),
            _pack_low_bits(remaining, width),
        ]
        if level < len(widths):
            has_more = remaining >= 2**width
            bitmap = _pad_to_multiple(
                np.packbits(has_more, bitorder="little"), 8 * _WORDS_PER_BLOCK
            )
            popcounts = (
                np.bitwise_count(bitmap.view("<u8"))
                .reshape(-1, _WORDS_PER_BLOCK)
                .sum(axis=1)
            )
            sections += [bitmap, (np.cumsum(popcounts) - popcounts).astype("<u4")]
            remaining = remaining[has_more]
            remaining >>= width
    return b"".join(
        _pad_to_multiple(section.view(np.uint8), 8).tobytes() for section in sections
    )


@dataclass(frozen=True)
class _Level:
    size: int
    width: int
    chunks: np.ndarray
    bitmap: np.ndarray | None
    directory: np.ndarray | None

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        if self.width >= 8:
            return self.chunks[indices].astype(np.uint32)
        bit_offsets = indices * self.width
        return (
            (self.chunks[bit_offsets >> 3] >> (bit_offsets & 7)) & (2**self.width - 1)
        ).astype(np.uint32)

    def all_chunks(self) -> np.ndarray:
        if self.width >= 8:
            return self.chunks.astype(np.uint32)
        planes = [
            (self.chunks >> shift) & (2**self.width - 1)
            for shift in range(0, 8, self.width)
        ]
        return np.column_stack(planes).ravel()[: self.size].astype(np.uint32)

    def continues(self, indices: np.ndarray) -> np.ndarray:
        return (
            self.bitmap[indices >> 6] >> (indices & 63).astype(np.uint64)
        ) & np.uint64(1) > 0

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set bits before each index, using one directory entry and popcounts of at most eight words."""
        block, word = np.divmod(indices >> 6, _WORDS_PER_BLOCK)
        low_mask = (np.uint64(1) << (indices & 63).astype(np.uint64)) - np.uint64(1)
        ranks = self.directory[block].astype(np.int64) + np.bitwise_count(
            self.bitmap[indices >> 6] & low_mask
        )
        for word_index in range(_WORDS_PER_BLOCK - 1):
            ranks += np.bitwise_count(
                self.bitmap[block * _WORDS_PER_BLOCK + word_index]
            ) * (word_index < word)
        return ranks


class AddressableCodes:
    """A view of encoded values in any buffer, such as a memory-mapped file. Values are decoded on access."""

    def __init__(self, buffer, offset: int = 0):
        def read(dtype: str, count: int) -> np.ndarray:
            nonlocal offset
            section = np.frombuffer(buffer, dtype, count, offset)
            offset += section.nbytes + -section.nbytes % 8
            return section

        self._levels: list[_Level] = []
        for levels_left in reversed(range(read("<u8", 1).item())):
            size, width = read("<u8", 2).tolist()
            chunks = (
                read("<u2", size) if width == 16 else read("u1", -(-size * width // 8))
            )
            n_blocks = -(-size // (64 * _WORDS_PER_BLOCK))
            index = (
                (read("<u8", n_blocks * _WORDS_PER_BLOCK), read("<u4", n_blocks))
                if levels_left
                else (None, None)
            )
            self._levels.append(_Level(size, width, chunks, *index))

    def __len__(self) -> int:
        return self._levels[0].size

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Decode the values at ``positions``, reading only their chunks."""
        indices = np.asarray(positions, np.int64)
        if len(indices) and not 0 <= indices.min() <= indices.max() < len(self):
            raise IndexError(f"positions must lie in 0..{len(self) - 1}")
        values = np.zeros(len(indices), np.uint32)
        pending = np.arange(len(indices))
        shift = 0
        for level in self._levels:
            values[pending] |= level.chunks_at(indices) << np.uint32(shift)
            if level.bitmap is not None:
                has_more = level.continues(indices)
                pending = pending[has_more]
                indices = level.rank(indices[has_more])
                shift = shift + level.width
        return values

    def to_array(self) -> np.ndarray:
        """Decode all values. Each level is read sequentially, so no rank lookups are needed."""
        values = self._levels[-1].all_chunks()
        for level in reversed(self._levels[:-1]):
            has_more = np.unpackbits(
                level.bitmap.view(np.uint8), count=level.size, bitorder="little"
            ).view(bool)
            high_bits = values << np.uint32(level.width)
            values = level.all_chunks()
            values[np.flatnonzero(has_more)] |= high_bits
        return values


def _choose_chunk_widths(values: np.ndarray) -> tuple[int, ...]:
    n_bits = max(int(values.max(initial=0)).bit_length(), 1)
    level_sizes = [len(values)] + [
        np.count_nonzero(values >= np.uint32(2**bit)) for bit in range(1, n_bits)
    ]

    @cache
    def find_optimal_widths(bit: int) -> tuple[float, tuple[int, ...]]:
        candidates = []
        for width in _CHUNK_BITS:
            cost, tail = (
                find_optimal_widths(bit + width) if bit + width < n_bits else (0, ())
            )
            candidates.append(
                (
                    cost + level_sizes[bit] * (width + _BITS_PER_MARK * bool(tail)),
                    (width, *tail),
                )
            )
        return min(candidates)

    return find_optimal_widths(0)[1]


def _pack_low_bits(values: np.ndarray, width: int) -> np.ndarray:
    if width >= 8:
        return values.astype(f"<u{width // 8}")
    byte_groups = _pad_to_multiple(
        values.astype(np.uint8) & (2**width - 1), 8 // width
    ).reshape(-1, 8 // width)
    return np.bitwise_or.reduce(
        [byte_groups[:, index] << index * width for index in range(8 // width)]
    )


def _pad_to_multiple(data: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(data, (0, -len(data) % multiple))
