"""Utilities for ragged arrays stored as flat NumPy arrays with offsets, including Arrow conversions."""

from collections.abc import Iterable, Iterator, Sequence
from struct import Struct

import numpy as np
import pyarrow as pa

_HEADER = Struct("<QB")


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty strings."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def as_python(values: pa.Array) -> list:
    """Convert Arrow strings to a Python list. Several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading 0."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sums_by_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each row."""
    return np.diff(sizes_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + size - 1``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True for the first row and each row that differs from the previous one."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def true_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of True values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def slice_by_size(sizes: Sequence[int] | np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``limit``. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer ``key`` so that no key spans batches. Each group must fit in memory."""
    pending = None
    for batch in batches:
        if batch.num_rows:
            batch = batch if pending is None else pa.concat_batches([pending, batch])
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start:
                yield batch[:last_group_start]
            pending = batch[last_group_start:]
    if pending is not None:
        yield pending


def fibonacci_hash(keys: np.ndarray, n_bits: int) -> np.ndarray:
    """Hash 64-bit keys to ``n_bits`` bits using golden-ratio multiplicative hashing."""
    return (
        keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - n_bits)
    ).view(np.int64)


def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit integers. Values are split into byte planes first, so small ones take only a few bits."""
    values = np.ascontiguousarray(values, "<i8")
    byte_width = (int(values.view("<u8").max(initial=1)).bit_length() + 7) // 8
    planes = values.view(np.uint8).reshape(-1, 8)[:, :byte_width].T.tobytes()
    return _HEADER.pack(len(values), byte_width) + pa.compress(
        planes, "zstd", asbytes=True
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decompress integers encoded by :func:`pack`."""
    length, byte_width = _HEADER.unpack_from(packed)
    planes = pa.decompress(
        packed[_HEADER.size :], length * byte_width, "zstd", asbytes=True
    )
    values = np.zeros(length, "<i8")
    for byte_index, plane in enumerate(
        np.frombuffer(planes, np.uint8).reshape(byte_width, length)
    ):
        values.view(np.uint8)[byte_index::8] = plane
    return values
