"""Shared NumPy and Arrow utilities. An *offsets* array holds the n + 1 boundaries of n segments."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Constants from the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

# Freeing a block this large raises glibc's mmap threshold, so smaller allocations reuse memory.
# This avoids page faults on every temporary array, which cost about a sixth of a worker's time.
np.empty(31 << 20, np.uint8)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of unsigned 64-bit values."""
    hashes = left * _GOLDEN_GAMMA + right
    hashes ^= hashes >> 29
    return hashes


def rolling_hash(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` values."""
    return _reduce_windows(values.astype(np.uint64, copy=False), width, combine)


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    return _reduce_windows(values, width, np.minimum)


def _reduce_windows(values: np.ndarray, width: int, reducer: Callable) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width += step
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort non-negative 64-bit keys and return them with their original indices."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Sorting keys with the index packed into the low bits is several times faster than argsort.
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def is_in(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    if not len(lookup):
        return np.zeros(len(values), bool)
    lookup = np.sort(lookup)
    return lookup.take(np.searchsorted(lookup, values), mode="clip") == values


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``limit``. An oversized item is yielded alone."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(find_segment_indices(offsets, offsets[start] + limit))
        )
        yield slice(start, stop)
        start = stop


def find_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        roots = find_roots(roots)
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def find_roots(parents: np.ndarray) -> np.ndarray:
    """Find each node's root by pointer jumping. A root is its own parent."""
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def flatten(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column's flat values and row offsets, treating nulls as empty."""
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack values into a binary column with one row per segment."""
    values = np.ascontiguousarray(values)
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack_by_key(
    name: str, by: np.ndarray, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Pack values into one compact row per key to reduce shuffle overhead."""
    keys, order = sort_with_indices(by.astype(np.int64))
    offsets = find_run_offsets(keys)
    packed = {
        column: pack_binary(values[order], offsets)
        for column, values in columns.items()
    }
    return {name: pa.array(keys[offsets[:-1]])} | packed


def to_byte_planes(values: np.ndarray) -> bytes:
    """Byte-shuffle 32-bit values (all first bytes, then all second, etc.) to aid compression."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.copy().tobytes()


def from_byte_planes(planes: bytes) -> np.ndarray:
    values = np.stack(np.frombuffer(planes, np.uint8).reshape(4, -1), axis=1)
    return values.view("<u4").ravel().astype(np.int64)
