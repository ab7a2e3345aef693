"""NumPy helpers for ragged arrays, stored as consecutive segments of one flat array.

``bounds`` always refers to the n + 1 offsets that delimit n segments.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def get_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Reduce each segment with ``ufunc``, returning 0 for empty segments."""
    is_nonempty = bounds[:-1] < bounds[1:]
    reduced = ufunc.reduceat(values, bounds[:-1][is_nonempty])
    results = np.zeros((len(is_nonempty), *values.shape[1:]), reduced.dtype)
    results[is_nonempty] = reduced
    return results


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of the consecutive runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def lookup_sorted(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Binary-search a sorted table for each key's index; missing keys map to ``len(table)``."""
    indices = np.searchsorted(table, keys)
    if len(table):
        indices[table.take(indices, mode="clip") != keys] = len(table)
    return indices


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on all 64 input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SpanHashes:
    """Compute the 64-bit polynomial hash of any span of an array in constant time.

    A hash depends only on the span's contents, so hashes are comparable across arrays.
    """

    def __init__(self, values: np.ndarray):
        size = len(values)
        powers = np.full(size + 1, _HASH_BASE, np.uint64)
        np.cumprod(powers, out=powers)
        prefix_sums = np.zeros(size + 1, np.uint64)
        prefix_sums[1:] = values
        prefix_sums[1:] += np.uint64(1)
        prefix_sums[1:] *= powers[:-1]
        self._sums = np.cumsum(prefix_sums, out=prefix_sums)
        self._falling_powers = powers[::-1]
        self._unshift = np.uint64(pow(_HASH_BASE, -size, 1 << 64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        span_sums = self._sums[ends] - self._sums[starts]
        return splitmix64_finalize(
            span_sums * self._falling_powers[starts] * self._unshift
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array. ``bounds`` is measured in elements of ``data``, not bytes."""
    offsets = pa.array(bounds * data.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(data).reshape(-1))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def rows_to_binary_array(matrix: np.ndarray) -> pa.BinaryArray:
    return to_binary_array(matrix, np.arange(len(matrix) + 1) * matrix.shape[1])


def get_bytes_and_bounds(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and bounds of an Arrow string or binary array, which must have no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )
