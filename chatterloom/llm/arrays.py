"""Vectorised operations on ragged arrays, stored as flat values plus segment offsets."""

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for every i."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment. Empty segments sum to zero."""
    return np.diff(counts_to_offsets(values)[offsets])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    starts = find_run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def find_in_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the queries found in an ascending array, and their indices in it."""
    indices = np.searchsorted(sorted_values, queries)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == queries[found]
    return found, indices[found]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective output function of the SplitMix64 generator."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_byte_buffer(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array that has no nulls."""
    strings = strings.cast(pa.large_binary())
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment into one binary value, far cheaper to move in Spark than a row per number."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(
    parts: pa.Array | pa.ChunkedArray, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of `pack_binary` into flat values and offsets."""
    data, offsets = to_byte_buffer(parts)
    return (
        np.require(data.view(dtype), requirements="A"),
        offsets // np.dtype(dtype).itemsize,
    )
