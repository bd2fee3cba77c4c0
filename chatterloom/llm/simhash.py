"""SimHash fingerprints of sliding windows, and an index for searching them by Hamming distance."""

from collections.abc import Iterator

import numpy as np

from chatterloom.llm.arrays import counts_to_offsets, concat_ranges

LONGEST_WINDOW = 255

_WINDOWS_IN_CACHE = 4096
_BLOCKS = 4
_BLOCK_VALUES = 1 << 16


class BitVotes:
    """Per-bit prefix sums of word fingerprints, used to compute the SimHash of any window.

    The 64 counters are single bytes, added eight at a time. They overflow into each other, but the
    difference of two prefix sums is exact for windows of up to `LONGEST_WINDOW` words.
    """

    def __init__(self, words: np.ndarray):
        bits = np.unpackbits(np.ascontiguousarray(words).view(np.uint8))
        self._running = np.zeros((len(words) + 1, 8), np.uint64)
        np.cumsum(bits.view(np.uint64).reshape(-1, 8), axis=0, out=self._running[1:])

    def simhashes(self, window_size: int) -> np.ndarray:
        """Return the SimHash (per-bit majority) of each sliding window of `window_size` words."""
        end_sums = self._running[window_size:]
        start_sums = self._running[:-window_size]
        simhashes = np.empty(len(end_sums), np.uint64)
        for chunk_start in range(0, len(end_sums), _WINDOWS_IN_CACHE):
            chunk = slice(chunk_start, chunk_start + _WINDOWS_IN_CACHE)
            bit_counts = (end_sums[chunk] - start_sums[chunk]).view(np.uint8)
            simhashes[chunk] = np.packbits(bit_counts > window_size // 2).view(
                np.uint64
            )
        return simhashes


class HammingIndex:
    """Hamming radius search over fingerprints, using multi-index hashing (Norouzi et al., 2012).

    Fingerprints that differ in at most `radius` bits differ in at most `radius // 4` bits in one
    of their four 16-bit blocks. Each fingerprint is therefore indexed under every value within that
    distance of each of its blocks, so a query only needs to look up its own four block values.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        self._tables = []
        for block in _blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=_BLOCK_VALUES)
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (counts > 0, counts_to_offsets(counts).astype(np.int32), entries)
            )

    def within_radius(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, stored) indices of all pairs within the radius, once per matching block."""
        pairs = []
        for block, (is_occupied, offsets, entries) in zip(
            _blocks(queries), self._tables
        ):
            query_indices = np.flatnonzero(is_occupied.take(block, mode="clip"))
            keys = block[query_indices]
            counts = offsets[keys + 1] - offsets[keys]
            query_indices = np.repeat(query_indices, counts)
            stored_indices = entries[concat_ranges(offsets[keys], counts)]
            is_match = (
                np.bitwise_count(
                    queries[query_indices] ^ self._fingerprints[stored_indices]
                )
                <= self._radius
            )
            pairs.append((query_indices[is_match], stored_indices[is_match]))
        return tuple(map(np.concatenate, zip(*pairs)))


def _blocks(fingerprints: np.ndarray) -> Iterator[np.ndarray]:
    for block_index in range(_BLOCKS):
        yield (fingerprints.view(np.int64) >> 16 * block_index) & (_BLOCK_VALUES - 1)
