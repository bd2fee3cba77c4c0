"""Flat-array representations of the words, n-grams and characters in a batch of texts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from chatterloom.llm.arrays import (
    to_byte_buffer,
    find_in_sorted,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    splitmix64,
    unique_counts,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_RADIX = np.uint64(0xD6E8FEB86659FD93)


def split_words(text: Column | str) -> Column:
    """Split text into an array column of words, using the same rules as `WordBatch`."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


@dataclass(frozen=True)
class WordBatch:
    """Texts split on ASCII whitespace. Text i's words are `values[offsets[i] : offsets[i + 1]]`."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> WordBatch:
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        values = word_lists.flatten()
        offsets = counts_to_offsets(pc.list_value_length(word_lists).to_numpy())
        is_nonempty = pc.binary_length(values).to_numpy() > 0
        if is_nonempty.all():
            return cls(values, offsets)
        return cls(values.filter(is_nonempty), counts_to_offsets(is_nonempty)[offsets])

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start position of every `size`-word n-gram within a text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return counts_to_segment_ids(counts), concat_ranges(self.offsets[:-1], counts)

    def fingerprints(self, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash per word, eight bytes at a time. Hashes are stable across tasks."""
        data, offsets = to_byte_buffer(self.values)
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
        chunk_counts = (np.diff(offsets) + 7) >> 3
        chunk_starts = np.repeat(offsets[:-1], chunk_counts) + (
            concat_ranges(0, chunk_counts) << 3
        )
        remaining_bytes = np.repeat(offsets[1:], chunk_counts) - chunk_starts
        chunks = uint64_view[chunk_starts] << (
            np.maximum(8 - remaining_bytes, 0) << 3
        ).view(np.uint64)
        hashes = splitmix64(chunks ^ splitmix64(remaining_bytes + (seed << 32)))
        return np.add.reduceat(hashes, counts_to_offsets(chunk_counts)[:-1])


def ngram_fingerprints(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Combine word hashes into a hash per `size`-word n-gram, ignoring text boundaries."""
    num_ngrams = max(len(word_hashes) - size + 1, 0)
    combined = word_hashes[:num_ngrams].copy()
    for offset in range(1, size):
        combined *= _RADIX
        combined += word_hashes[offset : offset + num_ngrams]
    return splitmix64(combined)


def build_duplicate_checker(
    texts: np.ndarray, fingerprints: np.ndarray
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a predicate that checks whether a fingerprint occurs more than once in a text."""
    keys, counts = unique_counts(fingerprints + texts.view(np.uint64))
    duplicate_keys = keys[counts > 1]
    return lambda text_ids, hashes: find_in_sorted(
        duplicate_keys, hashes + text_ids.view(np.uint64)
    )[0]


def map_characters(
    texts: Sequence[str], map_fn: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's text index and `map_fn` value, with one call per distinct one."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    lookup_table = np.bincount(code_points).astype(np.uint32)
    distinct_code_points = np.flatnonzero(lookup_table)
    lookup_table[distinct_code_points] = [
        map_fn(chr(code_point)) for code_point in distinct_code_points
    ]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return (
        np.repeat(np.arange(len(texts), dtype=np.uint32), lengths),
        lookup_table[code_points],
    )
