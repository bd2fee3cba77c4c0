"""Word-level relative Lempel-Ziv (RLZ) parsing of passages against one reference block."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from chatterloom.llm.arrays import find_in_sorted, find_run_starts
from chatterloom.llm.words import WordBatch, ngram_fingerprints

FACTOR_FIELDS = ("doc_id", "start", "length", "source_id", "source_start")
DIGEST_FIELDS = ("digest_high", "digest_low")


def parse_block(block: pa.Table, passages: pa.Table, window: int) -> pa.Table:
    """Factorise passages against earlier text in a block. Both tables have doc_id, start and text.

    Returns one row per factor of at least `window` words, and one per window with no earlier match
    in the block. An unmatched window's source is its first occurrence in the passages. That first
    occurrence has a null source and a 128-bit digest for matching across blocks.
    """
    texts = pa.concat_tables(
        [block.sort_by("doc_id"), passages], promote_options="default"
    )
    words = WordBatch.of(texts["text"])
    doc_ids = texts["doc_id"].to_numpy()
    shifts = texts["start"].to_numpy() - words.offsets[:-1]

    def locate(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = words.text_at(positions)
        return doc_ids[rows], positions + shifts[rows]

    def precedes(sources: np.ndarray, positions: np.ndarray) -> np.ndarray:
        (source_id, source_start), (doc_id, start) = locate(sources), locate(positions)
        return (source_id < doc_id) | ((source_id == doc_id) & (source_start < start))

    high, low = (
        ngram_fingerprints(words.fingerprints(seed), window) for seed in (0, 1)
    )
    text_ids, starts = words.windows(window)
    indexed = starts[text_ids < len(block)]
    probes = starts[text_ids >= len(block)]
    keys, first_indices = np.unique(high[indexed], return_index=True)
    found, key_indices = find_in_sorted(keys, high[probes])
    sources = probes.copy()
    sources[found] = indexed[first_indices[key_indices]]
    has_match = precedes(sources, probes)
    factors = list(
        _greedy_factors(words, probes[has_match], sources[has_match], window)
    )
    positions, source_positions, lengths = np.array(factors, np.int64).reshape(-1, 3).T

    misses = probes[~has_match]
    misses = misses[np.lexsort((*locate(misses)[::-1], low[misses], high[misses]))]
    run_starts = find_run_starts(high[misses], low[misses])
    first_seen = np.repeat(misses[run_starts], np.diff(run_starts, append=len(misses)))

    positions, source_positions = np.concatenate([positions, misses]), np.concatenate(
        [source_positions, first_seen]
    )
    lengths = np.concatenate([lengths, np.full(len(misses), window)])
    has_source = precedes(source_positions, positions)
    columns = [
        *locate(positions),
        lengths,
        *(pa.array(values, mask=~has_source) for values in locate(source_positions)),
        *(
            pa.array(half[positions].view(np.int64), mask=has_source)
            for half in (high, low)
        ),
    ]
    return pa.table(columns, names=[*FACTOR_FIELDS, *DIGEST_FIELDS])


def _greedy_factors(
    words: WordBatch, starts: np.ndarray, sources: np.ndarray, window: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (position, source, length) for each factor, given candidate matches from the index.

    Each factor is extended while the actual words match. Parsing resumes at the first window that
    crosses the factor's end, because a plain greedy parse could split a repeat there into pieces
    too short to detect.
    """
    codes = words.values.dictionary_encode().indices.to_numpy()
    limits = np.minimum(
        *(words.offsets[words.text_at(pos) + 1] - pos for pos in (starts, sources))
    )
    i = 0
    while i < len(starts):
        start = starts[i]
        source = sources[i]
        limit = limits[i]
        length = _common_prefix_length(
            codes[start : start + limit], codes[source : source + limit]
        )
        if length >= window:
            yield start, source, length
        i = starts.searchsorted(start + max(length - window + 1, 1))


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the common prefix length of two equal-length arrays, in time linear in the result."""
    start = 0
    while start < len(left):
        stop = 4 * start + 128
        mismatches = left[start:stop] != right[start:stop]
        if mismatches.any():
            return start + int(mismatches.argmax())
        start = stop
    return len(left)
