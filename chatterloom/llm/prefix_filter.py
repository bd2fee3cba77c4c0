"""PPJoin+ filters (Xiao et al., 2008) for matching a probe set against a bounded cohort of sets."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from chatterloom.llm.arrays import (
    find_in_sorted,
    counts_to_offsets,
    counts_to_segment_ids,
    segment_sums,
    concat_ranges,
    unpack,
)

_SUFFIX_PARTS = 8


class Cohort:
    """A group of ranked token sets with an inverted index over their prefixes."""

    def __init__(self, members: pa.StructArray):
        self.ids, self.copies, self.sizes, self.prefix_sizes = (
            members.field(name).to_numpy().astype(np.int64)
            for name in ("doc_id", "copies", "size", "prefix_size")
        )
        self._tokens, self._offsets = unpack(members.field("tokens"), np.int64)
        self._lengths = np.diff(self._offsets)
        self._vocabulary, self._ranks = np.unique(self._tokens, return_inverse=True)
        self._cells = (
            counts_to_segment_ids(self._lengths) * len(self._vocabulary) + self._ranks
        )

        prefixes = self._tokens[concat_ranges(self._offsets[:-1], self.prefix_sizes)]
        order = np.argsort(prefixes)
        self._indexed = prefixes[order]
        self._holders = counts_to_segment_ids(self.prefix_sizes)[order]
        self._positions = concat_ranges(0, self.prefix_sizes)[order]

    def tokens_of(self, member: int) -> np.ndarray:
        return self._tokens[self._offsets[member] : self._offsets[member + 1]]

    def similar_to(
        self,
        tokens: np.ndarray,
        size: int,
        prefix_size: int,
        threshold: Fraction,
        start: int = 0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices (from `start`) and overlaps of members that meet the threshold."""
        num, denom = threshold.as_integer_ratio()
        prefix_overlap, probe_next, member_next = self._prefix_overlaps(
            tokens[:prefix_size]
        )
        min_overlap = -(-num * (size + self.sizes) // (num + denom))
        length_ok = denom * np.minimum(size, self.sizes) >= num * np.maximum(
            size, self.sizes
        )
        max_remaining = np.minimum(
            len(tokens) - probe_next, self._lengths - member_next
        )
        position_ok = prefix_overlap + max_remaining >= min_overlap
        candidates = start + np.flatnonzero(
            ((prefix_overlap > 0) & length_ok & position_ok)[start:]
        )
        if not len(candidates):
            return candidates, candidates

        bound = self._suffix_bound(
            tokens, prefix_size, candidates, probe_next, member_next
        )
        candidates = candidates[
            prefix_overlap[candidates] + bound >= min_overlap[candidates]
        ]
        overlaps = self._overlaps(tokens, candidates)
        is_match = overlaps >= min_overlap[candidates]
        return candidates[is_match], overlaps[is_match]

    def _prefix_overlaps(
        self, prefix: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each member's prefix overlap and the position after the last match in each set."""
        starts = self._indexed.searchsorted(prefix)
        counts = self._indexed.searchsorted(prefix, "right") - starts
        hits = concat_ranges(starts, counts)
        hit_members = self._holders[hits]
        probe_next, member_next = np.zeros((2, len(self.ids)), np.int64)
        np.maximum.at(probe_next, hit_members, counts_to_segment_ids(counts) + 1)
        np.maximum.at(member_next, hit_members, self._positions[hits] + 1)
        return (
            np.bincount(hit_members, minlength=len(self.ids)),
            probe_next,
            member_next,
        )

    def _suffix_bound(
        self,
        tokens: np.ndarray,
        prefix_size: int,
        members: np.ndarray,
        probe_next: np.ndarray,
        member_next: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on each member's suffix overlap with the probe set.

        Both suffixes are partitioned at the same pivot tokens. The overlap of two corresponding
        partitions is at most the size of the smaller one.
        """
        suffix_size = len(tokens) - prefix_size
        pivots = np.arange(prefix_size, len(tokens), suffix_size // _SUFFIX_PARTS + 1)
        pivot_ranks = self._vocabulary.searchsorted(tokens[pivots])
        splits = self._cells.searchsorted(
            members[:, None] * len(self._vocabulary) + pivot_ranks
        )
        member_part_sizes = np.diff(
            splits - self._offsets[members, None],
            prepend=member_next[members, None],
            append=self._lengths[members, None],
        )
        probe_part_sizes = np.diff(
            np.broadcast_to(pivots, splits.shape),
            prepend=probe_next[members, None],
            append=len(tokens),
        )
        return np.minimum(probe_part_sizes, member_part_sizes).sum(axis=1)

    def _overlaps(self, tokens: np.ndarray, members: np.ndarray) -> np.ndarray:
        in_probe = np.zeros(len(self._vocabulary), bool)
        in_probe[find_in_sorted(self._vocabulary, tokens)[1]] = True
        lengths = self._lengths[members]
        member_ranks = self._ranks[concat_ranges(self._offsets[members], lengths)]
        return segment_sums(in_probe[member_ranks], counts_to_offsets(lengths))


def find_similar_pairs(
    left: Cohort, right: Cohort, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (left index, right index, overlap) arrays for all pairs that meet the threshold.

    When a cohort is compared with itself, each pair is returned once.
    """
    pairs = []
    for member, (size, prefix_size) in enumerate(zip(left.sizes, left.prefix_sizes)):
        start = member + 1 if left is right else 0
        matches, overlaps = right.similar_to(
            left.tokens_of(member), size, prefix_size, threshold, start
        )
        pairs.append((np.full(len(matches), member), matches, overlaps))
    return tuple(map(np.concatenate, zip(*pairs)))
