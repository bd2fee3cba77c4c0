"""Per-document word shingle sets, ordered by corpus-wide document frequency (rarest first).

Documents are hash-partitioned into blocks. Each block counts its shingles locally and shuffles the
packed counts to buckets, of which there are as many as blocks. Each bucket sums the counts and
returns a frequency score per shingle. Even the most common shingle takes only one entry per block.

More blocks mean fewer entries per packed row, so beyond a few tens of gigabytes of text the block
size grows, up to 16 times `BLOCK_BYTES`. A task needs about 20 times its block size in memory.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from chatterloom.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    pack_binary,
    concat_ranges,
    splitmix64,
    unique_counts,
    unpack,
)
from chatterloom.llm.tasks import ROW_BYTES, get_num_blocks, select_id_and_text
from chatterloom.llm.words import WordBatch, ngram_fingerprints
from chatterloom.session import get_target_parallelism

BLOCK_BYTES = 4 << 20

_MAX_BLOCK_GROWTH = 16
_FULL_PACK_LIMIT = 20_000
_LOW_32_MASK = (1 << 32) - 1


def prefix_length(set_size: int, threshold: Fraction) -> int:
    """Return the prefix filter length: sets that meet the threshold have overlapping prefixes."""
    return set_size - math.ceil(threshold * set_size) + 1


def build_ranked_sets(
    documents: DataFrame,
    shingle_size: int,
    threshold: Fraction,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the shingle set `size` and the shared `tokens`, rarest first, for each `doc_id`.

    A token holds a shingle's frequency score in its top byte and 56 fingerprint bits below it, so
    tokens sort by frequency. Shingles unique to one document sort first and cannot match, so only
    their count matters. `prefix` is the rest of the prefix once they are excluded. If it is empty,
    the document cannot match any other and `tokens` is empty too.
    """
    texts = select_id_and_text(documents)
    num_blocks = get_num_blocks(texts, F.octet_length("text") + ROW_BYTES, block_bytes)
    num_blocks = min(
        num_blocks,
        max(math.isqrt(num_blocks * _FULL_PACK_LIMIT), num_blocks // _MAX_BLOCK_GROWTH),
    )
    num_partitions = get_target_parallelism(documents.sparkSession)

    def group_round_robin(df: DataFrame, id_column: str) -> GroupedData:
        """Partition groups round-robin; hashing so few keys would give some tasks 3x the load."""
        return df.repartitionById(num_partitions, id_column).groupBy(id_column)

    block_id = F.pmod(F.xxhash64("doc_id"), F.lit(num_blocks)).cast("int")
    blocks = group_round_robin(texts.withColumn("block", block_id), "block")
    shingle_counts = blocks.applyInArrow(
        lambda block: _bucket_shingles(block, shingle_size, num_blocks),
        "sender int, bucket int, tags binary, counts binary",
    )
    frequency_scores = group_round_robin(shingle_counts, "bucket").applyInArrow(
        _score_frequencies, "sender int, bucket int, rarities binary"
    )
    return blocks.cogroup(group_round_robin(frequency_scores, "sender")).applyInArrow(
        lambda block, block_scores: _rank_shingles(
            block, block_scores, shingle_size, threshold
        ),
        "doc_id long, size long, prefix array<long>, tokens binary",
    )


def _shingles(block: pa.Table, shingle_size: int) -> tuple[np.ndarray, ...]:
    """Return sorted distinct ids and fingerprints, and (document, shingle) indices into them."""
    doc_ids, doc_indices = np.unique(block["doc_id"].to_numpy(), return_inverse=True)
    words = WordBatch.of(pc.ascii_lower(block["text"]))
    word_hashes = words.fingerprints()
    word_counts = words.counts
    window_rows, window_starts = words.windows(shingle_size)
    short_rows = np.flatnonzero((word_counts > 0) & (word_counts < shingle_size))
    padded = np.zeros((len(short_rows), shingle_size), np.uint64)
    short_row_words = word_hashes[
        concat_ranges(words.offsets[short_rows], word_counts[short_rows])
    ]
    padded[np.arange(shingle_size) < word_counts[short_rows, None]] = short_row_words
    short_row_hashes = ngram_fingerprints(padded.ravel(), shingle_size)[::shingle_size]
    shingle_hashes = np.concatenate(
        [ngram_fingerprints(word_hashes, shingle_size)[window_starts], short_row_hashes]
    )
    unique_hashes, shingle_indices = np.unique(shingle_hashes, return_inverse=True)
    packed_pairs, _ = unique_counts(
        doc_indices[np.concatenate([window_rows, short_rows])] << 32 | shingle_indices
    )
    return doc_ids, unique_hashes, packed_pairs >> 32, packed_pairs & _LOW_32_MASK


def _bucket_shingles(block: pa.Table, shingle_size: int, num_buckets: int) -> pa.Table:
    """Count a block's shingles and pack the counts into one row per bucket.

    A fingerprint's high 32 bits select the bucket, and its low 32 bits are its tag in that bucket.
    Tag collisions overestimate a shingle's frequency, but do so consistently across documents.
    """
    _, unique_hashes, _, shingle_indices = _shingles(block, shingle_size)
    bucket_ids, bucket_sizes = unique_counts(
        (unique_hashes >> 32) * np.uint64(num_buckets) >> 32
    )
    return pa.table(
        {
            "sender": np.full(len(bucket_ids), block["block"][0].as_py(), np.int32),
            "bucket": bucket_ids.astype(np.int32),
            "tags": pack_binary(
                unique_hashes.astype(np.uint32), counts_to_offsets(bucket_sizes)
            ),
            "counts": pack_binary(
                np.bincount(shingle_indices).astype(np.uint32),
                counts_to_offsets(bucket_sizes),
            ),
        }
    )


def _score_frequencies(bucket: pa.Table) -> pa.Table:
    """Score each entry as 3 * log2(document frequency), which is 0 only for a frequency of 1."""
    (tags, offsets), (counts, _) = (
        unpack(bucket[name], np.uint32) for name in ("tags", "counts")
    )
    _, shingle_indices = np.unique(tags, return_inverse=True)
    scores = np.minimum(3 * np.log2(np.bincount(shingle_indices, counts)), 127).astype(
        np.uint8
    )
    packed_scores = pack_binary(scores[shingle_indices], offsets)
    return bucket.select(["sender", "bucket"]).append_column("rarities", packed_scores)


def _rank_shingles(
    block: pa.Table, block_scores: pa.Table, shingle_size: int, threshold: Fraction
) -> pa.Table:
    doc_ids, unique_hashes, doc_indices, shingle_indices = _shingles(
        block, shingle_size
    )
    scores, _ = unpack(block_scores.sort_by("bucket")["rarities"], np.uint8)
    is_shared = scores[shingle_indices] > 0
    set_sizes = np.bincount(doc_indices, minlength=len(doc_ids))
    singleton_counts = np.bincount(doc_indices[~is_shared], minlength=len(doc_ids))
    full_prefix_lengths = np.array(
        [prefix_length(set_size, threshold) for set_size in set_sizes.tolist()]
    )
    prefix_lengths = np.maximum(
        np.minimum(full_prefix_lengths, set_sizes) - singleton_counts, 0
    )

    keep_mask = is_shared & (prefix_lengths > 0)[doc_indices]
    doc_indices = doc_indices[keep_mask]
    shingle_indices = shingle_indices[keep_mask]
    tokens = scores[shingle_indices].astype(np.int64) << 56
    tokens |= (splitmix64(unique_hashes[shingle_indices]) >> 8).view(np.int64)
    tokens = tokens[np.lexsort((tokens, doc_indices))]
    offsets = counts_to_offsets(np.bincount(doc_indices, minlength=len(doc_ids)))
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": set_sizes,
            "prefix": to_list_array(
                tokens[concat_ranges(offsets[:-1], prefix_lengths)],
                counts_to_offsets(prefix_lengths),
            ),
            "tokens": pack_binary(tokens, offsets),
        }
    )
