"""Detect benchmark items in documents to keep evaluation data out of the training set.

Every item-sized window of a document gets a SimHash of its words. A Hamming index returns the
candidate items within a radius of that hash, and each is verified by the exact weighted fraction
of its shingles found in the passage. Items are sent to the workers, so documents are not shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterloom.functions.numbers import total
from chatterloom.llm.arrays import to_list_array, counts_to_offsets, pack_binary
from chatterloom.llm.simhash import LONGEST_WINDOW, BitVotes, HammingIndex
from chatterloom.llm.tasks import (
    select_id_and_text,
    make_text_udf,
    cache_per_worker,
    checkpoint_to_storage,
    slices,
    to_struct_array,
    text_or_empty,
)
from chatterloom.llm.words import WordBatch, ngram_fingerprints
from chatterloom.operators.joins import union_all

# Items of similar length share a window size, which limits the number of sizes to scan. Each item
# uses the largest size not exceeding its length. Sizes are odd to avoid ties in SimHash bit votes.
WINDOW_SIZES = (
    1,
    3,
    5,
    7,
    9,
    11,
    13,
    17,
    21,
    27,
    33,
    41,
    51,
    63,
    79,
    99,
    123,
    153,
    191,
    255,
)

_MATCH_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("item_id", pa.string()),
        ("first_word", pa.int64()),
        ("similarity", pa.float64()),
    ]
)
_WORDS_PER_STEP = 32_768
_ASCII_PUNCTUATION_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria and the number of benchmark words to index per scan."""

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 7
    words_per_scan: int = 1_000_000


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row for each document and benchmark item (`item_id`, `text`) that it contains.

    `similarity` is the score of the best passage (the first on ties), and `first_word` is its word
    offset in the document. Case and punctuation are ignored. Shingles are weighted by inverse item
    frequency, so boilerplate shared by many items contributes little. An exact copy of an item is
    always detected; an edited copy only if one of its windows is within the Hamming radius.

    Null and empty texts, documents with a null id and items shorter than a shingle never match.
    Items are deduplicated, duplicate documents produce duplicate rows, other columns are ignored,
    and either table may be empty. A benchmark larger than `words_per_scan` is split across
    several scans with the same result.
    """
    items = _build_weighted_items(benchmark, config.shingle_words)
    num_words = items.agg(total(F.length("words") / 8)).first()[0]
    num_scans = max(math.ceil(num_words / config.words_per_scan), 1)
    scan_bucket = F.pmod(F.xxhash64("item_id", "words"), F.lit(num_scans))
    texts = select_id_and_text(documents)
    matches = union_all(
        _scan(texts, items.filter(scan_bucket == scan).toArrow(), config)
        for scan in range(num_scans)
    )
    return matches.withColumn(
        "item_id", F.col("item_id").cast(benchmark.schema["item_id"].dataType)
    )


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows whose `doc_id` is flagged by `find_contamination`, preserving all columns."""
    contaminated_ids = checkpoint_to_storage(
        find_contamination(documents, benchmark, config).select("doc_id")
    )
    return documents.join(
        contaminated_ids, documents["doc_id"] == contaminated_ids["doc_id"], "left_anti"
    )


def _normalised_words(texts: pa.Array) -> WordBatch:
    """Split texts into lowercase alphanumeric words, or characters in scripts without spaces."""
    texts = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    texts = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]+", " ")
    unspaced_scripts = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
    text_bytes = (
        pc.replace_substring_regex(texts, unspaced_scripts, r" \0 ")
        .cast(pa.binary())
        .to_pylist()
    )
    normalised = [text.translate(_ASCII_PUNCTUATION_TO_SPACE) for text in text_bytes]
    return WordBatch.of(pa.array(normalised, pa.binary()).view(pa.string()))


def _build_weighted_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each item's word fingerprints and distinct `shingles` with IDF weights."""

    def fingerprint_items(texts: pa.Array) -> pa.Array:
        words = _normalised_words(texts)
        fingerprints = words.fingerprints()
        item_indices, starts = words.windows(shingle_words)
        shingles = ngram_fingerprints(fingerprints, shingle_words)[starts].view(
            np.int64
        )
        offsets = counts_to_offsets(np.bincount(item_indices, minlength=len(texts)))
        return to_struct_array(
            words=pack_binary(fingerprints, words.offsets),
            shingles=to_list_array(shingles, offsets),
        )

    features = make_text_udf(fingerprint_items, "words binary, shingles array<long>")(
        text_or_empty()
    )
    items = checkpoint_to_storage(
        benchmark.select(F.col("item_id").cast("string"), F.inline(F.array(features)))
        .filter(F.size("shingles") > 0)
        .distinct()
        .withColumn("item", F.monotonically_increasing_id())
    )
    item_shingles = items.select(
        "item", F.explode(F.array_distinct("shingles")).alias("shingle")
    )
    weights = item_shingles.groupBy("shingle").agg(
        F.log1p(items.count() / F.count("*")).alias("weight")
    )
    weighted_shingles = F.sort_array(F.collect_list(F.struct("shingle", "weight")))
    shingles = (
        item_shingles.join(weights, "shingle")
        .groupBy("item")
        .agg(weighted_shingles.alias("shingles"))
    )
    return checkpoint_to_storage(items.drop("shingles").join(shingles, "item"))


def _scan(texts: DataFrame, items: pa.Table, config: MatchConfig) -> DataFrame:
    get_index = cache_per_worker(
        texts.sparkSession, lambda: _BenchmarkIndex(items, config)
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = [
                row
                for row_slice in slices(batch["text"])
                for row in get_index().matches(batch[row_slice])
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(matches, pa.struct(_MATCH_SCHEMA))
            )

    return texts.mapInArrow(
        scan_batches, "doc_id long, item_id string, first_word long, similarity double"
    )


class _BenchmarkIndex:
    """Index of benchmark items, keyed by the SimHashes of a few windows that cover each item."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        self._matching = config
        self._ids = items["item_id"].to_pylist()
        shingles, weights = pc.list_flatten(items["shingles"]).flatten()
        self._shingles = shingles.to_numpy().view(np.uint64)
        self._weights = weights.to_numpy()
        self._offsets = counts_to_offsets(
            pc.list_value_length(items["shingles"]).to_numpy()
        )
        self._lengths = pc.binary_length(items["words"]).to_numpy() // 8

        windows_by_size: dict[int, list] = {}
        for item_index, packed in enumerate(items["words"].to_pylist()):
            words = np.frombuffer(packed, np.uint64)
            size = max(size for size in WINDOW_SIZES if size <= len(words))
            simhashes = BitVotes(words).simhashes(size)
            last_start = len(words) - size
            for start in {*range(0, last_start, size // 8 + 1), last_start}:
                windows_by_size.setdefault(size, []).append(
                    (simhashes[start], item_index, start)
                )
        self._indexes = {}
        for size, windows in windows_by_size.items():
            simhashes, item_indices, starts = map(np.array, zip(*windows))
            self._indexes[size] = (
                HammingIndex(simhashes, config.radius),
                item_indices,
                starts,
            )

    def matches(self, documents: pa.RecordBatch) -> Iterator[tuple]:
        words = _normalised_words(documents["text"])
        fingerprints = words.fingerprints()
        shingles = ngram_fingerprints(fingerprints, self._matching.shingle_words)
        ends = words.offsets[1:] - self._matching.shingle_words + 1
        best_matches: dict[tuple[int, int], tuple[int, float]] = {}
        for doc_index, item_index, start in sorted(
            set(self._candidates(words, fingerprints))
        ):
            _, best_similarity = best_matches.get((doc_index, item_index), (0, 0.0))
            if best_similarity < 1:
                doc_shingles = shingles[
                    words.offsets[doc_index] : max(ends[doc_index], 0)
                ]
                first_word, similarity = self._verify(doc_shingles, item_index, start)
                if similarity > best_similarity:
                    best_matches[doc_index, item_index] = first_word, similarity
        for (doc_index, item_index), (first_word, similarity) in best_matches.items():
            if similarity >= self._matching.threshold:
                yield documents["doc_id"][doc_index].as_py(), self._ids[
                    item_index
                ], first_word, similarity

    def _candidates(
        self, words: WordBatch, fingerprints: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (document index, item index, estimated start) for each window within the radius."""
        for offset in range(0, len(fingerprints), _WORDS_PER_STEP):
            votes = BitVotes(
                fingerprints[offset : offset + _WORDS_PER_STEP + LONGEST_WINDOW]
            )
            for size, (index, item_indices, starts) in self._indexes.items():
                positions, hits = index.within_radius(
                    votes.simhashes(size)[:_WORDS_PER_STEP]
                )
                doc_indices = words.text_at(offset + positions)
                positions = offset + positions - words.offsets[doc_indices]
                candidates = np.column_stack(
                    [doc_indices, item_indices[hits], positions - starts[hits]]
                )
                yield from map(
                    tuple,
                    candidates[positions + size <= words.counts[doc_indices]].tolist(),
                )

    def _verify(
        self, shingles: np.ndarray, item_index: int, start: int
    ) -> tuple[int, float]:
        """Return the first matching shingle's offset near `start` and the weighted containment.

        The passage is padded by a quarter of the item's length at each end to allow for insertions.
        """
        length = int(self._lengths[item_index])
        passage_start = max(start - length // 4, 0)
        passage_stop = start + length + length // 4 - self._matching.shingle_words + 1
        passage = shingles[passage_start : max(passage_stop, 0)].tolist()
        item_slice = slice(self._offsets[item_index], self._offsets[item_index + 1])
        weights = dict(
            zip(self._shingles[item_slice].tolist(), self._weights[item_slice].tolist())
        )
        if not (matched := weights.keys() & passage):
            return passage_start, 0.0
        containment = math.fsum(map(weights.get, matched)) / math.fsum(weights.values())
        return passage_start + [shingle in matched for shingle in passage].index(
            True
        ), round(containment, 12)
