"""Exact Jaccard similarity self-join on word shingles, using rarest-first prefix filtering.

A document's prefix is its few rarest shingles, and similar documents share at least one prefix
shingle. Joining individual documents on that key would materialise every pair in a cluster of
near-duplicates, so the join runs on cohorts: bounded groups of documents with a common prefix
shingle. Cohorts that share any prefix shingle form a candidate pair, processed once by a task that
applies the prefix, length, positional and suffix filters and verifies the remaining candidates.
Each document pair belongs to at most one cohort pair.

Documents that differ only in shingles unique to them, and have the same number of those, are
equally similar to every other document and are compared as one equivalence class. Exact duplicates
and templates filled with ids or dates therefore take linear time. Counting the links among n
distinct classes of the same text takes O(n^2) comparisons, distributed over many small tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterloom.llm.components import find_connected_components
from chatterloom.llm.prefix_filter import Cohort, find_similar_pairs
from chatterloom.llm.shingle_sets import BLOCK_BYTES, build_ranked_sets
from chatterloom.llm.tasks import checkpoint_to_storage

COHORT_TOKENS = 1 << 17
COHORT_MEMBERS = 128

# Builds output rows from two cohorts and the member indices and overlap of each link between them.
LinkEmitter = Callable[
    [Cohort, Cohort, np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch
]


@dataclass(frozen=True)
class JaccardJoin:
    """Self-join linking documents whose shingle sets have Jaccard similarity >= `threshold`.

    Text is split on ASCII whitespace and only A-Z is lowercased. A text shorter than one shingle
    becomes a single shingle; a null or blank text has no shingles and no links. The threshold is
    inclusive. Rows with a null id are dropped, rows that share an id are merged into one document
    with the union of their shingles, and other columns are ignored.

    `members` has one row per `doc_id`, with `n_shingles`, `copies` (the size of its equivalence
    class), `class_id` (the smallest id in the class) and `mutual` (whether the documents in the
    class link to each other).
    """

    members: DataFrame
    meetings: DataFrame
    threshold: Fraction

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        block_bytes: int = BLOCK_BYTES,
    ) -> JaccardJoin:
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold lies above 0, up to 1."
            )
        ratio = Fraction(threshold).limit_denominator(1_000_000)
        n_shared = F.length("tokens").cast("long") / 8
        size = F.col("size")
        signature = F.concat_ws(":", size, F.sha2("tokens", 256))
        doc_key = F.col("doc_id").cast("string")
        is_mutual = ratio.denominator * n_shared >= ratio.numerator * (
            2 * size - n_shared
        )
        shingle_sets = checkpoint_to_storage(
            build_ranked_sets(documents, shingle_words, ratio, block_bytes)
            .withColumn(
                "set_key", F.when(F.size("prefix") > 0, signature).otherwise(doc_key)
            )
            .withColumn("mutual", is_mutual)
        )
        classes = checkpoint_to_storage(
            shingle_sets.filter(F.size("prefix") > 0)
            .groupBy("set_key")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
                *(
                    F.first(name).alias(name)
                    for name in ("size", "mutual", "prefix", "tokens")
                ),
            )
        )
        class_lookup = classes.select(
            "set_key", F.col("doc_id").alias("class_id"), "copies"
        )
        members = shingle_sets.join(class_lookup, "set_key", "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("copies", F.lit(1)).alias("copies"),
            F.coalesce("class_id", "doc_id").alias("class_id"),
            "mutual",
        )
        return cls(members, _build_candidate_cohort_pairs(classes), ratio)

    def pairs(self) -> DataFrame:
        """Return each linked class pair once, as `class_id` < `other_id` with its `similarity`."""
        return self._links(
            _emit_links, "class_id long, other_id long, similarity double"
        )

    def groups(self) -> DataFrame:
        """Return each document's `component_id` (smallest id in its component) and `n_links`."""
        forest = checkpoint_to_storage(
            self._links(_emit_spanning_forest, "node long, other long, links long")
        )
        degrees = forest.groupBy("node").agg(F.sum("links").alias("links"))
        nodes = checkpoint_to_storage(
            degrees.join(find_connected_components(forest), "node", "left")
        )
        has_links = F.col("mutual") | F.col("links").isNotNull()
        component_id = F.when(has_links, F.coalesce("root", "class_id")).otherwise(
            F.col("doc_id")
        )
        intra_class_links = F.when(F.col("mutual"), F.col("copies") - 1).otherwise(0)
        return self.members.join(
            nodes, F.col("class_id") == F.col("node"), "left"
        ).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            (intra_class_links + F.coalesce("links", F.lit(0))).alias("n_links"),
        )

    def _links(self, emit: LinkEmitter, schema: str) -> DataFrame:
        threshold = self.threshold

        def compare_cohorts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                results = []
                for left_members, right_members in zip(
                    batch["members"], batch["other_members"]
                ):
                    left = Cohort(left_members.values)
                    right = (
                        Cohort(right_members.values) if right_members.is_valid else left
                    )
                    results.append(
                        emit(left, right, *find_similar_pairs(left, right, threshold))
                    )
                yield from pa.Table.from_batches(results).combine_chunks().to_batches()

        return self.meetings.mapInArrow(compare_cohorts, schema)


def remove_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep rows with their cluster's smallest id or a null id, preserving all columns."""
    clusters = JaccardJoin.of(documents, shingle_words, threshold).groups()
    duplicates = checkpoint_to_storage(
        clusters.filter("component_id != doc_id").select("doc_id")
    )
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def _build_candidate_cohort_pairs(classes: DataFrame) -> DataFrame:
    """Return `members` and `other_members` for each pair of cohorts that share a prefix token.

    `other_members` is null when a cohort is compared with itself. The smaller set in a link always
    has enough shared shingles to link within its own class, so two cohorts are only compared if at
    least one is `mutual`.
    """
    assigned = classes.join(_assign_cohorts(classes), "doc_id")
    member = F.struct(
        "doc_id", "copies", "size", F.size("prefix").alias("prefix_size"), "tokens"
    )
    cohorts = checkpoint_to_storage(
        assigned.groupBy("token", "mutual", "part")
        .agg(
            F.min("doc_id").alias("cohort"),
            F.array_distinct(F.flatten(F.collect_list("prefix"))).alias("prefixes"),
            F.collect_list(member).alias("members"),
        )
        .drop("token", "part")
    )
    postings = cohorts.select(F.explode("prefixes").alias("token"), "cohort", "mutual")
    members = cohorts.select("cohort", "members")
    cross_pairs = (
        postings.filter("mutual")
        .join(postings.toDF("token", "other", "both_mutual"), "token")
        .filter("cohort < other OR NOT both_mutual")
        .select("cohort", "other")
        .distinct()
        .join(members, "cohort")
        .join(members.toDF("other", "other_members"), "other")
        .select("members", "other_members")
    )
    self_pairs = cohorts.filter("mutual AND size(members) > 1").select("members")
    return cross_pairs.unionByName(self_pairs, allowMissingColumns=True)


def _assign_cohorts(classes: DataFrame) -> DataFrame:
    """Assign each class its most frequent prefix `token` and a hash bucket (`part`) within it.

    Classes that share no prefix token are dropped. Near-duplicates usually get the same token, so
    a cluster spans few cohorts.
    """
    weight = (F.col("size") + COHORT_TOKENS // COHORT_MEMBERS).alias("weight")
    postings = classes.select(
        "doc_id", "mutual", weight, F.explode("prefix").alias("token")
    )
    shared_tokens = checkpoint_to_storage(
        postings.groupBy("token").count().filter("count > 1")
    )
    assignments = checkpoint_to_storage(
        postings.join(shared_tokens, "token")
        .groupBy("doc_id", "mutual", "weight")
        .agg(F.max(F.struct("count", "token"))["token"].alias("token"))
    )
    n_buckets = F.ceil(F.sum("weight") / COHORT_TOKENS).alias("parts")
    bucket = F.pmod(F.xxhash64("doc_id"), F.col("parts")).alias("part")
    bucket_counts = checkpoint_to_storage(
        assignments.groupBy("token", "mutual").agg(n_buckets)
    )
    return assignments.join(bucket_counts, ["token", "mutual"]).select(
        "doc_id", "token", bucket
    )


def _emit_links(
    left: Cohort, right: Cohort, own: np.ndarray, other: np.ndarray, common: np.ndarray
) -> pa.RecordBatch:
    ids = left.ids[own], right.ids[other]
    similarity = common / (left.sizes[own] + right.sizes[other] - common)
    return pa.record_batch(
        {
            "class_id": np.minimum(*ids),
            "other_id": np.maximum(*ids),
            "similarity": similarity,
        }
    )


def _emit_spanning_forest(
    left: Cohort, right: Cohort, own: np.ndarray, other: np.ndarray, _: np.ndarray
) -> pa.RecordBatch:
    """Emit each linked class's smallest reachable id and linked document count for this pair."""
    ids, endpoints = np.unique(
        np.append(left.ids[own], right.ids[other]), return_inverse=True
    )
    neighbours = np.roll(endpoints, len(own))
    roots = np.arange(len(ids))
    while (roots[endpoints] != roots[neighbours]).any():
        np.minimum.at(roots, endpoints, roots[neighbours])
        roots = roots[roots]
    degrees = np.bincount(
        endpoints, np.append(right.copies[other], left.copies[own]), len(ids)
    )
    return pa.record_batch(
        {"node": ids, "other": ids[roots], "links": degrees.astype(np.int64)}
    )
