"""Term (unigram and bigram) statistics. Input DataFrames must have a `tokens` column."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterloom.functions.batches import count_terms
from chatterloom.functions.columns import LookUp
from chatterloom.operators.joins import with_word_list
from chatterloom.session import sketch_merge_key
from chatterloom.sources.scratch import checkpoint_eagerly

MIN_DOC_FREQ = 5
MAX_DOC_SHARE = 0.5

# Sentinel term whose document frequency is the total document count. Real terms are never empty.
_DOC_COUNT_SENTINEL = ""


def term_counts(texts: DataFrame) -> DataFrame:
    """Count occurrences per `row_id` and term without a shuffle."""
    schema = "row_id bigint, term string, occurrences int"
    return texts.select("row_id", "tokens").mapInArrow(_counts_per_text, schema)


def select_vocabulary(texts: DataFrame, max_terms: int) -> DataFrame:
    """Select the most frequent terms within the document frequency bounds, with smoothed `idf`."""
    doc_freq = F.col("doc_freq")
    term_stats = checkpoint_eagerly(
        texts.select("tokens")
        .mapInArrow(
            _counts_per_batch, "term string, doc_freq bigint, occurrences bigint"
        )
        .groupBy("term")
        .agg(
            F.sum(doc_freq).alias("doc_freq"), F.sum("occurrences").alias("occurrences")
        )
        .filter(doc_freq >= MIN_DOC_FREQ)
    )
    doc_count = term_stats.agg(F.max(doc_freq)).scalar()
    return (
        term_stats.filter(doc_freq <= doc_count * MAX_DOC_SHARE)
        .withColumn("idf", F.log((doc_count + 1) / (doc_freq + 1)) + 1)
        .orderBy(F.desc("occurrences"), "term")
        .limit(max_terms)
    )


def frequent_terms(texts: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return all terms with at least `min_share` of total occurrences, and none below half that.

    Each task builds a frequent-items sketch instead of exact counts, and sketches are merged in
    two stages. They are sized to keep the estimation error within a quarter of `min_share`.
    """
    max_items_tracked = int(12 / min_share)
    top_k = int(2 / min_share)
    bigram = F.concat("token", F.lit(" "), F.get("tokens", F.col("at") + 1))
    occurrences = (
        texts.select("tokens", F.posexplode("tokens").alias("at", "token"))
        .select(F.stack(F.lit(2), "token", bigram).alias("term"))
        .dropna()
        .withColumn("merger", sketch_merge_key())
    )
    sketches = occurrences.groupBy("merger").agg(
        F.expr(f"approx_top_k_accumulate(term, {max_items_tracked})").alias("sketch"),
        F.count("*").alias("occurrences"),
    )
    # Spark can't combine an empty set of sketches. Group by a constant so empty input gives no rows.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("occurrences").alias("total_occurrences"),
    )
    estimates = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    top_terms = merged.select(
        estimates.alias("term", "occurrences_estimate"), "total_occurrences"
    )
    return top_terms.filter(
        F.col("occurrences_estimate") >= F.col("total_occurrences") * (0.75 * min_share)
    )


def vocabulary_coverage(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count out-of-vocabulary tokens and posts with no known tokens, per platform and keyword."""
    unigrams = vocabulary.filter(~F.col("term").contains(" ")).select(
        F.col("term").alias("word"), F.lit(True).alias("entry")
    )

    def count_known_tokens(in_vocabulary: LookUp) -> dict[str, Column]:
        return {"known": F.size(F.filter("tokens", lambda token: in_vocabulary(token)))}

    per_post = with_word_list(
        texts.dropna(subset="keyword"), unigrams, F.col("tokens"), count_known_tokens
    )
    token_count = F.sum(F.size("tokens"))
    unknown_count = F.sum(F.size("tokens") - F.col("known"))
    return per_post.groupBy("platform", "keyword").agg(
        F.count("*").alias("posts"),
        token_count.alias("tokens"),
        unknown_count.alias("unknown_tokens"),
        F.try_divide(unknown_count, token_count).alias("unknown_share"),
        F.count_if(F.col("known") == 0).alias("blind_posts"),
    )


def _counts_per_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, row_indices, term_indices, counts = count_terms(batch["tokens"])
        columns = [
            batch["row_id"].take(row_indices),
            terms.take(term_indices),
            pa.array(counts, pa.int32()),
        ]
        yield pa.record_batch(columns, ["row_id", "term", "occurrences"])


def _counts_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, _, term_indices, counts = count_terms(batch["tokens"])
        yield pa.record_batch(
            {
                "term": pa.concat_arrays(
                    [terms, pa.array([_DOC_COUNT_SENTINEL], terms.type)]
                ),
                "doc_freq": np.append(np.bincount(term_indices), len(batch)),
                "occurrences": np.append(
                    np.bincount(term_indices, counts), len(batch)
                ).astype(np.int64),
            }
        )
