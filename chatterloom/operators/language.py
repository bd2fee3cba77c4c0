"""Language detection using a predefined word list or learned trigram profiles."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterloom.functions.columns import LookUp, let, with_columns_evaluated_once
from chatterloom.functions.labels import ENGLISH, UNKNOWN_LANGUAGE
from chatterloom.functions.numbers import total
from chatterloom.functions.text import trim
from chatterloom.functions.tokens import (
    to_fixed_width,
    from_fixed_width,
    letter_tokens,
    with_char_ngrams,
)
from chatterloom.operators.joins import join_lookup, with_word_list
from chatterloom.sources.scratch import checkpoint_eagerly

MIN_CODE_POINTS = 3
SHIPPED_PROFILE_CELLS = 16_000_000


def with_language(
    texts: DataFrame, language_cues: DataFrame, text: str = "clean_text"
) -> DataFrame:
    """Add `lang`, the language with the highest total cue word weight, and `sentiment_reliable`.

    Ties are broken alphabetically by code. Texts that are very short or have no cues are 'unknown'.
    """
    cues = language_cues.groupBy("word").agg(
        F.collect_set(F.struct("lang", "weight")).alias("entry")
    )
    words = letter_tokens(F.col(text))

    def detect_language(lookup_cues: LookUp) -> dict[str, Column]:
        matched_cues = F.flatten(
            F.array_compact(F.transform(words, lambda word: lookup_cues(word)))
        )
        top_language = F.when(
            _is_long_enough(), let(matched_cues, _top_scoring_language)
        )
        return {"lang": F.coalesce(top_language, F.lit(UNKNOWN_LANGUAGE))}

    tagged = with_word_list(texts, cues, words, detect_language)
    return tagged.withColumn("sentiment_reliable", F.col("lang") == ENGLISH)


def english(texts: DataFrame) -> DataFrame:
    """Return the rows whose `lang` is English."""
    return texts.filter(F.col("lang") == ENGLISH)


def trigram_profiles(labelled: DataFrame, text: str) -> DataFrame:
    """Count character trigrams per two-letter `lang` and compute add-one smoothed `log_prob`."""
    valid_rows = labelled.filter(F.col("lang").rlike(r"^[a-z]{2}\z"))
    counts = checkpoint_eagerly(
        with_char_ngrams(valid_rows, F.lower(text), 3)
        .dropna(subset="gram")
        .groupBy("lang", "gram")
        .agg(F.count("*").alias("occurrences"))
        .withColumn("gram", from_fixed_width(F.col("gram")))
    )
    log_prob = F.log((F.col("occurrences") + 1) / F.col("smoothed_total"))
    return counts.join(F.broadcast(_smoothed_totals(counts)), "lang").select(
        "lang", "gram", "occurrences", log_prob.alias("log_prob")
    )


def detect_by_trigrams(texts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the most likely `lang` of `clean_text` and its log-likelihood for each `row_id`.

    A trigram scores ln(occurrences + 1) - ln(smoothed total), and only the log numerator depends
    on the trigram. If the table of log numerators has at most `SHIPPED_PROFILE_CELLS` cells, it is
    sent to the tasks and posts are scored without a shuffle. Otherwise it is joined to each post's
    trigram counts.
    """
    log_totals = dict(
        sorted(
            _smoothed_totals(profiles).select("lang", F.log("smoothed_total")).collect()
        )
    )
    if not log_totals:
        null_likelihood = F.lit(None).cast("double").alias("log_likelihood")
        return texts.select(
            "row_id", F.lit(UNKNOWN_LANGUAGE).alias("lang"), null_likelihood
        )

    log_numerators = [
        F.log1p(total("occurrences", F.col("lang") == lang)) for lang in log_totals
    ]
    evidence = checkpoint_eagerly(
        profiles.groupBy("gram").agg(
            F.array(F.lit(1.0), *log_numerators).alias("parts")
        )
    )
    posts = texts.select(
        "row_id", F.when(_is_long_enough(), F.col("clean_text")).alias("text")
    )
    width = len(log_totals) + 1
    sum_scores = (
        _sum_scores_inline
        if evidence.count() * width <= SHIPPED_PROFILE_CELLS
        else _sum_scores_by_join
    )
    num_known_grams, costs = F.get("sums", 0), []
    for index, (lang, log_total) in enumerate(log_totals.items(), start=1):
        cost = num_known_grams * log_total - F.get("sums", index)
        costs.append(F.struct(cost.alias("cost"), F.lit(lang).alias("lang")))
    best_match = F.when(num_known_grams > 0, F.array_min(F.array(*costs)))
    return sum_scores(posts, evidence, width).select(
        "row_id",
        F.coalesce(best_match["lang"], F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
        (-best_match["cost"]).alias("log_likelihood"),
    )


def _sum_scores_inline(posts: DataFrame, evidence: DataFrame, width: int) -> DataFrame:
    """Add `sums`: the element-wise sum of `parts` over all known trigrams in `text`."""
    table = evidence.toArrow().sort_by("gram")
    profile_codes, _ = _trigram_codes(table["gram"].to_pylist())
    score_matrix = (
        table["parts"].combine_chunks().flatten().to_numpy().reshape(-1, width).T.copy()
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        codes, text_indices = _trigram_codes(texts.fill_null("").to_pylist())
        gram_indices = np.minimum(
            profile_codes.searchsorted(codes), len(profile_codes) - 1
        )
        is_known = profile_codes[gram_indices] == codes
        gram_indices, text_indices = gram_indices[is_known], text_indices[is_known]
        sums = np.column_stack(
            [
                np.bincount(text_indices, scores[gram_indices], len(texts))
                for scores in score_matrix
            ]
        )
        return pa.FixedSizeListArray.from_arrays(sums.ravel(), width).cast(
            pa.list_(pa.float64())
        )

    return with_columns_evaluated_once(
        posts, sums=F.arrow_udf(score_batch, "array<double>")("text")
    )


def _sum_scores_by_join(posts: DataFrame, evidence: DataFrame, width: int) -> DataFrame:
    gram_counts = (
        with_char_ngrams(posts, F.col("text"), 3).groupBy("row_id", "gram").count()
    )
    lookup = evidence.withColumn("gram", to_fixed_width(F.col("gram")))
    sums = F.array(
        [F.sum(F.col("count") * F.get("parts", index)) for index in range(width)]
    )
    return (
        join_lookup(gram_counts, lookup, ["gram"], "left")
        .groupBy("row_id")
        .agg(sums.alias("sums"))
    )


def _trigram_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return an order-preserving integer code for each trigram and the index of its source text."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    text_indices = np.repeat(np.arange(len(texts)), list(map(len, texts)))
    in_same_text = text_indices[:-2] == text_indices[2:]
    codes = code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:]
    return codes[in_same_text], text_indices[2:][in_same_text]


def _is_long_enough() -> Column:
    return F.length(trim(F.col("content"))) >= MIN_CODE_POINTS


def _top_scoring_language(cues: Column) -> Column:
    """Return the language with the highest total cue weight.

    Totals are negated so that a single `array_min` also breaks ties alphabetically.
    """

    def build_sort_key(lang: Column) -> Column:
        def subtract_weight(acc: Column, cue: Column) -> Column:
            return F.when(cue["lang"] == lang, acc - cue["weight"]).otherwise(acc)

        negated_total = F.aggregate(cues, F.lit(0).cast("bigint"), subtract_weight)
        return F.named_struct(F.lit("deficit"), negated_total, F.lit("lang"), lang)

    return F.array_min(F.transform(F.array_distinct(cues["lang"]), build_sort_key))[
        "lang"
    ]


def _smoothed_totals(counts: DataFrame) -> DataFrame:
    """Return each language's total occurrences plus the vocabulary size across all languages.

    Language codes have two letters, so this has at most 676 rows and is safe to broadcast or
    collect.
    """
    vocab_size = counts.agg(F.count_distinct("gram")).scalar()
    totals = counts.groupBy("lang").agg(F.sum("occurrences").alias("occurrences"))
    return totals.select(
        "lang", (F.col("occurrences") + vocab_size).alias("smoothed_total")
    )
