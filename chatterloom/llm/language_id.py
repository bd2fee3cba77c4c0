"""Language identification with a sparse linear model over TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are trained on a bounded
sample, and scores are calibrated by temperature scaling on a holdout split of that sample.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterloom.functions.columns import dictionary, with_columns_evaluated_once
from chatterloom.llm.arrays import pack_binary, unique_counts, unpack
from chatterloom.llm.ftrl import Example, Ftrl, fit_temperature, softmax
from chatterloom.llm.tasks import (
    make_text_udf,
    cache_per_worker,
    slices,
    to_struct_array,
    text_or_empty,
)
from chatterloom.llm.words import map_characters

UNDETERMINED = "und"
LONGEST_NGRAM = 3
MAX_LANGUAGES = 256

# N-grams are hashed to 18 bits, leaving 14 of 32 bits for the text's index within its slice.
_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
_SPACE = ord(" ")
_EXCERPT_SIZES = (12, 24, 48, 96)
_HOLDOUT_ONE_IN = 5


@dataclass(frozen=True)
class LanguageModel:
    """Linear language classifier.

    `weights[rows[feature]]` holds one weight per language. Most features map to a shared zero row.
    """

    languages: Sequence[str]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, labelled: DataFrame, max_examples: int = 6_000, optimiser: Ftrl = Ftrl()
    ) -> LanguageModel:
        """Train on the `text` and `lang` columns, skipping rows with no label or no letters.

        The weights are trained on at most `max_examples` documents, sampled by hash and roughly
        balanced across languages. Each is used both in full and as a short excerpt, because full
        documents alone are too easy to give good accuracy on short texts or calibrated scores.
        """
        df = labelled.select(
            text_or_empty().alias("text"), F.col("lang").cast("string")
        )
        df = df.filter(F.col("lang").isNotNull() & _has_letter())
        lang_counts = dict(df.groupBy("lang").count().head(MAX_LANGUAGES + 1))
        if len(lang_counts) > MAX_LANGUAGES:
            raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
        languages = sorted(lang_counts)
        idf = _compute_idf(df, sum(lang_counts.values()))
        if not languages:
            return cls(
                (), idf, np.zeros(_NUM_FEATURES, np.int32), np.zeros((1, 0), np.float32)
            )

        sample = _vectorise_sample(_sample(df, lang_counts, max_examples), idf)
        labels = np.array(
            [languages.index(lang) for lang in sample["lang"].to_pylist()], int
        )
        examples = _to_examples(sample["vector"])
        is_holdout = np.zeros(len(labels), bool)
        for label in range(len(languages)):
            example_pairs = np.flatnonzero(labels == label).reshape(-1, 2)
            is_holdout[example_pairs[_HOLDOUT_ONE_IN - 1 :: _HOLDOUT_ONE_IN]] = True
        train_set = [examples[i] for i in np.flatnonzero(~is_holdout)]
        weights = optimiser.fit(
            train_set, labels[~is_holdout], _NUM_FEATURES, len(languages)
        )

        holdout_set = (examples[i] for i in np.flatnonzero(is_holdout))
        logits = np.array(
            [values @ weights[features] for features, values in holdout_set]
        )
        temperature = fit_temperature(
            logits.reshape(-1, len(languages)), labels[is_holdout]
        )
        mask = weights.any(axis=1)
        pruned = np.vstack([np.zeros_like(weights[:1]), weights[mask]])
        return cls(
            languages,
            idf,
            (np.cumsum(mask) * mask).astype(np.int32),
            pruned,
            temperature,
        )

    def predict(
        self,
        documents: DataFrame,
        lang_col: str = "lang_pred",
        score_col: str = "score",
    ) -> DataFrame:
        """Add or replace columns for each document's predicted language and its probability.

        Null texts and texts with no letters get `und` with score 0, as do all texts if the model
        had no training data. Ties are broken alphabetically by language. All rows and other
        columns are preserved.
        """
        unknown = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        prediction = unknown
        if self.languages:
            model = cache_per_worker(documents.sparkSession, lambda: self)
            classify_udf = make_text_udf(
                lambda texts: model().classify(texts.to_pylist()),
                "lang_pred string, score double",
            )
            prediction = F.when(_has_letter(), classify_udf(text_or_empty())).otherwise(
                unknown
            )
        return with_columns_evaluated_once(
            documents,
            **{lang_col: prediction["lang_pred"], score_col: prediction["score"]},
        )

    def classify(self, texts: Sequence[str]) -> pa.Array:
        """Return the most likely language and its probability for each text in a slice."""
        text_ids, features, values = _tf_idf(texts, self.idf)
        rows = self.rows[features]
        logits = [
            np.bincount(text_ids, values * coef[rows], len(texts))
            for coef in self.weights.T
        ]
        probabilities = softmax(np.column_stack(logits) / self.temperature)
        predictions = pa.array(self.languages).take(probabilities.argmax(axis=1))
        return to_struct_array(lang_pred=predictions, score=probabilities.max(axis=1))


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _normalise_char(character: str) -> int:
    """Return the lowercase code point of a letter or combining mark, or a space otherwise."""
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _count_ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, feature, count) arrays sorted by text. Spaces mark word boundaries."""
    text_ids, characters = map_characters(
        [f" {text} " for text in texts], _normalise_char
    )
    is_space = characters == _SPACE
    keep_mask = np.append(
        True, ~(is_space[1:] & is_space[:-1]) | (text_ids[1:] != text_ids[:-1])
    )
    text_ids = text_ids[keep_mask] << _FEATURE_BITS
    characters = characters[keep_mask]
    packed_keys = []
    hashes = np.zeros(len(characters) + 1, np.uint32)
    for offset in range(LONGEST_NGRAM):
        hashes = (hashes[:-1] + characters[offset:]) * np.uint32(0x9E3779B1)
        in_same_text = text_ids[: len(hashes)] == text_ids[offset:]
        packed_keys.append(
            (text_ids[offset:] | hashes >> (32 - _FEATURE_BITS))[in_same_text]
        )
    unique_keys, counts = unique_counts(np.concatenate(packed_keys))
    unique_keys = unique_keys.astype(np.intp)
    return unique_keys >> _FEATURE_BITS, unique_keys & (_NUM_FEATURES - 1), counts


def _tf_idf(
    texts: Sequence[str], idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, feature, weight) arrays, with sublinear TF and L2 normalisation."""
    text_ids, features, counts = _count_ngrams(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    norms = np.sqrt(np.bincount(text_ids, values**2)).astype(np.float32)
    return text_ids, features, values / norms[text_ids]


def _compute_idf(df: DataFrame, n_docs: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_FEATURES, np.int64)
        for batch in batches:
            for text_slice in slices(batch["text"]):
                _, features, _ = _count_ngrams(batch["text"][text_slice].to_pylist())
                counts += np.bincount(features, minlength=_NUM_FEATURES)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts = df.select("text").mapInArrow(
        count_doc_freqs, "feature long, texts long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.zeros(_NUM_FEATURES)
    doc_freqs[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (np.log((1 + n_docs) / (1 + doc_freqs)) + 1).astype(np.float32)


def _sample(df: DataFrame, lang_counts: dict[str, int], limit: int) -> DataFrame:
    """Sample up to `limit` distinct rows, stratified by language. `draw` is the sampling hash."""
    quota = max(limit // len(lang_counts), 1)
    rates = dictionary(
        {lang: quota / count for lang, count in lang_counts.items()}, "double"
    )
    hashed = df.withColumn("draw", F.shiftrightunsigned(F.xxhash64("text", "lang"), 11))
    sampled = hashed.filter(F.col("draw") < rates(F.col("lang")) * 2.0**53).distinct()
    return sampled.orderBy(F.xxhash64("draw")).limit(limit)


def _vectorise_sample(sample: DataFrame, idf: np.ndarray) -> pa.Table:
    """Return two `vector` rows per document, full text then excerpt, in a deterministic order.

    Using two columns instead would start a second Python worker per task, which stays in memory.
    """

    def vectorise(texts: pa.Array) -> pa.Array:
        text_ids, features, values = _tf_idf(texts.to_pylist(), idf)
        offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        packed_features = pack_binary(features.astype(np.int32), offsets)
        return to_struct_array(
            features=packed_features, values=pack_binary(values, offsets)
        )

    vector_udf = make_text_udf(vectorise, "features binary, values binary")
    excerpt_size = F.lit(list(_EXCERPT_SIZES))[
        (F.col("draw") % len(_EXCERPT_SIZES)).cast("int")
    ]
    start = (
        F.pmod(F.hash("draw"), F.greatest(F.length("text") - excerpt_size, F.lit(1)))
        + 1
    )
    variants = F.array("text", F.substring("text", start, excerpt_size))
    repartitioned = sample.repartition(
        sample.sparkSession.sparkContext.defaultParallelism
    )
    return (
        repartitioned.select(
            "draw", "lang", F.posexplode(variants).alias("form", "text")
        )
        .select(
            F.xxhash64("draw").alias("order"),
            "form",
            "lang",
            vector_udf("text").alias("vector"),
        )
        .toArrow()
        .sort_by([(key, "ascending") for key in ("order", "lang", "form")])
    )


def _to_examples(vectors: pa.ChunkedArray) -> list[Example]:
    (features, offsets), (values, _) = map(
        unpack, vectors.flatten(), (np.int32, np.float32)
    )
    return [
        (features[span], values[span]) for span in map(slice, offsets[:-1], offsets[1:])
    ]
