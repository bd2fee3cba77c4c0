"""Quality filtering by tokeniser fertility: reject outlier texts under public vocabularies.

Each vocabulary yields three metrics: characters per token, the fraction of byte-fallback tokens,
and token entropy in bits. Typical values depend on a text's language and length, so the accepted
ranges (bands) are derived from the corpus itself, per language or script.
"""

import unicodedata
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from chatterloom.functions.columns import nested_literal
from chatterloom.llm.arrays import counts_to_segment_ids, segment_sums, unique_counts
from chatterloom.llm.tasks import (
    make_text_udf,
    cache_per_worker,
    checkpoint_to_storage,
    to_struct_array,
    text_or_empty,
)
from chatterloom.llm.vocabularies import (
    CachedPieceEncoder,
    build_bpe_encoder,
    read_ranks,
)
from chatterloom.llm.words import (
    WordBatch,
    map_characters,
    build_duplicate_checker,
    ngram_fingerprints,
)
from chatterloom.operators.joins import join_lookup

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_FERTILITY_METRICS = ("chars_per_token", "fallback_share", "entropy")

# A word encoder and a mask, indexed by token id, that marks byte-fallback tokens.
FertilityEncoder = tuple[CachedPieceEncoder, np.ndarray]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and settings for the outlier bands.

    Texts are compared with those of the same language and size class that pass the base rules.
    A band spans the lower to the upper quartile, extended at both ends by `fence` times the
    interquartile range or by the metric's `margin`, whichever is larger. If the language is missing
    or has fewer than `min_peers` such texts, the comparison falls back to texts of the same script.
    If that group is also too small, only the base rules apply.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    size_classes: Sequence[int] = (128, 512)
    fence: float = 3.0
    margin: Mapping[str, float] = field(
        default_factory=lambda: {
            "chars_per_token": 0.15,
            "fallback_share": 0.05,
            "entropy": 0.35,
        }
    )
    min_peers: int = 20


def evaluate_quality(
    documents: DataFrame,
    vocabularies: Sequence[Path | str],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Evaluate each row's quality using `.model` (SentencePiece) or `.tiktoken` vocabularies.

    The result has `doc_id`, the base counts, `base_failed`, `kept`, the dominant `script`, the
    `fertility` per vocabulary, and the band `violations`. The `lang` column is used if present, and
    other columns are ignored. A null or empty text has zero counts and fails the base rules.
    Duplicate rows and rows with a null id are evaluated normally. Band bounds are inclusive.
    """
    lang = F.col("lang") if "lang" in documents.columns else F.lit(None)
    metrics_udf = _make_metrics_udf(documents, [Path(path) for path in vocabularies])
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    size_flags = ((F.col("n_words") >= size).cast("int") for size in rules.size_classes)
    metrics_df = checkpoint_to_storage(
        documents.select(
            "doc_id",
            lang.cast("string").alias("lang"),
            F.inline(F.array(metrics_udf(text_or_empty()))),
        )
        .withColumn("base_failed", (F.col("n_words") < rules.min_words) | is_repetitive)
        .withColumn("size_class", sum(size_flags, F.lit(0)))
    )
    with_bands = metrics_df
    for group_column in ("lang", "script"):
        with_bands = join_lookup(
            with_bands,
            _bands(metrics_df, group_column, rules),
            [group_column, "size_class"],
            "left",
        )
    bands = F.coalesce("lang_bands", "script_bands")

    def is_outlier(metric: Column) -> Column:
        band = F.try_element_at(bands, metric["name"])
        return ~metric["value"].between(band["low"], band["high"])

    with_violations = with_bands.withColumn(
        "violations", F.filter(_rounded_metrics(), is_outlier)["name"]
    )
    is_kept = ~F.col("base_failed") & (F.size("violations") == 0)
    return with_violations.select(
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        is_kept.alias("kept"),
        "script",
        "fertility",
        "violations",
    )


def _rounded_metrics() -> Column:
    """Return each vocabulary's metrics, rounded to two decimals to limit cardinality per group."""

    def to_metric_structs(fertility: Column) -> Column:
        return F.array(
            [
                F.struct(
                    F.concat_ws(":", fertility["vocabulary"], F.lit(metric)).alias(
                        "name"
                    ),
                    F.lit(metric).alias("measure"),
                    F.round(fertility[metric], 2).alias("value"),
                )
                for metric in _FERTILITY_METRICS
            ]
        )

    return F.flatten(F.transform("fertility", to_metric_structs))


def _bands(metrics_df: DataFrame, group_column: str, rules: QualityRules) -> DataFrame:
    """Compute bands from exact quartiles for each group with enough texts passing the base rules."""
    group_keys = [group_column, "size_class"]
    quartiles = (
        metrics_df.filter(~F.col("base_failed") & F.col(group_column).isNotNull())
        .select(*group_keys, F.inline(_rounded_metrics()))
        .groupBy(*group_keys, "name", "measure", "value")
        .count()
        .groupBy(*group_keys, "name", "measure")
        .agg(
            F.percentile("value", [0.25, 0.75], F.col("count")).alias("quartiles"),
            F.sum("count").alias("texts"),
        )
        .filter(F.col("texts") >= rules.min_peers)
    )
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    margin = nested_literal(dict(rules.margin), "map<string, double>")[F.col("measure")]
    tolerance = F.greatest(rules.fence * (q3 - q1), margin)
    band = F.struct((q1 - tolerance).alias("low"), (q3 + tolerance).alias("high"))
    bands_by_name = F.map_from_entries(F.collect_list(F.struct("name", band)))
    return quartiles.groupBy(*group_keys).agg(
        bands_by_name.alias(f"{group_column}_bands")
    )


def _make_metrics_udf(
    documents: DataFrame, vocab_paths: Sequence[Path]
) -> Callable[[Column], Column]:
    encoder_factories = {
        path.name: (
            partial(_build_sentencepiece_encoder, path.read_bytes())
            if path.suffix == ".model"
            else partial(_build_byte_bpe_encoder, read_ranks(path))
        )
        for path in vocab_paths
    }
    get_encoders = cache_per_worker(
        documents.sparkSession,
        lambda: {name: factory() for name, factory in encoder_factories.items()},
    )

    def compute_metrics(texts: pa.Array) -> pa.Array:
        words = WordBatch.of(texts)
        counts = _compute_base_counts(texts, words)
        metrics_by_vocabulary = [
            to_struct_array(
                vocabulary=[name] * len(texts),
                **_compute_fertility(words, counts["word_chars"], encoder),
            )
            for name, encoder in get_encoders().items()
        ]
        doc_major_indices = (
            np.arange(len(encoder_factories) * len(texts))
            .reshape(len(encoder_factories), -1)
            .T.ravel()
        )
        fertility = pa.concat_arrays(metrics_by_vocabulary).take(doc_major_indices)
        return to_struct_array(
            **counts,
            script=_detect_dominant_scripts(texts.to_pylist()),
            fertility=pa.FixedSizeListArray.from_arrays(
                fertility, len(encoder_factories)
            ),
        )

    count_fields = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    metric_fields = ", ".join(f"{name}: double" for name in _FERTILITY_METRICS)
    fertility_type = f"array<struct<vocabulary: string, {metric_fields}>>"
    return make_text_udf(
        compute_metrics, f"{count_fields}, script string, fertility {fertility_type}"
    )


def _build_sentencepiece_encoder(model: bytes) -> FertilityEncoder:
    processor = SentencePieceProcessor(model_proto=model)
    is_byte = np.array(
        [processor.is_byte(token_id) for token_id in range(len(processor))]
    )
    return (
        CachedPieceEncoder(lambda words: processor.encode(words, num_threads=1)),
        is_byte,
    )


def _build_byte_bpe_encoder(ranks: dict[bytes, int]) -> FertilityEncoder:
    encode = build_bpe_encoder(ranks)
    is_byte = np.zeros(max(ranks.values()) + 1, bool)
    for token, rank in ranks.items():
        is_byte[rank] = token.decode(errors="ignore").encode() != token
    return (
        CachedPieceEncoder(lambda words: encode([f" {word}" for word in words])),
        is_byte,
    )


def _compute_fertility(
    words: WordBatch, char_counts: np.ndarray, encoder: FertilityEncoder
) -> dict[str, np.ndarray]:
    encode, is_byte = encoder
    ids, offsets = encode(words.values, words.offsets)
    token_counts = np.maximum(np.diff(offsets), 1)
    doc_token_keys, frequencies = unique_counts(
        counts_to_segment_ids(np.diff(offsets)) << 32 | ids
    )
    doc_indices = doc_token_keys >> 32
    probs = frequencies / token_counts[doc_indices]
    return {
        "chars_per_token": char_counts / token_counts,
        "fallback_share": np.bincount(
            doc_indices, probs * is_byte[doc_token_keys & 0xFFFFFFFF], len(token_counts)
        ),
        "entropy": np.bincount(doc_indices, -probs * np.log2(probs), len(token_counts)),
    }


def _compute_base_counts(texts: pa.Array, words: WordBatch) -> dict[str, Sequence[int]]:
    doc_indices, starts = words.windows(REPEAT_WINDOW)
    ngrams = ngram_fingerprints(words.fingerprints(), REPEAT_WINDOW)[starts]
    repeat_starts = starts[
        build_duplicate_checker(doc_indices, ngrams)(doc_indices, ngrams)
    ]
    is_repeated = np.zeros(len(words.values), bool)
    is_repeated[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    text_bytes = texts.cast(pa.binary()).to_pylist()
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in text_bytes
    )
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(
            pc.utf8_length(words.values).to_numpy(), words.offsets
        ),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in text_bytes
        ],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": segment_sums(is_repeated, words.offsets),
    }


def _detect_dominant_scripts(texts: Sequence[str]) -> pa.Array:
    """Return each text's most frequent script (ties broken by name), or null if it has no letters."""
    script_ids: dict[str, int] = {}

    def get_script_id(character: str) -> int:
        if not character.isalpha():
            return 0
        script = unicodedata.name(character, "unnamed").partition(" ")[0].lower()
        return script_ids.setdefault(script, len(script_ids) + 1)

    doc_indices, scripts = map_characters(texts, get_script_id)
    names = sorted(script_ids)
    num_bins = len(script_ids) + 1
    letter_counts = np.bincount(
        doc_indices * num_bins + scripts, minlength=len(texts) * num_bins
    ).reshape(-1, num_bins)
    letter_counts[:, 0] = 0
    counts_by_name = letter_counts[:, [0, *map(script_ids.get, names)]]
    return pa.array([None, *names], pa.string()).take(counts_by_name.argmax(axis=1))
