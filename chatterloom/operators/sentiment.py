"""Lexicon-based sentiment scoring. Scores are computed per row and need no shuffle."""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterloom.functions.columns import LookUp, let, with_columns_evaluated_once
from chatterloom.functions.labels import ENGLISH, UNDETERMINED, label_from_score
from chatterloom.functions.numbers import array_sum, ratio
from chatterloom.functions.text import count_char
from chatterloom.functions.tokens import SENTIMENT_TOKEN, matches
from chatterloom.operators.joins import with_word_list

COMPOUND_MODEL, POLARITY_MODEL = LEXICON_MODELS = (
    "lexicon_compound",
    "lexicon_polarity",
)

# Rule-based scoring constants. Boosts decay with distance over the three tokens before a hit.
CAPITALS_EMPHASIS = 0.733
BOOST_BY_DISTANCE = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
EXCLAMATION_EMPHASIS = 0.292
MAX_EXCLAMATIONS = 4
NORMALISER = 15

_ZERO_TOLERANCE = 1e-9


def build_rule_lookup(lexicon: DataFrame) -> DataFrame:
    """Build the lookup from word to (valence, boost, factor, can_shout) for `with_rule_score`."""
    entry = F.struct(
        F.nullif("valence", F.lit(0.0)).alias("valence"),
        "boost",
        F.when(F.col("negates"), NEGATION_FACTOR).alias("factor"),
        F.lit(True).alias("can_shout"),
    )
    return lexicon.select(F.col("term").alias("word"), entry.alias("entry"))


def exclamation_emphasis(text: Column) -> Column:
    exclamation_count = F.least(count_char("!", text), F.lit(MAX_EXCLAMATIONS))
    return exclamation_count * EXCLAMATION_EMPHASIS


def with_rule_score(
    texts: DataFrame,
    entries: DataFrame,
    text: Column,
    emphasis: Column,
    token_pattern: str = SENTIMENT_TOKEN,
    reweight: Callable[[Column, Column], Column] | None = None,
    words: Column | None = None,
) -> DataFrame:
    """Add `hits`, the number of tokens with a valence, and `compound`, a score between -1 and 1.

    The score is the sum of context-adjusted valences, increased in magnitude by `emphasis` and then
    normalised. `reweight(tokens, valences)` can adjust the valences, which are null for non-hits.
    If given, `words` is tokenised instead of `text`; it may omit words that can't affect the score.
    """
    all_tokens = matches(text if words is None else words, token_pattern)

    def normalise_score(raw_score: Column) -> Column:
        score = let(
            raw_score + F.signum(raw_score) * emphasis,
            lambda s: s / F.sqrt(s * s + NORMALISER),
        )
        return F.when(F.abs(raw_score) >= _ZERO_TOLERANCE, score).otherwise(0.0)

    def build_valence_columns(lookup: LookUp) -> dict[str, Column]:
        def score_tokens(tokens: Column) -> Column:
            token_entries = F.transform(tokens, lambda token: lookup(F.lower(token)))
            valences = let(
                token_entries,
                lambda token_entries: _contextual_valences(text, tokens, token_entries),
            )
            return F.array_compact(reweight(tokens, valences) if reweight else valences)

        return {"_values": let(all_tokens, score_tokens)}

    with_valences = with_word_list(
        texts, entries, _lowercase_tokens(all_tokens), build_valence_columns
    )
    compound = let(array_sum(F.col("_values")), normalise_score)
    return with_columns_evaluated_once(
        with_valences, hits=F.size("_values"), compound=compound
    ).drop("_values")


def with_compound_score(
    texts: DataFrame,
    lexicon: DataFrame,
    text_column: str = "cased_text",
    words: Column | None = None,
) -> DataFrame:
    """Add `compound`, the production score, and `hits`, the number of words with a valence."""
    cased_text = F.col(text_column)
    entries = build_rule_lookup(lexicon)
    return with_rule_score(
        texts, entries, cased_text, exclamation_emphasis(cased_text), words=words
    )


def with_polarity(
    texts: DataFrame, lexicon: DataFrame, text_column: str = "cased_text"
) -> DataFrame:
    """Add the count (`polarity_hits`), mean polarity and mean subjectivity of polarity words."""
    entries = lexicon.filter(F.isnotnull("polarity")).select(
        F.col("term").alias("word"), F.struct("polarity", "subjectivity").alias("entry")
    )
    tokens = matches(F.col(text_column), SENTIMENT_TOKEN)

    def build_hit_columns(lookup: LookUp) -> dict[str, Column]:
        token_entries = F.transform(tokens, lambda token: lookup(F.lower(token)))
        return {"_hits": F.array_compact(token_entries)}

    def mean(field: str) -> Column:
        non_null_values = F.array_compact(f"_hits.{field}")
        return ratio(array_sum(non_null_values), F.size(non_null_values))

    scores = {name: mean(name) for name in ("polarity", "subjectivity")}
    with_hits = with_word_list(
        texts, entries, _lowercase_tokens(tokens), build_hit_columns
    )
    return with_hits.withColumns({"polarity_hits": F.size("_hits"), **scores}).drop(
        "_hits"
    )


def with_sentiment_label(scored: DataFrame) -> DataFrame:
    """Add sentiment label, score and model from `compound`. Non-English posts are undetermined."""
    is_english = F.col("lang") == ENGLISH
    compound = F.col("compound")
    return scored.withColumns(
        {
            "sentiment_label": F.when(is_english, label_from_score(compound)).otherwise(
                UNDETERMINED
            ),
            "sentiment_score": F.when(is_english, compound),
            "sentiment_model": F.lit(COMPOUND_MODEL),
        }
    )


def with_lexicon_predictions(
    texts: DataFrame, lexicon: DataFrame, text_column: str
) -> DataFrame:
    """Add a predicted label column for each lexicon model, regardless of the text's language."""
    scored = with_polarity(
        with_compound_score(texts, lexicon, text_column), lexicon, text_column
    )
    return scored.select(
        *texts.columns,
        label_from_score(F.col("compound")).alias(COMPOUND_MODEL),
        label_from_score(F.col("polarity")).alias(POLARITY_MODEL),
    )


def _lowercase_tokens(tokens: Column) -> Column:
    return F.transform(tokens, lambda token: F.lower(token))


def _contextual_valences(text: Column, tokens: Column, entries: Column) -> Column:
    """Return each token's context-adjusted valence, or null for tokens without a valence.

    All-caps words are emphasised unless the whole text is uppercase. Boosts from the three
    preceding tokens are added first, then the result is multiplied by those tokens' factors.
    """

    def adjust_valence(is_mixed_case: Column, entry: Column, index: Column) -> Column:
        token = F.get(tokens, index)
        valence = entry["valence"]
        preceding = [
            F.get(entries, index - offset)
            for offset in range(1, len(BOOST_BY_DISTANCE) + 1)
        ]
        has_caps_emphasis = (
            entry["can_shout"] & is_mixed_case & (F.upper(token) == token)
        )
        emphasis = sum(
            (
                F.zeroifnull(modifier["boost"]) * decay
                for modifier, decay in zip(preceding, BOOST_BY_DISTANCE)
            ),
            F.when(has_caps_emphasis, CAPITALS_EMPHASIS).otherwise(0.0),
        )
        factors = (F.coalesce(modifier["factor"], F.lit(1.0)) for modifier in preceding)
        adjusted = math.prod(factors, start=valence + F.signum(valence) * emphasis)
        return F.when(F.isnotnull(valence), adjusted)

    return let(
        F.upper(text) != text,
        lambda is_mixed_case: F.transform(
            entries, partial(adjust_valence, is_mixed_case)
        ),
    )
