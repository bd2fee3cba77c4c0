"""Extended rule-based sentiment scoring: the production score plus expression-level rules.

Idioms, emoticons, emoji and special negations are matched as single tokens with their own lookup
entries, so the standard boost and negation rules apply to them. The rules follow Hutto and
Gilbert's VADER paper on rule-based sentiment in social media (ICWSM 2014).
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterloom.functions.columns import let
from chatterloom.functions.text import count_char
from chatterloom.functions.tokens import SENTIMENT_TOKEN
from chatterloom.operators import sentiment
from chatterloom.operators.joins import union_all
from chatterloom.sources.tables import create_small_table

# Default valences on the lexicon's scale of -4 to 4. User-supplied lists extend and override them.
IDIOMS = {
    "the bomb": 3.0,
    "to die for": 3.0,
    "over the moon": 3.0,
    "game changer": 2.5,
    "on point": 1.8,
    "cut the mustard": 2.0,
    "yeah right": -2.0,
    "kiss of death": -1.5,
    "rip off": -2.5,
    "let down": -1.8,
    "waste of time": -2.5,
}
EMOTICONS = {
    ":)": 2.0,
    ":-)": 2.0,
    ":d": 2.5,
    ":-d": 2.5,
    ";)": 1.0,
    ";-)": 1.0,
    ":p": 1.0,
    "<3": 2.5,
    ":(": -2.0,
    ":-(": -2.0,
    ":'(": -2.5,
    ":/": -1.0,
    "</3": -2.5,
}
EMOJI = {
    "\N{GRINNING FACE}": 2.0,
    "\N{SMILING FACE WITH SMILING EYES}": 2.0,
    "\N{FACE WITH TEARS OF JOY}": 1.8,
    "\N{SMILING FACE WITH HEART-SHAPED EYES}": 3.0,
    "\N{HEAVY BLACK HEART}": 3.0,
    "\N{THUMBS UP SIGN}": 1.8,
    "\N{CLAPPING HANDS SIGN}": 1.8,
    "\N{PARTY POPPER}": 2.0,
    "\N{PERSON WITH FOLDED HANDS}": 1.2,
    "\N{FIRE}": 1.5,
    "\N{SPARKLES}": 1.2,
    "\N{ROCKET}": 1.2,
    "\N{THUMBS DOWN SIGN}": -1.8,
    "\N{DISAPPOINTED FACE}": -2.0,
    "\N{CRYING FACE}": -2.0,
    "\N{ANGRY FACE}": -2.5,
    "\N{POUTING FACE}": -3.0,
    "\N{NAUSEATED FACE}": -2.5,
    "\N{BROKEN HEART}": -2.5,
}

# Phrases that dampen the valence of the following words.
BOOSTS = {"kind of": -0.293, "sort of": -0.293}

# Negation special cases. Only "least" negates; the rest amplify the valence or leave it unchanged.
FACTORS = {
    "never so": 1.25,
    "never this": 1.25,
    "without doubt": 1.0,
    "without a doubt": 1.0,
    "no doubt": 1.0,
    "not only": 1.0,
    "at least": 1.0,
    "very least": 1.0,
    "least": sentiment.NEGATION_FACTOR,
}

# Tokens after the first contrast word are weighted more heavily than those before it.
CONTRAST_WORDS = ("but", "however")
BEFORE_CONTRAST, AFTER_CONTRAST = 0.5, 1.5

# Two or three question marks add `QUESTION_EMPHASIS` each; four or more add the maximum.
QUESTION_EMPHASIS = 0.18
MAX_QUESTION_EMPHASIS = 0.96

# Capped because all terms except single words form one regex, tried at the start of every token.
MAX_EXPRESSIONS = 20_000

_WORD_PATTERN = rf"^{SENTIMENT_TOKEN}\z"
_PHRASE_PATTERN = rf"^{SENTIMENT_TOKEN}(?:[ -]{SENTIMENT_TOKEN})*\z"


def with_extended_compound_score(
    texts: DataFrame,
    lexicon: DataFrame,
    text_column: str = "cased_text",
    expressions: DataFrame | None = None,
) -> DataFrame:
    """Add `hits` and `compound`, which match the production values when no extended rule applies.

    Idioms, emoticons and emoji come from the lexicon, `expressions` (term, kind, valence) and the
    built-in lists, in that order of precedence. The longest match is used. An expression with
    valence 0, such as 'good morning', only prevents its words from being scored individually.
    All-caps emphasis applies to words and idioms, but not to emoticons or emoji.
    """
    entries = _build_extended_lookup(lexicon, expressions)
    cased_text = F.col(text_column)
    expression_rows = (
        entries.filter(~F.col("word").rlike(_WORD_PATTERN))
        .select("word")
        .head(MAX_EXPRESSIONS + 1)
    )
    if len(expression_rows) > MAX_EXPRESSIONS:
        raise ValueError(
            f"The lists have over {MAX_EXPRESSIONS} idioms, emoticons and emoji."
        )
    pattern = _token_pattern(term for (term,) in expression_rows if term.strip())
    emphasis = sentiment.exclamation_emphasis(cased_text) + _question_emphasis(
        cased_text
    )
    return sentiment.with_rule_score(
        texts, entries, cased_text, emphasis, pattern, _apply_contrast_weights
    )


def _token_pattern(expressions: Iterable[str]) -> str:
    """Build a tokeniser regex that tries expressions, longest first, before ordinary words.

    Expressions containing a letter or digit can't match inside a word, e.g. '<3' in 'x<3'.
    """
    word_char = SENTIMENT_TOKEN.removesuffix("+")

    def build_suffix_pattern(term: str) -> str:
        left_boundary = f"(?<!{word_char}.)" if re.search(r"\w", term) else ""
        right_boundary = f"(?!{word_char})" if re.search(r"\w$", term) else ""
        url_guard = f"(?!/|{word_char})" if term.endswith("/") else ""
        return f"{left_boundary}{re.escape(term[1:])}{right_boundary}{url_guard}"

    suffixes_by_prefix: dict[str, list[str]] = {}
    for term in sorted(
        expressions, key=lambda expression: (-len(expression), expression)
    ):
        suffixes_by_prefix.setdefault(term[0], []).append(build_suffix_pattern(term))
    alternatives = (
        f"{re.escape(prefix)}(?:{'|'.join(suffixes)})"
        for prefix, suffixes in suffixes_by_prefix.items()
    )
    return f"(?iu:{'|'.join(alternatives)})|{SENTIMENT_TOKEN}"


def _build_extended_lookup(
    lexicon: DataFrame, expressions: DataFrame | None
) -> DataFrame:
    valences = {**IDIOMS, **EMOTICONS, **EMOJI}
    built_in = create_small_table(
        lexicon.sparkSession,
        [
            (word, valences.get(word), BOOSTS.get(word), FACTORS.get(word))
            for word in {**valences, **BOOSTS, **FACTORS}
        ],
        "word string, valence double, boost double, factor double",
    )
    sources = [sentiment.build_rule_lookup(lexicon).select("word", "entry.*"), built_in]
    if expressions is not None:
        projection = (
            "term AS word",
            "nullif(valence, 0) AS valence",
            "kind = 'idiom' AS can_shout",
        )
        sources.insert(1, expressions.selectExpr(*projection))
    allows_caps_emphasis = F.coalesce("can_shout", F.lit(True)) & F.col("word").rlike(
        _PHRASE_PATTERN
    )
    entry = F.struct(
        "valence", "boost", "factor", allows_caps_emphasis.alias("can_shout")
    )
    return (
        union_all(
            source.withColumn("rank", F.lit(rank))
            for rank, source in enumerate(sources)
        )
        .groupBy("word")
        .agg(F.min_by(entry, "rank").alias("entry"))
    )


def _apply_contrast_weights(tokens: Column, values: Column) -> Column:
    is_contrast = F.transform(
        tokens, lambda token: F.lower(token).isin(*CONTRAST_WORDS)
    )

    def reweight_valences(contrast_position: Column) -> Column:
        def apply_weight(value: Column, index: Column) -> Column:
            return value * F.when(index < contrast_position, BEFORE_CONTRAST).otherwise(
                AFTER_CONTRAST
            )

        return F.when(
            contrast_position > 0, F.transform(values, apply_weight)
        ).otherwise(values)

    return let(F.array_position(is_contrast, True), reweight_valences)


def _question_emphasis(text: Column) -> Column:
    def compute_emphasis(mark_count: Column) -> Column:
        return (
            F.when(mark_count > 3, MAX_QUESTION_EMPHASIS)
            .when(mark_count > 1, mark_count * QUESTION_EMPHASIS)
            .otherwise(0.0)
        )

    return let(count_char("?", text), compute_emphasis)
