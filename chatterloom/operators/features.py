"""Post-level features. Except for the post id, they need no shuffle and also work on streams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterloom.functions.ascii import filter_ascii_words
from chatterloom.functions.columns import named
from chatterloom.functions.dates import calendar_features
from chatterloom.functions.structure import structure_features
from chatterloom.functions.tokens import LETTER_ASCII, SENTIMENT_ASCII
from chatterloom.operators import joins
from chatterloom.operators.language import with_language
from chatterloom.operators.ranking import with_row_number
from chatterloom.operators.sentiment import (
    BOOST_BY_DISTANCE,
    with_compound_score,
    with_polarity,
    with_sentiment_label,
)
from chatterloom.operators.text import filter_non_blank, with_modelling_text
from chatterloom.sources.tables import WordLists


def assign_post_ids(posts: DataFrame) -> DataFrame:
    """Drop blank posts and assign a consecutive 0-based `post_id` in arrival order."""
    return with_row_number(filter_non_blank(posts), "post_id", "row_id", superset=posts)


def with_text_and_language(posts: DataFrame, lists: WordLists) -> DataFrame:
    """Add the modelling text columns and the detected language."""
    return with_language(with_modelling_text(posts), lists.language_cues)


def with_sentiment(posts: DataFrame, lists: WordLists) -> DataFrame:
    """Add the modelling text columns, language, and production sentiment score and label."""
    return with_sentiment_label(
        with_compound_score(with_text_and_language(posts, lists), lists.lexicon)
    )


def with_post_features(
    posts: DataFrame, lists: WordLists, batched: bool = False
) -> DataFrame:
    """Add text, language, structure, sentiment and calendar features.

    `batched` produces the same values faster, but requires Python on the executors. Most words are
    not in any word list, so a single Arrow step filters them out of each scorer's input.
    """
    clean_text = F.col("clean_text")
    cased_text = F.col("cased_text")
    scorer_texts = {
        "_cue_words": clean_text,
        "_rule_words": cased_text,
        "_polar_words": cased_text,
    }
    if batched:
        scorer_texts |= _prefilter_scorer_texts(clean_text, cased_text, lists)
    structure_cols = structure_features(F.col("content"), batched)
    texts = with_modelling_text(posts).withColumns({**structure_cols, **scorer_texts})
    tagged = with_language(texts, lists.language_cues, "_cue_words")
    labelled = with_sentiment_label(
        with_compound_score(tagged, lists.lexicon, words=F.col("_rule_words"))
    )
    scored = with_polarity(labelled, lists.lexicon, "_polar_words")
    leading_cols = scored.drop(
        "cased_text", "hits", "polarity_hits", *scorer_texts, *structure_cols
    ).columns
    reordered = scored.select(*map(named, leading_cols), *structure_cols)
    return reordered.withColumns(calendar_features("published_date"))


def _prefilter_scorer_texts(
    clean_text: Column, cased_text: Column, lists: WordLists
) -> dict[str, Column]:
    """Return prefiltered text for each scorer whose word list is small enough to send to tasks."""
    scorer_texts = {}
    cues = lists.language_cues.select("word").head(joins.INLINE_WORDS + 1)
    if len(cues) <= joins.INLINE_WORDS:
        scorer_texts["_cue_words"] = filter_ascii_words(
            clean_text, LETTER_ASCII, (word for (word,) in cues)
        )
    lexicon = lists.lexicon.head(joins.INLINE_WORDS + 1)
    if len(lexicon) <= joins.INLINE_WORDS:
        valence_terms = (row.term for row in lexicon if row.valence is not None)
        modifier_terms = (
            row.term for row in lexicon if row.negates or row.boost is not None
        )
        polarity_terms = (row.term for row in lexicon if row.polarity is not None)
        window_size = len(BOOST_BY_DISTANCE)
        scorer_texts["_rule_words"] = filter_ascii_words(
            cased_text, SENTIMENT_ASCII, valence_terms, modifier_terms, window_size
        )
        scorer_texts["_polar_words"] = filter_ascii_words(
            cased_text, SENTIMENT_ASCII, polarity_terms
        )
    return scorer_texts
