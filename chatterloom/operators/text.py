"""Text preprocessing and tokenisation for the scorers and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterloom.functions.columns import LookUp
from chatterloom.functions.entities import decode_entities
from chatterloom.functions.text import is_non_blank, scrub_social
from chatterloom.functions.tokens import term_tokens
from chatterloom.operators.joins import with_word_list


def filter_non_blank(posts: DataFrame) -> DataFrame:
    """Keep posts whose content has at least one non-whitespace character."""
    return posts.filter(is_non_blank(F.col("content")))


def with_modelling_text(posts: DataFrame) -> DataFrame:
    """Add `cased_text`, the decoded and scrubbed content, and `clean_text`, its lowercase form.

    Sentiment scoring needs the original case to detect emphasis; the other models don't.
    """
    with_cased_text = posts.withColumn(
        "cased_text", scrub_social(decode_entities("content"))
    )
    return with_cased_text.withColumn("clean_text", F.lower("cased_text"))


def with_topic_tokens(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Tokenise `clean_text` into `tokens`, removing stop words and preserving order."""
    stop_word_entries = stop_words.select("word", F.lit(True).alias("entry")).distinct()
    tokens = term_tokens(F.col("clean_text"))

    def remove_stop_words(lookup_stop_word: LookUp) -> dict[str, Column]:
        return {
            "tokens": F.filter(tokens, lambda token: F.isnull(lookup_stop_word(token)))
        }

    return with_word_list(texts, stop_word_entries, tokens, remove_stop_words)


def with_classifier_tokens(texts: DataFrame, text_column: str) -> DataFrame:
    """Tokenise `text_column` into lowercase `tokens`, without cleaning or stop word removal."""
    return texts.withColumn("tokens", term_tokens(F.lower(text_column)))
