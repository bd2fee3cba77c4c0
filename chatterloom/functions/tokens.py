"""Text tokenizers and character n-grams."""

import codecs
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterloom.functions.text import WORD_CHARACTER

SENTIMENT_TOKEN = r"[\p{L}\p{N}_']+"
# The ASCII characters that `SENTIMENT_TOKEN` and `letter_tokens` treat as part of a token.
SENTIMENT_ASCII = string.ascii_letters + string.digits + "_'"
LETTER_ASCII = string.ascii_letters


def matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of a regex, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def letter_tokens(text: Column) -> Column:
    """Tokenize text into runs of letters for language detection."""
    return matches(text, r"\p{L}+")


def term_tokens(lower_text: Column) -> Column:
    """Tokenize text into runs of two or more word characters for the TF-IDF models."""
    return matches(lower_text, WORD_CHARACTER + "{2,}")


def search_tokens(text: Column) -> Column:
    """Tokenize text into lowercased runs of letters and numbers for the full-text index."""
    return matches(F.lower(text), r"[\p{L}\p{N}]+")


def to_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32 (four bytes per code point) to allow constant-time slicing."""
    return F.encode(text, "UTF-32")


def from_fixed_width(code_points: Column) -> Column:
    """Invert `to_fixed_width`. Prepending a byte order mark preserves one already in the text."""
    return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), code_points), "UTF-32")


def with_char_ngrams(df: DataFrame, text: Column, n: int) -> DataFrame:
    """Explode text into one row per overlapping n-gram of code points, as a fixed-width `gram`.

    A text with no n-grams produces a single row with a null `gram`.
    """
    gram_bytes = 4 * n
    last_start = F.octet_length("_code_points") - 4 * n + 1
    starts = F.when(last_start >= 1, F.sequence(F.lit(1), last_start, F.lit(4)))
    return (
        df.withColumn("_code_points", to_fixed_width(text))
        .withColumn("_start", F.explode_outer(starts))
        .select(
            *df.columns, F.substring("_code_points", "_start", gram_bytes).alias("gram")
        )
    )
