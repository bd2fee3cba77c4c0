"""Unicode-aware trimming and cleaning of social media text."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatterloom.functions.columns import let

# The code points with the Unicode property White_Space.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

# Java regex patterns for whitespace, word characters, links, mentions and hashtag signs.
SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"
WORD_CHARACTER = r"[\p{L}\p{N}_]"
LINK = rf"(?:https?://|www\.){NON_SPACE}+"
LINK_MARKS = ("://", "www.")
MENTION = rf"@{WORD_CHARACTER}+"
HASHTAG_SIGN = rf"#(?={WORD_CHARACTER})"


def trim(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_non_blank(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character, or null for null input."""
    return F.ltrim(text, F.lit(WHITE_SPACE)) != ""


def strip_tags(text: Column) -> Column:
    """Remove markup tags without inserting a space, then trim.

    The second regex alternative preserves an unclosed trailing tag in a single match, so that
    text with many unmatched '<' characters is not rescanned from each of them.
    """
    return trim(F.regexp_replace(text, r"<[^>]++>|(<[^>]*+\z)", "$1"))


def collapse_space(text: Column) -> Column:
    """Collapse each run of whitespace to one space, then trim. Single spaces are not rewritten."""
    return F.trim(F.regexp_replace(text, rf"{SPACE}(?:{SPACE}+|(?<! ))", " "))


def scrub_social(text: Column) -> Column:
    """Remove links, mentions and hashtag signs, and normalize whitespace. Case is preserved."""
    text = _replace_if_contains(text, LINK_MARKS, LINK, " ")
    text = _replace_if_contains(text, ["@"], MENTION, " ")
    return collapse_space(_replace_if_contains(text, ["#"], HASHTAG_SIGN, ""))


def contains_any(text: Column, substrings: Sequence[str]) -> Column:
    """Return whether the text contains any of `substrings`, as a cheap check before a regex."""
    return reduce(
        operator.or_, (F.contains(text, F.lit(substring)) for substring in substrings)
    )


def count_char(char: str, text: Column) -> Column:
    """Count the occurrences of an ASCII character."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char)))


def _replace_if_contains(
    text: Column, substrings: Sequence[str], pattern: str, replacement: str
) -> Column:
    def replace_matches(value: Column) -> Column:
        return F.when(
            contains_any(value, substrings),
            F.regexp_replace(value, pattern, replacement),
        ).otherwise(value)

    return let(text, replace_matches)
