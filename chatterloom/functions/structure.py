"""Structural features of raw text, computed before any cleaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatterloom.functions.ascii import compute_text_stats
from chatterloom.functions.numbers import ratio
from chatterloom.functions.text import (
    HASHTAG_SIGN,
    LINK,
    LINK_MARKS,
    MENTION,
    collapse_space,
    contains_any,
    count_char,
)

# The code points counted as emoji: pictographs, symbols and dingbats, game tiles, and arrows.
EMOJI = r"[\x{1F300}-\x{1FAFF}\x{2600}-\x{27BF}\x{1F000}-\x{1F0FF}\x{2190}-\x{21FF}]"


def structure_features(text: Column, batched: bool = False) -> dict[str, Column]:
    """Return ten length, tagging and emphasis features keyed by name. Lengths are in code points.

    `batched` counts words and ASCII letters in an Arrow UDF, which is faster but needs Python.
    """

    def count_matches(pattern: str, precheck: Column, column: Column = text) -> Column:
        return F.when(precheck, F.regexp_count(column, F.lit(pattern))).otherwise(0)

    if batched:
        stats = compute_text_stats(text)
        word_count = stats["words"]
        remainder = stats["others"]
        visible_count = stats["visible"] + F.length(remainder)
    else:
        stats = {"letters": 0, "capitals": 0}
        remainder = text
        normalized = collapse_space(text)
        space_count = count_char(" ", normalized)
        word_count = space_count + (normalized != "").cast("int")
        visible_count = F.length(normalized) - space_count
    letter_count = (
        F.length(F.regexp_replace(remainder, r"\P{L}+", "")) + stats["letters"]
    )
    uppercase_count = F.regexp_count(remainder, F.lit(r"\p{Lu}")) + stats["capitals"]
    return {
        "char_len": F.length(text),
        "word_count": word_count,
        "avg_word_len": ratio(visible_count, word_count),
        "hashtag_count": count_matches(HASHTAG_SIGN, contains_any(text, ["#"])),
        "mention_count": count_matches(MENTION, contains_any(text, ["@"])),
        "url_count": count_matches(LINK, contains_any(text, LINK_MARKS)),
        "emoji_count": count_matches(
            EMOJI, F.octet_length(remainder) > F.length(remainder), remainder
        ),
        "uppercase_ratio": ratio(uppercase_count, letter_count),
        "exclaim_count": count_char("!", text),
        "question_count": count_char("?", text),
    }
