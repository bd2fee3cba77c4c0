"""Tag posts that have no search term by matching tracked keywords against their text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterloom.functions.columns import LookUp, let, with_columns_evaluated_once
from chatterloom.functions.text import WORD_CHARACTER
from chatterloom.operators.joins import with_word_list
from chatterloom.operators.phrases import with_matched_phrases

INLINE_KEYWORDS = 100

# Avoid lookbehind: in Java it sees only half of the surrogate pair of a non-BMP letter.
_WHOLE_WORD_PATTERN = f"(?:^|[^{WORD_CHARACTER}])%s(?!{WORD_CHARACTER})"


def with_keyword(posts: DataFrame, text: str, tracked_keywords: DataFrame) -> DataFrame:
    """Add `keyword`: the first tracked keyword, by priority, with a whole-word match in the text.

    Matching is case-insensitive. A small keyword list is checked inline for each row. With a large
    list, only the keywords that occur as substrings of the text are checked.
    """
    phrase = F.lower("keyword")
    escaped_phrase = F.regexp_replace(phrase, r"\p{Punct}", r"\\$0")
    keywords = tracked_keywords.select(
        "priority",
        "keyword",
        phrase.alias("phrase"),
        F.format_string(_WHOLE_WORD_PATTERN, escaped_phrase).alias("pattern"),
    )
    keyword_rows = keywords.orderBy("priority", "keyword").head(INLINE_KEYWORDS + 1)
    if len(keyword_rows) > INLINE_KEYWORDS:
        return _with_keyword_from_large_list(posts, F.lower(text), keywords)

    def find_first_match(lower_text: Column) -> Column:
        match_exprs = (
            F.when(
                lower_text.contains(row.phrase) & lower_text.rlike(row.pattern),
                row.keyword,
            )
            for row in keyword_rows
        )
        return F.coalesce(*match_exprs, F.lit(None).cast("string"))

    return with_columns_evaluated_once(
        posts, keyword=let(F.lower(text), find_first_match)
    )


def _with_keyword_from_large_list(
    posts: DataFrame, lower_text: Column, keywords: DataFrame
) -> DataFrame:
    top_priority_entry = F.min(F.struct("priority", "keyword", "pattern")).alias(
        "entry"
    )
    entries_by_phrase = keywords.groupBy(F.col("phrase").alias("word")).agg(
        top_priority_entry
    )

    def select_keyword(lookup_entry: LookUp) -> dict[str, Column]:
        candidates = F.transform("_contained", lambda phrase: lookup_entry(phrase))
        matches = F.filter(
            candidates, lambda entry: F.regexp_like(lower_text, entry["pattern"])
        )
        return {"keyword": F.array_min(matches)["keyword"]}

    posts_with_phrases = with_matched_phrases(
        posts, "_contained", lower_text, keywords.select("phrase")
    )
    return with_word_list(
        posts_with_phrases, entries_by_phrase, F.col("_contained"), select_keyword
    ).drop("_contained")
