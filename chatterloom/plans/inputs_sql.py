"""Shared DuckDB expressions and subqueries for the SQL versions of the named queries."""

WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
WORD_CHARS = r"\p{L}\p{N}_"
URL_PATTERN = rf"(?:https?://|www\.)[^{WHITESPACE_CHARS}]+"

NON_BLANK_POSTS = (
    f"SELECT * FROM posts WHERE regexp_matches(content, '[^{WHITESPACE_CHARS}]')"
)
LABELS = "SELECT unnest(['negative', 'neutral', 'positive']) AS label"


def replace_all(expr: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({expr}, '{pattern}', '{replacement}', 'g')"


def trim_whitespace(expr: str) -> str:
    return replace_all(expr, f"^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$", "")


def to_lowercase(expr: str) -> str:
    """Build SQL that lowercases text with Unicode's final-sigma rule, unlike DuckDB's `lower`."""
    cased = r"\p{Lu}\p{Ll}\p{Lt}"
    ignorable = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:"
    final_sigma = (
        f"([{cased}][{ignorable}]*)Σ([{ignorable}]*(?:$|[^{cased}{ignorable}]))"
    )
    return "lower(" + replace_all(expr, final_sigma, r"\1ς\2") + ")"


def strip_html_tags(expr: str) -> str:
    return trim_whitespace(replace_all(f"coalesce({expr}, '')", "<[^>]+>", ""))


def normalise_text(expr: str) -> str:
    expr = replace_all(replace_all(expr, URL_PATTERN, " "), f"@[{WORD_CHARS}]+", " ")
    return trim_whitespace(
        replace_all(
            replace_all(expr, f"#([{WORD_CHARS}])", r"\1"),
            f"[{WHITESPACE_CHARS}]+",
            " ",
        )
    )


def parse_date(expr: str) -> str:
    return rf"TRY_CAST(regexp_extract({trim_whitespace(expr)}, '^\d\d\d\d-\d\d-\d\d') AS DATE)"


def truncate_to_week(date_expr: str) -> str:
    return f"CAST(date_trunc('week', {date_expr}) AS DATE)"


def score_to_label(score: str) -> str:
    return (
        f"CASE WHEN {score} >= 0.05 THEN 'positive' WHEN {score} <= -0.05 THEN 'negative' "
        "ELSE 'neutral' END"
    )
