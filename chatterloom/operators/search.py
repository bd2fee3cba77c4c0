"""Storage layouts for partition pruning and data skipping, and the queries that use them.

Partitioning is coarse: posts by month and tokens by hash bucket. Files within a partition are
sorted so that Spark can use Parquet statistics to skip files, row groups and pages.
"""

import operator
from collections import defaultdict
from collections.abc import Iterator, Mapping
from datetime import date
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterloom.functions.batches import build_inverted_index
from chatterloom.functions.columns import (
    hash_bucket,
    nested_literal,
    dictionary,
    with_columns_evaluated_once,
)
from chatterloom.functions.tokens import search_tokens
from chatterloom.operators.joins import join_lookup
from chatterloom.operators.phrases import with_matched_phrases

INDEXED_FIELDS = ("clean_text", "keyword", "platform")
INDEX_PARTITION_COLUMNS = ("field", "token_bucket")
FEATURE_PARTITION_COLUMNS = ("published_month",)
# Sort keys for posts. Low-cardinality facets come first to keep runs long in every column.
FACETS = (
    "platform",
    "engagement_tier",
    "sentiment_label",
    "dominant_topic_id",
    "keyword",
    "published_date",
)
INLINE_PHRASES = 1_000
SCANNED_PHRASES = 100
INDEX_WRITE_OPTIONS = {"parquet.page.row.count.limit": 2_000}

_NUM_BUCKETS = 16
_TARGET_PAGE_COUNT = 4_000
_PAGE_ROW_BOUNDS = (16, 20_000)
_HIT_COLUMNS = ("search_phrase", "row_id", "platform")
_POSTING_LIST_SCHEMA = """
    field string, token string,
    postings array<struct<row_id: bigint, platform: string, keyword: string, positions: array<int>>>
"""


def partition_features(features: DataFrame) -> DataFrame:
    """Range-partition and sort posts for `lookup_posts`.

    Write the result partitioned by `FEATURE_PARTITION_COLUMNS`. Using `row_id` as the last range
    key keeps file sizes even when platforms or keywords are skewed.
    """
    with_month = features.withColumn(
        "published_month", F.trunc("published_date", "month")
    )
    sort_keys = {name: [F.col(name)] for name in FACETS if name in features.columns}
    if {"dominant_topic_id", "keyword"} <= sort_keys.keys():
        # Alternate the keyword sort direction by topic so that the min/max statistics of a page
        # on a topic boundary don't span the whole keyword range.
        ascending_key = F.when(F.col("dominant_topic_id") % 2 == 0, F.col("keyword"))
        sort_keys["keyword"] = [ascending_key, F.desc("keyword")]
    sort_order = [
        *FEATURE_PARTITION_COLUMNS,
        *chain.from_iterable(sort_keys.values()),
        "row_id",
    ]
    return with_month.repartitionByRange(*sort_order).sortWithinPartitions(*sort_order)


def page_options(posts: int) -> dict[str, int]:
    """Return Parquet writer options that give even small tables enough pages for data skipping."""
    min_rows, max_rows = _PAGE_ROW_BOUNDS
    return {
        "parquet.page.row.count.limit": min(
            max(posts // _TARGET_PAGE_COUNT, min_rows), max_rows
        )
    }


def lookup_posts(
    features: DataFrame,
    since: date | Column | None = None,
    until: date | Column | None = None,
    **facets: object,
) -> DataFrame:
    """Filter posts by facet values and an inclusive publication date range."""
    for name, value in facets.items():
        features = features.filter(F.col(name).eqNullSafe(value))
    for bound, compare in ((since, operator.ge), (until, operator.le)):
        if bound is not None:
            features = features.filter(compare(F.col("published_date"), bound))
            if "published_month" in features.columns:
                month = F.trunc(F.lit(bound), "month")
                features = features.filter(compare(F.col("published_month"), month))
    return features.drop(*FEATURE_PARTITION_COLUMNS)


def build_index(texts: DataFrame) -> DataFrame:
    """Build a positional inverted index, to be written partitioned by `INDEX_PARTITION_COLUMNS`.

    Each row holds up to a few hundred postings for one token; longer lists span multiple rows.
    Posting lists vary widely in size, so partitions are rebalanced by bytes rather than row count.
    A larger corpus produces more files, each sorted by token. Platform and keyword are denormalised
    into the postings so that hits don't need to be joined back to the posts.
    """
    tokens = [
        search_tokens(F.col(field)).alias(f"{field}_tokens") for field in INDEXED_FIELDS
    ]
    posting_lists = (
        texts.select("row_id", "platform", "keyword", *tokens)
        .mapInArrow(_build_posting_lists, _POSTING_LIST_SCHEMA)
        .withColumn("token_bucket", token_bucket(F.col("token")))
    )
    return posting_lists.hint(
        "rebalance", *INDEX_PARTITION_COLUMNS
    ).sortWithinPartitions(*INDEX_PARTITION_COLUMNS, "token")


def token_bucket(token: Column) -> Column:
    """Return the hash bucket that determines a token's index partition."""
    return hash_bucket(token, _NUM_BUCKETS)


def explode_postings(index: DataFrame) -> DataFrame:
    """Explode the index into one row per field, token and post."""
    return index.select("field", "token", F.inline("postings"))


def search(
    index: DataFrame, phrases: DataFrame, field: str = "clean_text"
) -> DataFrame:
    """Count exact token-sequence matches (`hits`) for each distinct `search_phrase` and post.

    For up to `INLINE_PHRASES` phrases, token predicates are pushed down so that only the relevant
    posting lists are read, and single-word queries need no shuffle. Larger sets use a join.
    """
    posting_lists = index.filter(F.col("field") == field)
    tokenised = phrases.withColumn("tokens", search_tokens(F.col("search_phrase")))
    phrase_tokens = dict(
        tokenised.select("search_phrase", "tokens").head(INLINE_PHRASES + 1)
    )
    if len(phrase_tokens) > INLINE_PHRASES:
        token_offsets = F.posexplode("tokens").alias("step", "token")
        query_tokens = tokenised.select(
            "search_phrase", F.size("tokens").alias("length"), token_offsets
        )
        return _phrase_hits(
            join_lookup(explode_postings(posting_lists), query_tokens, ["token"])
        )
    word_postings = _get_phrase_postings(
        posting_lists,
        {
            phrase: tokens
            for phrase, tokens in phrase_tokens.items()
            if len(tokens) == 1
        },
    )
    phrase_postings = _get_phrase_postings(
        posting_lists,
        {phrase: tokens for phrase, tokens in phrase_tokens.items() if len(tokens) > 1},
    )
    return word_postings.select(*_HIT_COLUMNS, F.size("positions").alias("hits")).union(
        _phrase_hits(phrase_postings)
    )


def compare_match_methods(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Count the posts matching each distinct `search_phrase` by token, by substring and by both."""

    def join_and_pad_tokens(text: Column) -> Column:
        return F.format_string(" %s ", F.array_join(search_tokens(text), " "))

    phrase = F.col("search_phrase")
    queries = phrases.select(
        "search_phrase",
        F.lower(phrase).alias("substring"),
        F.when(F.size(search_tokens(phrase)) > 0, join_and_pad_tokens(phrase)).alias(
            "spaced_phrase"
        ),
    )
    documents = with_columns_evaluated_once(
        texts.select("clean_text"), spaced_text=join_and_pad_tokens(F.col("clean_text"))
    )
    return (
        matching_pairs(documents, queries)
        .unionByName(phrases, allowMissingColumns=True)
        .groupBy("search_phrase")
        .agg(
            F.count_if("by_token").alias("token_posts"),
            F.count_if("by_substring").alias("substring_posts"),
            F.count_if(F.col("by_token") & F.col("by_substring")).alias("both_posts"),
        )
    )


def _get_phrase_postings(
    lists: DataFrame, phrases: Mapping[str, list[str]]
) -> DataFrame:
    """Return the postings for each phrase token, with the phrase and the token's offset (`step`)."""
    occurrences = defaultdict(list)
    for phrase, tokens in phrases.items():
        for offset, token in enumerate(tokens):
            occurrences[token].append(
                {"search_phrase": phrase, "length": len(tokens), "step": offset}
            )
    lookup_occurrences = dictionary(
        occurrences, "array<struct<search_phrase: string, length: int, step: int>>"
    )
    buckets = [token_bucket(F.lit(token)) for token in occurrences]
    matching_lists = lists.filter(
        F.col("token_bucket").isin(buckets) & F.col("token").isin(list(occurrences))
    )
    return explode_postings(matching_lists).select(
        "*", F.inline(lookup_occurrences(F.col("token")))
    )


def _phrase_hits(candidates: DataFrame) -> DataFrame:
    """Count phrase matches by intersecting the start positions implied by each token."""
    starts = F.transform("positions", lambda position: position - F.col("step"))
    common_starts = F.aggregate(
        "starts", F.get("starts", 0), lambda acc, x: F.array_intersect(acc, x)
    )
    return (
        candidates.groupBy(*_HIT_COLUMNS, "length")
        .agg(F.collect_list(starts).alias("starts"))
        .filter(F.size("starts") == F.col("length"))
        .select(*_HIT_COLUMNS, F.size(common_starts).alias("hits"))
        .filter(F.col("hits") > 0)
    )


def _build_posting_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        posts = batch.select(["row_id", "platform", "keyword"])
        for field in INDEXED_FIELDS:
            tokens, postings = build_inverted_index(batch[f"{field}_tokens"], posts)
            fields = pa.repeat(field, len(tokens))
            yield pa.record_batch(
                {"field": fields, "token": tokens, "postings": postings}
            )


def matching_pairs(documents: DataFrame, queries: DataFrame) -> DataFrame:
    """Return one row per document-phrase pair that matches `by_token`, `by_substring` or both.

    Short phrase lists are inlined and evaluated per row. Longer lists are matched with an
    automaton, and the matches are then joined back to their phrases.
    """
    query_rows = queries.head(SCANNED_PHRASES + 1)
    if len(query_rows) <= SCANNED_PHRASES:
        query_array = nested_literal(
            [row.asDict() for row in query_rows],
            f"array<{queries.schema.simpleString()}>",
        )
        match_results = F.transform(
            query_array,
            lambda query: F.struct(
                query["search_phrase"].alias("search_phrase"),
                F.contains("spaced_text", query["spaced_phrase"]).alias("by_token"),
                F.contains("clean_text", query["substring"]).alias("by_substring"),
            ),
        )
        hits = F.filter(
            match_results, lambda result: result["by_token"] | result["by_substring"]
        )
        return documents.select(F.inline(hits))

    with_matches = with_matched_phrases(
        documents, "whole", F.col("spaced_text"), queries.select("spaced_phrase")
    )
    with_matches = with_matched_phrases(
        with_matches, "literal", F.col("clean_text"), queries.select("substring")
    )
    matched_keys = with_matches.select(
        "whole", "literal", F.explode(F.array_union("whole", "literal")).alias("key")
    )
    query_keys = F.array_distinct(F.array("substring", "spaced_phrase"))
    pairs = join_lookup(
        matched_keys, queries.withColumn("key", F.explode(query_keys)), ["key"]
    )
    by_token = F.array_contains("whole", F.col("spaced_phrase"))
    by_substring = F.array_contains("literal", F.col("substring"))
    dedup_key = F.when(by_substring, F.col("substring")).when(
        by_token, F.col("spaced_phrase")
    )
    return pairs.filter(F.col("key") == dedup_key).select(
        "search_phrase", by_token.alias("by_token"), by_substring.alias("by_substring")
    )
