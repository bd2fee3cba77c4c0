"""Plans for feature store loading, lookups and full-text search."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterloom.functions.labels import NEGATIVE, POSITIVE
from chatterloom.jobs import features, serving
from chatterloom.operators import search
from chatterloom.operators.boolean_search import find_posts
from chatterloom.operators.features import with_sentiment
from chatterloom.operators.joins import union_all
from chatterloom.operators.trends import days_before
from chatterloom.plans.inputs import Inputs
from chatterloom.session import run_concurrently
from chatterloom.sources.scratch import stage_to_parquet

SAVED_SEARCHES = (
    "NIM",
    "clean_text:verbalux NOT keyword:verbalux",
    'platform:image AND (pric* OR "cash flow")',
    "scam OR broken AND keyword:outreach NOT today",
    'clean_text:("task rob"* OR Café) NOT (good OR great)',
    'video AND erv AND rank* NOT "not good" NOT audit',
)


def load_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart, load the feature store and summarise it per platform and keyword."""
    inputs = Inputs(spark, data_dir)
    with inputs.release() as release:
        features.build_mart(release, inputs.read("posts"), inputs.lists)
        serving.load_store(release)
    index = release.read(serving.FULLTEXT_INDEX)
    postings = search.explode_postings(index.filter(F.col("field") == "clean_text"))
    return (
        union_all([release.read(serving.POST_FEATURES), postings])
        .groupBy("platform", "keyword")
        .agg(
            F.count("post_id").alias("posts"),
            F.min("published_date").alias("first_date"),
            F.max("published_date").alias("last_date"),
            F.count_if(F.col("sentiment_label") == POSITIVE).alias("positive_posts"),
            F.count_if(F.col("engagement_tier") == "high").alias("high_tier_posts"),
            F.count("field").alias("index_entries"),
        )
    )


def lookup_platform_keyword(
    spark: SparkSession, data_dir: str, platform: str = "video", keyword: str = "NIM"
) -> DataFrame:
    """Write all posts to the feature store, then look them up by platform and keyword."""
    inputs = Inputs(spark, data_dir)
    enriched = inputs.with_engagement(inputs.scored_posts()).drop(
        "content", "cased_text", "hits"
    )
    with inputs.release() as release:
        stored = serving.store_features(release, stage_to_parquet(enriched))
    return search.lookup_posts(stored, platform=platform, keyword=keyword).select(
        "row_id",
        "author",
        "published_date",
        "clean_text",
        "sentiment_label",
        "engagement_pct",
    )


def lookup_by_facets(
    spark: SparkSession,
    data_dir: str,
    label: str = NEGATIVE,
    tier: str = "high",
    days: int = 28,
) -> DataFrame:
    """Look up recent posts by sentiment label and engagement tier (default: negative and high).

    The tier and date filters are applied first so that only matching posts are scored.
    """
    inputs = Inputs(spark, data_dir)
    start_date = days_before(inputs.latest_day(), days)
    ranked = inputs.with_engagement(inputs.spread_posts())
    candidates = search.lookup_posts(ranked, start_date, engagement_tier=tier)
    post_columns = [
        "row_id",
        "platform",
        "keyword",
        "author",
        "published_date",
        "engagement_score",
    ]
    matches = search.lookup_posts(
        with_sentiment(candidates, inputs.lists), sentiment_label=label
    )
    return matches.select(*post_columns, "sentiment_score")


def fulltext_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the inverted index over each post's clean text, keyword and platform."""
    index = _build_stored_index(Inputs(spark, data_dir))
    return search.explode_postings(index).select(
        "field", "token", "row_id", "positions"
    )


def fulltext_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the stored index for whole-word matches of each tracked keyword in the post text."""
    inputs = Inputs(spark, data_dir)
    return search.search(_build_stored_index(inputs), _read_tracked_phrases(inputs))


def fulltext_boolean_search(
    spark: SparkSession, data_dir: str, searches: Sequence[str] = SAVED_SEARCHES
) -> DataFrame:
    """Run each boolean search on the stored index and tag matches with a 1-based search number."""
    index = _build_stored_index(Inputs(spark, data_dir))
    results = run_concurrently(
        spark, [partial(find_posts, index, expression) for expression in searches]
    )
    return union_all(
        posts.select(F.lit(search_no).alias("search_no"), "*")
        for search_no, posts in enumerate(results, start=1)
    )


def match_vs_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare token and substring match counts for each tracked keyword."""
    inputs = Inputs(spark, data_dir)
    return search.compare_match_methods(inputs.texts(), _read_tracked_phrases(inputs))


def _build_stored_index(inputs: Inputs) -> DataFrame:
    with inputs.release() as release:
        return serving.store_index(release, inputs.texts())


def _read_tracked_phrases(inputs: Inputs) -> DataFrame:
    return inputs.read("tracked_keywords").select(
        F.col("keyword").alias("search_phrase")
    )
