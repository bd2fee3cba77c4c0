"""Queries for per-post features, one per feature group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterloom.functions.dates import calendar_features
from chatterloom.functions.structure import structure_features
from chatterloom.jobs import language
from chatterloom.operators import engagement
from chatterloom.operators.features import assign_post_ids
from chatterloom.plans.inputs import Inputs
from chatterloom.sources.schemas import SHORT


def dense_post_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive, zero-based IDs to non-blank posts in arrival order."""
    return assign_post_ids(Inputs(spark, data_dir).read("posts")).select(
        "row_id", "post_id"
    )


def modelling_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's decoded, cleaned text: cased for sentiment, lowercased for models."""
    return Inputs(spark, data_dir).texts().select("row_id", "cased_text", "clean_text")


def text_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length, word, hashtag, mention, URL, emoji, uppercase and punctuation features."""
    features = structure_features(F.col("content"))
    return (
        Inputs(spark, data_dir)
        .spread_posts()
        .withColumns(features)
        .select("row_id", *features)
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, month, day of week and weekend flag from each post's publication date."""
    features = calendar_features("published_date")
    return (
        Inputs(spark, data_dir)
        .posts()
        .withColumns(features)
        .select("row_id", *features)
    )


def post_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each post's language from the word list. Only English posts get a sentiment label."""
    posts = Inputs(spark, data_dir).texts_with_language()
    return posts.select("row_id", "lang", "sentiment_reliable")


def language_trigram_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store a character-trigram profile for each language in the short posts."""
    inputs = Inputs(spark, data_dir)
    with inputs.release() as release:
        return language.learn_profiles(release, inputs.cleaned(SHORT))


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's most likely language and its log-likelihood, using trigram profiles."""
    inputs = Inputs(spark, data_dir)
    with inputs.release() as release:
        language.learn_profiles(release, inputs.cleaned(SHORT))
    return language.detect_post_languages(release, inputs.read_spread("posts"))


def engagement_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's clipped score, log score and percentile within its platform."""
    ranked = engagement.with_engagement(Inputs(spark, data_dir).posts(), tiers=False)
    return ranked.select("row_id", "platform", *engagement.FEATURES[:-1])


def engagement_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each post a tier: zero, below, or at or above its platform's median positive score."""
    ranked = engagement.with_engagement(Inputs(spark, data_dir).posts())
    return ranked.select("row_id", "platform", "platform_median", "engagement_tier")


def approx_engagement_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each post's per-platform percentile to within 0.01, using a compact summary."""
    estimated = engagement.with_estimated_percentile(Inputs(spark, data_dir).posts())
    return estimated.select(
        "row_id", "platform", "engagement_raw", "pct_estimate", "high_estimate"
    )
