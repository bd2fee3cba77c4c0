"""Queries for volume and raw engagement across all platforms, including short posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterloom.jobs import reports
from chatterloom.operators import exploration
from chatterloom.operators.engagement import raw_engagement
from chatterloom.operators.joins import union_all
from chatterloom.operators.keywords import with_keyword
from chatterloom.operators.pools import to_pool
from chatterloom.operators.tallies import aggregate_posts
from chatterloom.plans.inputs import MODELLED_PLATFORMS, Inputs
from chatterloom.sources.schemas import SHORT


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job and return its per-platform summary."""
    inputs = Inputs(spark, data_dir)
    with inputs.release() as release:
        return reports.publish_exploration(
            release, inputs.read("posts"), _build_eda_pool(inputs)
        )


def engagement_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and raw engagement by keyword and platform."""
    inputs = Inputs(spark, data_dir)
    combined_pools = union_all([inputs.read("posts"), _build_eda_pool(inputs)])
    return exploration.engagement_by_keyword(
        exploration.aggregate_scores(combined_pools)
    )


def keyword_platform_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's post volume pivoted by platform, with its mean engagement."""
    scores = exploration.aggregate_scores(Inputs(spark, data_dir).read("posts"))
    return exploration.keyword_platform_pivot(scores, MODELLED_PLATFORMS)


def source_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each platform's skew towards one keyword, to assess its suitability for modelling."""
    inputs = Inputs(spark, data_dir)
    keywords = inputs.read("tracked_keywords")
    short_posts = with_keyword(inputs.cleaned(SHORT), SHORT.content, keywords)
    posts = union_all(
        [
            inputs.read("posts"),
            short_posts.withColumn("platform", F.lit(SHORT.platform)),
        ]
    )
    return exploration.keyword_bias(
        aggregate_posts(posts, "platform", "keyword"), keywords
    )


def top_authors(spark: SparkSession, data_dir: str, limit: int = 12) -> DataFrame:
    """Return the top authors by total engagement."""
    return exploration.top_authors(
        Inputs(spark, data_dir).posts(), raw_engagement(), limit
    )


def _build_eda_pool(inputs: Inputs) -> DataFrame:
    return to_pool(inputs.cleaned(SHORT), SHORT, inputs.read("tracked_keywords"))
