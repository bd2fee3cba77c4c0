"""Reporting jobs. Each derives its tables from one shared aggregate, `counts`, for consistency."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterloom.functions.numbers import total
from chatterloom.jobs import topics
from chatterloom.operators import exploration, insights, summaries, trends
from chatterloom.operators.joins import union_all
from chatterloom.operators.tallies import get_top_values
from chatterloom.sources.csv_files import Decimals, format_report
from chatterloom.sources.scratch import checkpoint_eagerly
from chatterloom.sources.warehouse import Release

log = logging.getLogger(__name__)

VOLUME_OVER_TIME = "trends/volume_over_time"
SENTIMENT_OVER_TIME = "trends/sentiment_over_time"
KEYWORD_OVER_TIME = "trends/keyword_over_time"
TOPIC_OVER_TIME = "trends/topic_over_time"
EMERGING_TOPICS = "trends/emerging_topics"
SENTIMENT_BY_KEYWORD = "features/sentiment_by_keyword"
SENTIMENT_BY_PLATFORM = "features/sentiment_by_platform"
INSIGHTS = "insights"
HEADLINE = "dashboard/headline"

TOP_AUTHORS_LIMIT = 10


@dataclass(frozen=True)
class ReportSpec:
    """The transformation, sort order and rounding that build a CSV report from aggregated counts."""

    draw: Callable[[DataFrame], DataFrame]
    order: Sequence[str]
    decimals: Decimals = None


@dataclass(frozen=True)
class Period:
    """The date range and post count covered by the trend tables."""

    first_date: date | None
    last_date: date | None
    posts: int


_TRENDS = {
    VOLUME_OVER_TIME: ReportSpec(trends.volume_over_time, ["week", "platform"]),
    SENTIMENT_OVER_TIME: ReportSpec(
        trends.sentiment_over_time, ["platform", "week", "sentiment_label"], decimals=1
    ),
    KEYWORD_OVER_TIME: ReportSpec(trends.keyword_over_time, ["week", "keyword"]),
    TOPIC_OVER_TIME: ReportSpec(trends.topic_over_time, ["week", "dominant_topic_id"]),
    EMERGING_TOPICS: ReportSpec(
        trends.emerging_topics, ["place"], decimals={"change_pct_points": 2}
    ),
}

_SUMMARIES = {
    SENTIMENT_BY_KEYWORD: ReportSpec(
        summaries.sentiment_by_keyword,
        ["platform", "keyword", "sentiment_label"],
        decimals=1,
    ),
    "features/topic_by_keyword": ReportSpec(
        summaries.topic_by_keyword, ["keyword", "place"]
    ),
    "features/engagement_by_topic": ReportSpec(
        summaries.engagement_by_topic, ["place"], decimals=3
    ),
    "features/engagement_by_sentiment": ReportSpec(
        summaries.engagement_by_sentiment, ["sentiment_label"], decimals=3
    ),
    SENTIMENT_BY_PLATFORM: ReportSpec(
        summaries.sentiment_by_platform, ["platform", "sentiment_label"]
    ),
}


def publish_trends(
    release: Release, counts: DataFrame, weeks: int = trends.TREND_WEEKS
) -> Period:
    """Write the five weekly trend tables, all for the same period."""
    period_df = trends.filter_trend_period(counts, weeks)
    _publish(release, _TRENDS, period_df)
    stats = period_df.agg(
        F.min("published_date"), F.max("published_date"), total("posts")
    ).first()
    log.info("The trends run from %s to %s and cover %d posts", *stats)
    return Period(*stats)


def publish_summaries(release: Release, counts: DataFrame) -> None:
    """Write the five marketing summaries of sentiment, topics and engagement."""
    _publish(release, _SUMMARIES, counts)


def publish_insights(
    release: Release, counts: DataFrame, gold_ranking: DataFrame | None = None
) -> DataFrame:
    """Overwrite and return the insights table, including trend and model insights if available."""
    model_insights_df = insights.model_facts(
        counts,
        emerging_topics=release.read_if_present(EMERGING_TOPICS),
        gold_ranking=gold_ranking,
        topic_evaluation=release.read_if_present(topics.EVALUATION),
    )
    insights_df = union_all([insights.post_facts(counts), model_insights_df])
    return release.replace(INSIGHTS, format_report(insights_df, ["section", "name"]))


def publish_dashboard(
    release: Release, counts: DataFrame, weeks: int = trends.TREND_WEEKS
) -> None:
    """Write the KPI row and the source table for each dashboard panel."""
    matrix_df = summaries.sentiment_matrix(counts, "platform")
    volume_df = trends.volume_over_time(trends.filter_trend_period(counts, weeks))
    keywords_df = get_top_values(counts, "keyword", insights.DASHBOARD_KEYWORDS)
    release.export_all(
        {
            HEADLINE: insights.build_dashboard_kpis(counts, weeks),
            "dashboard/platform_sentiment_matrix": format_report(
                matrix_df, ["platform"]
            ),
            "dashboard/category_movers": format_report(
                trends.category_movers(counts, weeks), ["slot"]
            ),
            "dashboard/volume_over_time": format_report(
                volume_df, ["week", "platform"]
            ),
            "dashboard/top_keywords": format_report(
                keywords_df, [F.desc("posts"), "keyword"]
            ),
        }
    )


def publish_exploration(
    release: Release, posts: DataFrame, eda_pool: DataFrame
) -> DataFrame:
    """Write the EDA tables for both pools and return the unrounded platform summary."""
    scores_df = checkpoint_eagerly(
        exploration.aggregate_scores(union_all([posts, eda_pool]))
    )
    summary_df = exploration.platform_summary(scores_df)
    by_keyword_df = format_report(
        exploration.engagement_by_keyword(scores_df),
        ["platform", "volume_place"],
        decimals=2,
    )
    top_authors_df = exploration.top_authors(
        posts, F.col("engagement_score"), TOP_AUTHORS_LIMIT
    )
    release.export_all(
        {
            "eda/platform_summary": format_report(summary_df, ["platform"], decimals=2),
            "eda/keyword_distribution": by_keyword_df.select(
                "platform", "keyword", "records"
            ),
            "eda/engagement_by_keyword": by_keyword_df,
            "eda/top_authors": format_report(top_authors_df, ["place"]),
        }
    )
    return summary_df


def _publish(
    release: Release, specs: Mapping[str, ReportSpec], counts: DataFrame
) -> None:
    tables = {
        name: format_report(spec.draw(counts), spec.order, spec.decimals)
        for name, spec in specs.items()
    }
    release.export_all(tables)
