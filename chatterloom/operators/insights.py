"""Facts for the key-findings summary and KPIs for the dashboard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterloom.functions.labels import POSITIVE, UNDETERMINED
from chatterloom.functions.numbers import percent, total
from chatterloom.operators import summaries, trends
from chatterloom.operators.joins import union_all
from chatterloom.operators.tallies import get_top_values, sum_posts_by, filter_has_topic

POST_SECTIONS = (
    "overview",
    "platform",
    *summaries.DISPLAY_ORDER,
    "engagement",
    "keyword",
)
SUMMARY_TOP_N = 5
DASHBOARD_KEYWORDS = 8


def post_facts(counts: DataFrame) -> DataFrame:
    """Return (section, name, fact) rows for `POST_SECTIONS`, which need no fitted model."""

    def to_date_key(date_col: Column) -> Column:
        return F.date_format(date_col, "yyyyMMdd")

    overview = counts.agg(
        total("posts").alias("posts"),
        F.count_distinct("platform").alias("platforms"),
        to_date_key(F.min("published_date")).alias("first_date"),
        to_date_key(F.max("published_date")).alias("last_date"),
    )
    pct_cols = [F.col(f"{label}_pct").alias(label) for label in summaries.DISPLAY_ORDER]
    sentiment_facts = summaries.sentiment_matrix(counts, "platform").unpivot(
        F.col("platform").alias("name"), pct_cols, "section", "fact"
    )
    avg_engagement = summaries.engagement_by_sentiment(counts)
    spread = summaries.percentile_spread(
        F.min("avg_engagement_pct"), F.max("avg_engagement_pct")
    )
    spread_stats = avg_engagement.agg(
        spread.alias("spread"), (spread < summaries.FLAT_SPREAD).alias("flat")
    )
    return union_all(
        [
            _columns_to_facts(overview, "overview"),
            _rows_to_facts(
                sum_posts_by(counts, "platform"), "platform", "platform", F.col("posts")
            ),
            sentiment_facts,
            _rows_to_facts(
                avg_engagement,
                "engagement",
                "sentiment_label",
                F.round("avg_engagement_pct", 3),
            ),
            _columns_to_facts(spread_stats.dropna(), "engagement"),
            _top_value_facts(counts, "keyword", "keyword"),
        ]
    )


def model_facts(
    counts: DataFrame,
    emerging_topics: DataFrame | None = None,
    gold_ranking: DataFrame | None = None,
    topic_evaluation: DataFrame | None = None,
) -> DataFrame:
    """Return (section, name, fact) rows for topics and models, skipping missing inputs."""
    facts = [
        _top_value_facts(filter_has_topic(counts), "topic", "dominant_topic_label")
    ]
    if emerging_topics is not None:
        change = F.col("change_pct_points")
        for trend in ("rising", "declining"):
            topics = emerging_topics.filter(trend)
            facts.append(_rows_to_facts(topics, trend, "dominant_topic_label", change))
    if gold_ranking is not None:
        production_model = gold_ranking.filter("is_production")
        facts.append(
            _rows_to_facts(
                production_model, "sentiment_model", "model", F.col("macro_f1")
            )
        )
    if topic_evaluation is not None:
        nmf_metrics = topic_evaluation.filter(F.col("model") == "nmf").select(
            "k", "umass_coherence"
        )
        facts.append(_columns_to_facts(nmf_metrics, "topic_model"))
    return union_all(facts)


def build_dashboard_kpis(
    counts: DataFrame, weeks: int = trends.TREND_WEEKS
) -> DataFrame:
    """Return a single row of dashboard KPIs. A KPI with no underlying posts is null."""

    def get_top_row(rows: DataFrame, name_col: str, metric_col: str) -> Column:
        return (
            rows.orderBy(F.desc(metric_col), name_col)
            .limit(1)
            .select(F.struct(name_col, metric_col))
            .scalar()
        )

    label = F.col("sentiment_label")
    totals = counts.agg(
        total("posts").alias("total_posts"),
        F.count_distinct("keyword").alias("categories"),
        percent(
            total("posts", label == POSITIVE), total("posts", label != UNDETERMINED)
        ).alias("positive_pct"),
    )
    keyword_trends = trends.category_trends(trends.filter_trend_period(counts, weeks))
    platform_sentiment = summaries.sentiment_matrix(counts, "platform")
    ranked_keywords = F.sort_array(
        F.collect_list(F.struct(-F.col("posts"), "keyword"))
    )["keyword"]
    kpis = totals.withColumns(
        {
            "riser": get_top_row(keyword_trends, "keyword", "change_pct_points"),
            "happiest": get_top_row(platform_sentiment, "platform", "positive_pct"),
            "largest": get_top_row(
                sum_posts_by(counts, "platform"), "platform", "posts"
            ),
            "top_keywords": get_top_values(counts, "keyword", DASHBOARD_KEYWORDS)
            .agg(ranked_keywords)
            .scalar(),
        }
    )
    return kpis.select(
        *totals.columns,
        F.col("riser.keyword").alias("fastest_riser"),
        F.col("riser.change_pct_points").alias("riser_change"),
        F.col("happiest.platform").alias("most_positive_platform"),
        F.col("happiest.positive_pct").alias("most_positive_pct"),
        F.col("largest.platform").alias("largest_platform"),
        F.col("largest.posts").alias("largest_platform_posts"),
        "top_keywords",
    )


def _rows_to_facts(
    rows: DataFrame, section: str, name_col: str, fact: Column
) -> DataFrame:
    """Convert each row to a (section, name, fact) row."""
    return rows.select(F.lit(section), name_col, fact.cast("double")).toDF(
        "section", "name", "fact"
    )


def _columns_to_facts(metrics: DataFrame, section: str) -> DataFrame:
    """Unpivot a single-row DataFrame into one fact per column."""
    metric_cols = [F.col(name).cast("double").alias(name) for name in metrics.columns]
    return _rows_to_facts(
        metrics.unpivot([], metric_cols, "name", "fact"), section, "name", F.col("fact")
    )


def _top_value_facts(counts: DataFrame, section: str, dimension: str) -> DataFrame:
    return _rows_to_facts(
        get_top_values(counts, dimension, SUMMARY_TOP_N),
        section,
        dimension,
        F.col("posts"),
    )
