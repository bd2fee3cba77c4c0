"""Tests for trends, summaries and evaluation on aggregates small enough to verify by hand."""

from datetime import date, timedelta

import pytest

from chatterloom.operators import evaluation, insights, summaries, trends
from tests.support import collect_as_dict, collect_sorted_tuples

MONDAY = date(2025, 3, 3)
DEFAULTS = {
    "platform": "video",
    "keyword": "k",
    "sentiment_label": "undetermined",
    "dominant_topic_id": -1,
    "posts": 1,
    "engagement_pct_sum": 0.0,
    "engagement_high_sum": 0,
}


@pytest.fixture(scope="module")
def counts(frame):
    """Return a factory that builds post counts from (days after MONDAY, overrides) pairs."""
    schema = """
        published_date date, platform string, keyword string, sentiment_label string,
        dominant_topic_id int, posts bigint, engagement_pct_sum double, engagement_high_sum bigint
    """

    def make_counts(*rows: tuple[int | None, dict]):
        values = (
            (
                None if offset is None else MONDAY + timedelta(offset),
                *(DEFAULTS | overrides).values(),
            )
            for offset, overrides in rows
        )
        return frame(schema, *values).selectExpr(
            "*", "'T' || dominant_topic_id AS dominant_topic_label"
        )

    return make_counts


def test_trend_period_includes_start_date_and_is_computed_before_other_filters(counts):
    period_df = trends.filter_trend_period(
        counts((1, {}), (2, {}), (None, {}), (86, {"keyword": None}))
    )
    assert collect_sorted_tuples(trends.keyword_over_time(period_df)) == [
        (MONDAY, "k", 1)
    ]
    matrix = trends.volume_matrix(period_df, ["image"])
    assert collect_sorted_tuples(matrix) == [(MONDAY, 0, 1), (date(2025, 5, 26), 0, 1)]


def test_latest_day_ignores_blank_posts(frame):
    rows = [("x", MONDAY), (" ", MONDAY + timedelta(1)), ("x", None)]
    schema = "content string, published_date date"
    assert trends.latest_day(frame(schema, *rows)) == MONDAY
    assert trends.latest_day(frame(schema, *rows[1:])) is None
    assert trends.latest_day(frame(schema, *rows[2:])) is None


def test_category_trends_split_by_week_count_not_date(counts):
    counts_df = counts(
        (0, {"keyword": "a"}), (7, {"keyword": "b", "posts": 3}), (70, {"keyword": "a"})
    )
    trends_df = trends.category_trends(trends.filter_trend_period(counts_df))
    assert collect_sorted_tuples(trends_df) == [
        ("a", 100.0, 25.0, -75.0, 2),
        ("b", 0.0, 75.0, 75.0, 1),
    ]
    assert collect_sorted_tuples(
        trends.category_movers(counts_df).drop("change_pct_points")
    ) == [
        (1, "b", "up", 3),
        (2, "a", "down", 2),
        (3, "b", "up", 3),
        (4, "a", "down", 2),
    ]


def test_single_week_is_assigned_to_late_period(counts):
    period_df = trends.filter_trend_period(
        counts((0, {"keyword": "a"}), (1, {"keyword": "B"}))
    )
    assert collect_sorted_tuples(trends.category_trends(period_df)) == [
        ("B", 0, 50, 50, 1),
        ("a", 0, 50, 50, 2),
    ]


@pytest.mark.parametrize(("last_day", "early_posts"), [(2, 0), (3, 1)])
def test_midpoint_date_is_in_late_period_unless_midpoint_is_at_noon(
    counts, last_day, early_posts
):
    topic_rows = [
        (day, {"dominant_topic_id": topic})
        for topic, day in enumerate([0, 1, last_day])
    ]
    emerging_df = trends.emerging_topics(
        trends.filter_trend_period(counts(*topic_rows, (40, {})))
    )
    assert collect_as_dict(emerging_df, "dominant_topic_id", "early_posts") == {
        0: 1,
        1: early_posts,
        2: 0,
    }


@pytest.mark.parametrize(("highest", "is_flat"), [(0.5494, True), (0.5495, False)])
def test_is_flat_uses_means_rounded_to_three_decimals(counts, highest, is_flat):
    means = {"negative": 0.5004, "positive": highest, "undetermined": 1.0}
    counts_df = counts(
        *(
            (0, {"sentiment_label": k, "engagement_pct_sum": v})
            for k, v in means.items()
        )
    )
    flags = collect_as_dict(
        summaries.engagement_by_sentiment(counts_df), "sentiment_label", "is_flat"
    )
    assert flags == {"negative": is_flat, "positive": is_flat}


def test_post_facts_on_full_scale_counts(counts):
    post_counts = {"image": (283, 298, 3417), "video": (3768, 5168, 15502)}
    means = {"negative": 0.493, "neutral": 0.494, "positive": 0.507}
    groups = [
        {
            "platform": name,
            "sentiment_label": label,
            "posts": n,
            "engagement_pct_sum": n * mean,
        }
        for name, sizes in post_counts.items()
        for (label, mean), n in zip(means.items(), sizes)
    ]
    rows = collect_sorted_tuples(
        insights.post_facts(counts(*((0, group) for group in groups)))
    )
    facts = {(section, name): fact for section, name, fact in rows}
    assert [round(facts[label, "image"], 1) for label in means] == [7.1, 7.5, 85.5]
    assert [round(facts[label, "video"], 1) for label in means] == [15.4, 21.1, 63.4]
    assert (facts["engagement", "spread"], facts["engagement", "flat"]) == (0.014, 1)
    assert (facts["overview", "posts"], facts["overview", "first_date"]) == (
        28_436,
        20250303,
    )


def test_rollup_counts_null_keywords_only_at_platform_and_total_grains(counts):
    counts_df = counts((0, {"sentiment_label": "neutral", "keyword": None}))
    rollup = summaries.sentiment_rollup(counts_df)
    assert collect_as_dict(rollup, "grain", "posts") == {"platform": 1, "total": 1}


def test_metrics_without_underlying_posts_are_null_or_omitted(counts):
    counts_df = counts((None, {"keyword": None}))
    assert collect_sorted_tuples(insights.build_dashboard_kpis(counts_df)) == [
        (1, 0, None, None, None, None, None, "video", 1, [])
    ]
    facts = collect_as_dict(insights.post_facts(counts_df), "name", "fact")
    assert facts == {
        "posts": 1,
        "platforms": 1,
        "first_date": None,
        "last_date": None,
        "video": 1,
    }
    assert insights.model_facts(counts_df).isEmpty()


def test_absent_class_scores_zero(frame):
    predictions = frame(
        "label string, b string, a string",
        *[("neutral",) * 3] * 2,
        ("positive", "neutral", "neutral"),
    )
    assert collect_sorted_tuples(evaluation.leaderboard(predictions, ["b", "a"])) == [
        (model, pytest.approx(0.8 / 3), 2 / 3, 3, 0, 0.8, 0, rank)
        for rank, model in enumerate("ab", 1)
    ]
    assert (
        collect_sorted_tuples(
            evaluation.class_balance(predictions.limit(0)).drop("label")
        )
        == [(0, None)] * 3
    )
