"""Check the error bounds of approximate queries, which trade accuracy for speed or bounded state."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from chatterloom.plans import (
    features,
    features_sql,
    quality,
    streams,
    topics,
    topics_sql,
)


@pytest.fixture(scope="module", autouse=True)
def start_queries(dataset):
    dataset.start([streams.stream_dedup_recent, quality.approx_source_profile])
    dataset.start([features.approx_engagement_percentile, topics.approx_frequent_terms])


def test_approx_profile_is_within_error_bounds(dataset):
    rows = dataset.rows(quality.approx_source_profile)
    assert len(rows) == 31
    for row in rows:
        raw_values = [
            record[row["column_name"]]
            for record in dataset.sql(f"FROM {row['source']}")
        ]
        values = [value for value in raw_values if value is not None and value == value]
        assert (row["value_count"], row["missing"]) == (
            len(values),
            len(raw_values) - len(values),
        )
        assert row["distinct_estimate"] == pytest.approx(
            len(set(values)), rel=0.1, abs=2
        )
        for name, quantile in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            if type(values[0]) in (int, float):
                assert row[name] in values
                assert np.less(values, row[name]).mean() <= quantile + 0.01
                assert np.less_equal(values, row[name]).mean() >= quantile - 0.01
            else:
                assert row[name] is None


def test_approx_percentiles_are_within_error_bounds(dataset):
    exact_by_id = {
        row["row_id"]: row for row in dataset.sql(features_sql.ENGAGEMENT_PERCENTILE)
    }
    rows = dataset.rows(features.approx_engagement_percentile)
    assert len(rows) == len(exact_by_id)
    for row in rows:
        assert (
            abs(row["pct_estimate"] - exact_by_id[row["row_id"]]["engagement_pct"])
            <= 0.01
        )
        assert row["high_estimate"] == (row["pct_estimate"] >= 0.75)
    estimates = sorted(
        {(row["platform"], row["engagement_raw"], row["pct_estimate"]) for row in rows}
    )
    assert all(
        a[1] < b[1] and a[2] <= b[2] for a, b in pairwise(estimates) if a[0] == b[0]
    )


def test_approx_frequent_terms_are_within_error_bounds(dataset):
    exact_counts = Counter()
    for row in dataset.sql(topics_sql.TOPIC_TERM_COUNTS):
        exact_counts[row["term"]] += row["occurrences"]
    rows = dataset.rows(topics.approx_frequent_terms)
    total = exact_counts.total()
    frequent_terms = {
        term for term, count in exact_counts.items() if count >= 0.001 * total
    }
    assert set() < frequent_terms <= {row["term"] for row in rows}
    for row in rows:
        assert row["total_occurrences"] == total
        assert exact_counts[row["term"]] >= 0.0005 * total
        assert row["occurrences_estimate"] == pytest.approx(
            exact_counts[row["term"]], abs=0.0005 * total
        )


def test_stream_dedup_emits_each_post_at_most_once_per_week(dataset):
    fetch_dates = defaultdict(set)
    for row in dataset.sql("FROM image_posts"):
        if None not in (row["post_id"], row["collected_at"]):
            fetch_dates[row["post_id"]].add(row["collected_at"])
    rows = dataset.rows(streams.stream_dedup_recent)
    emitted_dates = {row["post_id"]: row["passed_days"] for row in rows}
    assert emitted_dates.keys() == fetch_dates.keys()
    for post_id, days in emitted_dates.items():
        assert set() < set(days) <= fetch_dates[post_id]
        assert all((later - earlier).days >= 7 for earlier, later in pairwise(days))
