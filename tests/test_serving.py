"""Tests for feature store layout, full-text search and upserts into the mart."""

from datetime import date

import pytest

from chatterloom.jobs import features, serving
from chatterloom.operators import joins, search
from chatterloom.operators.boolean_search import SearchSyntaxError, find_posts
from chatterloom.sources.warehouse import Warehouse
from tests.support import (
    collect_as_dict,
    get_max_rows_by_operator,
    collect_sorted_tuples,
)

POSTS = [
    (1, "video", "NIM", "task, robots: no no no", date(2025, 1, 1)),
    (2, "video", "", "robots task minimal nim_tools", date(2025, 1, 2)),
    (3, "", None, "cafe ++", None),
    (4, "image", "NIM", "", date(2025, 1, 3)),
]
PHRASES = ["Task Robots", "no no", "NIM", "café", "++", "tool"]
STORED_POST_COUNT = 60_000
MERGE_SCHEMA = (
    "row_id bigint, platform string, engagement_score bigint, published_date date"
)


@pytest.fixture(scope="module")
def posts(frame):
    return frame(
        "row_id bigint, platform string, keyword string, clean_text string, published_date date",
        *POSTS,
    )


@pytest.fixture(scope="module")
def store(spark, posts):
    with Warehouse.temporary(spark).release() as release:
        release.replace(features.MART, posts)
        serving.load_store(release)
    return release


@pytest.fixture(params=["few", "many"])
def phrases(request, frame, monkeypatch):
    if request.param == "many":
        monkeypatch.setattr(search, "INLINE_PHRASES", 1)
        monkeypatch.setattr(search, "SCANNED_PHRASES", 1)
    return frame("search_phrase string", *zip(PHRASES))


def test_phrase_search_ignores_punctuation_and_counts_overlapping_matches(
    store, phrases
):
    hits = search.search(store.read(serving.FULLTEXT_INDEX), phrases)
    assert collect_sorted_tuples(hits) == [
        ("NIM", 2, "video", 1),
        ("Task Robots", 1, "video", 1),
        ("no no", 1, "video", 2),
    ]


def test_token_and_substring_search_each_have_exclusive_matches(posts, phrases):
    assert collect_sorted_tuples(search.compare_match_methods(posts, phrases)) == [
        ("++", 0, 1, 0),
        ("NIM", 1, 1, 1),
        ("Task Robots", 1, 0, 0),
        ("café", 0, 0, 0),
        ("no no", 1, 1, 1),
        ("tool", 0, 1, 0),
    ]


@pytest.mark.parametrize(
    ("facets", "found"),
    [
        ({"platform": "video", "keyword": "NIM"}, POSTS[:1]),
        ({"keyword": ""}, POSTS[1:2]),
        ({"platform": "", "keyword": None}, POSTS[2:3]),
        ({"keyword": "nim"}, []),
        ({"since": date(2025, 1, 2), "until": date(2025, 1, 2)}, POSTS[1:2]),
    ],
)
def test_facet_lookup_uses_exact_matching(store, facets, found):
    assert (
        collect_sorted_tuples(
            search.lookup_posts(store.read(serving.POST_FEATURES), **facets)
        )
        == found
    )


@pytest.fixture(scope="module")
def large_store(spark):
    """Build a feature store with independent facets, the worst case for data skipping."""
    posts = spark.range(STORED_POST_COUNT).selectExpr(
        "id AS row_id",
        "'p' || pmod(hash(id, 1), 3) AS platform",
        "'k' || pmod(hash(id, 2), 12) AS keyword",
        "'s' || pmod(hash(id, 3), 4) AS sentiment_label",
        "'t' || pmod(hash(id, 4), 3) AS engagement_tier",
        "pmod(hash(id, 5), 9) AS dominant_topic_id",
        "date'2025-01-01' + pmod(hash(id, 6), 90) AS published_date",
        "'common w' || pmod(hash(id, 7), 3000) AS clean_text",
    )
    with Warehouse.temporary(spark).release() as release:
        release.replace(features.MART, posts)
        serving.load_store(release)
    return release


@pytest.mark.parametrize(
    "facets",
    [
        {"platform": "p1"},
        {"keyword": "k7"},
        {"sentiment_label": "s2"},
        {"engagement_tier": "t1"},
        {"dominant_topic_id": 4},
        {"since": date(2025, 2, 14), "until": date(2025, 2, 14)},
    ],
)
def test_facet_lookup_scans_less_than_half_of_store(large_store, facets):
    matches = search.lookup_posts(large_store.read(serving.POST_FEATURES), **facets)
    expected_count = search.lookup_posts(
        large_store.read(features.MART), **facets
    ).count()
    assert (
        0
        < expected_count
        == matches.count()
        <= get_max_rows_by_operator(matches)["Scan parquet"]
        < STORED_POST_COUNT / 2
    )


def test_search_scans_small_fraction_of_index(large_store, frame):
    index = large_store.read(serving.FULLTEXT_INDEX)
    for hits in (
        search.search(index, frame("search_phrase string", ["w77"])),
        find_posts(index, "w77"),
    ):
        assert 0 < get_max_rows_by_operator(hits)["Scan parquet"] < index.count() / 12


@pytest.mark.parametrize("count", [search.SCANNED_PHRASES, 1_001])
def test_compare_match_methods_generates_rows_only_for_matches(spark, frame, count):
    texts = spark.range(2_000).selectExpr("'some word' || id || 'x here' AS clean_text")
    phrases = frame("search_phrase string", *([f"word{i}x"] for i in range(count)))
    comparison = search.compare_match_methods(texts, phrases)
    assert max(get_max_rows_by_operator(comparison).values()) <= 2_002
    assert {row[1:] for row in collect_sorted_tuples(comparison)} == {(1, 1, 1)}


@pytest.mark.parametrize(
    ("expression", "found"),
    [
        ("nim", [1, 2, 4]),
        ("clean_text:NIM", [2]),
        ('"task rob"* OR mini*', [1, 2]),
        ('"no no no" NOT "no no no no"', [1]),
        ("cafe OR task AND keyword:nim", [1, 3]),
        ("(cafe OR task) AND keyword:nim", [1]),
        ("nim NOT video NOT task", [4]),
        ("nim NOT (video NOT minimal)", [2, 4]),
        ("platform:(nim OR image) OR keyword:(platform:video)", [4]),
        ('"nim video"', []),
    ],
)
def test_search_expressions(store, expression, found):
    posts = find_posts(store.read(serving.FULLTEXT_INDEX), expression)
    assert collect_sorted_tuples(posts) == [POSTS[row_id - 1][:3] for row_id in found]


@pytest.mark.parametrize(
    "expression",
    ["", "NOT a", "a AND", "a b", "(a", "a)", '"a', "*", "++", "author:a", "keyword:"],
)
def test_malformed_expressions_are_rejected(store, expression):
    with pytest.raises(SearchSyntaxError):
        find_posts(store.read(serving.FULLTEXT_INDEX), expression)


def test_load_store_skips_missing_model_outputs(store):
    assert set(store.tables) == {
        features.MART,
        serving.POST_FEATURES,
        serving.FULLTEXT_INDEX,
    }


def test_merge_upserts_posts_recomputes_ranks_and_is_idempotent(
    frame, warehouse, monkeypatch
):
    def merge(*rows: tuple):
        with warehouse.release() as release:
            batch_df = frame(MERGE_SCHEMA, *((*row, None) for row in rows))
            return features.merge_posts(release, batch_df)

    merge((1, "video", 5), (2, "video", 0))
    batch = [(2, "video", 7), (3, "video", 9), (4, "video", 9)]
    merged_df = merge(*batch)
    columns = ["row_id", "engagement_tier", "inserted", "previous_pct", "previous_tier"]
    assert collect_sorted_tuples(merged_df.select(*columns)) == [
        (1, "med", False, 1.0, "high"),
        (2, "med", False, 0.5, "none"),
        (3, "high", True, None, None),
        (4, "high", True, None, None),
    ]
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    for df in (merged_df, merge(*batch)):
        assert df.count() == 4
        assert collect_as_dict(df, "row_id", "engagement_pct") == {
            1: 0.25,
            2: 0.5,
            3: 0.875,
            4: 0.875,
        }


def test_merge_rewrites_only_affected_weekly_partitions(frame, warehouse):
    def merge(days_by_id: dict[int, int]) -> set[str]:
        rows = [
            (row_id, "video", 1, date(2025, 3, day))
            for row_id, day in days_by_id.items()
        ]
        with warehouse.release() as release:
            features.merge_posts(release, frame(MERGE_SCHEMA, *rows))
        return set(release.locations(features.ROLLING_FEATURES))

    assert merge({}) == set()
    paths_before = merge({1: 3, 2: 10, 3: 17, 4: 18})
    paths_after = merge({2: 19, 5: 24})
    assert (len(paths_before), len(paths_after), len(paths_before & paths_after)) == (
        3,
        3,
        1,
    )
    dates_by_id = collect_as_dict(
        features.read_rolling_mart(warehouse.snapshot()), "row_id", "published_date"
    )
    assert {row_id: post_date.day for row_id, post_date in dates_by_id.items()} == {
        1: 3,
        2: 19,
        3: 17,
        4: 18,
        5: 24,
    }
    assert warehouse.read(features.ROLLING_FEATURES).count() == 5
