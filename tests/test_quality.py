"""Tests for column role inference, profiling and cleaning on synthetic dirty data."""

import logging
from datetime import date

import pytest

from chatterloom.jobs import clean, profile, unify
from chatterloom.operators import profiling
from chatterloom.operators.cleaning import Cleaner
from chatterloom.operators.roles import infer_roles
from chatterloom.sources.schemas import IMAGE, SHORT, ColumnRole
from chatterloom.sources.warehouse import MissingTableError
from tests.support import collect_as_dict, collect_sorted_tuples

NAN = float("nan")


@pytest.fixture(scope="module")
def dirty_images(table):
    post = {"post_id": " 1 ", "caption": " <b>#Hi</b> @you ", "like_count": -1}
    return table(
        "image_posts",
        {
            "row_id": 5,
            **post,
            "post_url": "<a> https://x.example/#a",
            "published_date": "soon",
        },
        {"row_id": 4, **post},
        {"row_id": 3, **post},
        {"row_id": 2, **post, "caption": "Hi"},
        {
            "row_id": 1,
            "post_id": "",
            "caption": "www.x",
            "published_date": "2025-01-02T03:04:05Z",
        },
        {"row_id": 0, "caption": "no id"},
    )


def test_infers_roles_by_type_then_name_then_cardinality(spark):
    expected = {
        ("id", "user_id"): ColumnRole.NUMERIC,
        ("id > 0", "paid"): ColumnRole.CATEGORY,
        ("current_date()", "seen"): ColumnRole.DATE,
        ("array(id)", "list"): ColumnRole.OTHER,
        ("'x'", "User-ID code"): ColumnRole.ID,
        ("'x'", "created by user"): ColumnRole.AUTHOR,
        ("'x'", "idea.time"): ColumnRole.DATE,
        ("string(id % 99)", "few"): ColumnRole.CATEGORY,
        ("string(id % 100)", "many"): ColumnRole.TEXT,
        ("string(null)", "empty"): ColumnRole.CATEGORY,
    }
    df = spark.range(400).selectExpr(
        *(f"{expr} AS `{name}`" for expr, name in expected)
    )
    assert infer_roles(df) == {name: role for (_, name), role in expected.items()}
    small_df = spark.range(10).selectExpr(
        "string(id % 2) AS two", "string(id % 3) AS three"
    )
    assert infer_roles(small_df) == {
        "two": ColumnRole.CATEGORY,
        "three": ColumnRole.TEXT,
    }


def test_profile_reports_undefined_statistics_as_null(frame):
    df = frame(
        "`a.b` double, flag boolean, unset boolean, note string",
        *[(NAN, True, None, "é")] * 2,
        (None, None, None, ""),
    )
    metrics = {
        row[:3]: row[3] for row in collect_sorted_tuples(profiling.profile(df).metrics)
    }
    undefined_metrics = ("mean", "std", "min", "p25", "p50", "p75", "max")
    assert metrics == {
        **{
            ("*", "records", ""): 3,
            ("*", "columns", ""): 4,
            ("*", "duplicate_rows", ""): 1,
        },
        **{("a.b", metric, ""): None for metric in undefined_metrics},
        **{("a.b", "missing", ""): 3, ("a.b", "count", ""): 0},
        **{
            ("flag", "missing", ""): 1,
            ("flag", "distinct", ""): 1,
            ("flag", "top", "true"): 2,
        },
        **{("unset", "missing", ""): 3, ("unset", "distinct", ""): 0},
        **{("note", "min_length", ""): 0, ("note", "max_length", ""): 1},
        ("note", "avg_length", ""): 2 / 3,
    }


def test_profiles_handle_single_value_and_all_null_columns(frame):
    df = frame("one double, none int, word string", (2.0, None, ""), (NAN, None, None))
    assert collect_sorted_tuples(profiling.numeric_profile(df)) == [
        ("none", 0, 2, *[None] * 7),
        ("one", 1, 1, 2.0, None, *[2.0] * 5),
    ]
    assert collect_sorted_tuples(profiling.estimated_profile(df)) == [
        ("none", 0, 2, 0, None, None, None),
        ("one", 1, 1, 1, 2.0, 2.0, 2.0),
        ("word", 1, 1, 1, None, None, None),
    ]


def test_cleaning_job_writes_rows_and_reports_audit_counts(dirty_images, warehouse):
    with warehouse.release() as release:
        audit_counts = clean.clean_source(release, IMAGE, dirty_images)
    columns = (
        "row_id",
        "post_id",
        "caption",
        "author",
        "published_date",
        "like_count",
        "post_url",
    )
    assert collect_sorted_tuples(warehouse.read("image_cleaned").select(*columns)) == [
        (1, "", "", None, date(2025, 1, 2), 0, ""),
        (2, "1", "Hi", None, None, -1, ""),
        (3, "1", "Hi", None, None, -1, ""),
        (5, "1", "Hi", None, None, -1, "https://x.example/#a"),
    ]
    assert audit_counts == {
        **{"rows_in": 6, "repeats_dropped": 1, "missing_id_dropped": 1, "rows_out": 4},
        **{
            "texts_filled": 3,
            "texts_emptied": 1,
            "numbers_filled": 5,
            "dates_unparsed": 1,
        },
    }
    assert Cleaner.of(IMAGE).audit(dirty_images).first().asDict() == {
        **audit_counts,
        "repeats_left": 1,
    }


def test_cleaning_empty_input_writes_empty_table(table, warehouse):
    with warehouse.release() as release:
        assert clean.clean_source(release, IMAGE, table("image_posts"))["rows_in"] == 0
    assert warehouse.read("image_cleaned").isEmpty()


@pytest.mark.parametrize(
    ("switch", "captions"),
    [
        ({"drop_repeats": False}, {2: "Hi", 3: "Hi", 4: "Hi"}),
        ({"drop_repeats_after": True}, {2: "Hi"}),
        ({"strip_tags": False}, {2: "Hi", 3: "<b>Hi</b>"}),
        ({"scrub_social": False}, {2: "Hi", 3: "#Hi @you"}),
    ],
)
def test_cleaner_respects_options(dirty_images, switch, captions):
    cleaned_df = Cleaner.of(IMAGE, **switch).clean(
        dirty_images.filter("row_id IN (2, 3, 4)")
    )
    assert collect_as_dict(cleaned_df, "row_id", "caption") == captions


def test_build_pools_skips_missing_sources_and_drops_off_topic_posts(
    table, warehouse, caplog
):
    tracked_keywords = table("tracked_keywords", {"keyword": "NIM", "priority": 1})
    post = {"tweet_id": "t", "user_id": "u", "likes": 2, "retweet_count": 3}
    short_posts = table(
        "short_posts", {"row_id": 1, "post_text": "#nim", **post}, {"row_id": 2, **post}
    )
    with warehouse.release() as release, caplog.at_level(logging.WARNING):
        with pytest.raises(MissingTableError):
            unify.build_pools(release, tracked_keywords)
        clean.clean_source(release, SHORT, short_posts)
        assert unify.build_pools(release, tracked_keywords) == unify.PoolReport(
            {"short": 1}, off_topic=1
        )
    assert "Skipping video" in caplog.text
    assert not release.has("modelling_pool")
    assert collect_sorted_tuples(release.read("eda_pool_csv")) == [
        (1, "short", "NIM", "nim", "u", None, 5, "t")
    ]


@pytest.mark.parametrize("key", ["row_id", "page_id"])
def test_unknown_table_is_deduplicated_on_all_columns(frame, warehouse, key):
    df = frame(f"{key} int, letter string", (1, "a"), (2, "a"), (3, "b"), (3, "b"))
    with warehouse.release() as release:
        clean.clean_unknown_table(release, "any", df)
        metrics = profile.profile_table(release, "any", "raw", df)
    assert collect_sorted_tuples(release.read("any_cleaned")) == [
        (1, "a"),
        (2, "a"),
        (3, "b"),
    ]
    assert ("*", "duplicate_rows", "", 1) in collect_sorted_tuples(metrics)


def test_configured_date_formats_are_tried_in_order(frame):
    dates = {
        "2025-03-04T23:00:00Z": date(2025, 3, 4),
        "\xa003/04/2025 ": date(2025, 3, 4),
        "13/04/2025": date(2025, 4, 13),
        "Feb 9, 2024": date(2024, 2, 9),
        **dict.fromkeys(
            ["Feb 30, 2024", "Foo 9, 2024", "3/4/2025", "03/04/2025 x", "", None]
        ),
    }
    df = frame("given string, posted string", *zip(dates, dates))
    all_formats = ["YYYY-MM-DD", "MM/DD/YYYY", "DD/MM/YYYY", "MMM D, YYYY"]
    for formats, expected in (
        (all_formats, dates.values()),
        ((), [date(2025, 3, 4)] + [None] * 9),
    ):
        cleaner = Cleaner(
            {"posted": ColumnRole.DATE}, drop_repeats=False, date_formats=formats
        )
        assert [row.posted for row in cleaner.clean(df).collect()] == list(expected)
    with pytest.raises(ValueError, match="one day"):
        Cleaner({"posted": ColumnRole.DATE}, date_formats=["MM/YYYY"]).clean(df)


def test_estimated_profile_preserves_scan_parallelism_and_handles_empty_input(
    spark, capsys
):
    df = spark.range(0, 100, numPartitions=20)
    profiling.estimated_profile(df).explain()
    assert "Coalesce" not in capsys.readouterr().out
    assert collect_sorted_tuples(profiling.estimated_profile(df)) == [
        ("id", 100, 0, 100, 24, 49, 74)
    ]
    assert collect_sorted_tuples(profiling.estimated_profile(df.limit(0))) == [
        ("id", 0, 0, 0, *[None] * 3)
    ]
