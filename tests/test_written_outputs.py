"""Tests for job output files, including decimal precision. All posts are synthetic."""

import csv
from datetime import date
from pathlib import Path

import pytest

from chatterloom.cli import main
from chatterloom.jobs import export, features, reports, sentiment, topics
from chatterloom.models.classifiers import NAIVE_BAYES, TrainingSet
from chatterloom.operators.tallies import ALL_FACETS, materialize_post_counts
from chatterloom.plans import cleaning, mart
from chatterloom.sources.warehouse import Warehouse
from tests.support import collect_sorted_tuples, read_report_lines

EARLY, LATE = date(2025, 3, 3), date(2025, 3, 11)


@pytest.fixture(scope="module")
def posts(frame):
    df = frame(
        """row_id bigint, platform string, keyword string, published_date date, author string,
        engagement_score bigint, sentiment_label string, dominant_topic_id int, content string""",
        (1, "video", "a", EARLY, "x", 1, "positive", 0, 'the good, "one"\\'),
        (2, "video", "a", EARLY, "x", 0, "positive", 0, " the good\nyay "),
        (3, "video", "a", EARLY, "y", 0, "negative", 1, "the bad boo"),
        (4, "image", "b", LATE, "y", 5, "neutral", 1, "NA"),
    )
    return df.selectExpr(
        *("*", "'T' || dominant_topic_id AS dominant_topic_label", "'en' AS lang"),
        *("row_id / 7 AS engagement_pct", "int(row_id = 4) AS engagement_high"),
    )


@pytest.fixture(scope="module")
def counts(posts):
    return materialize_post_counts(posts, *ALL_FACETS)


def test_publishes_dashboard_panels(counts, warehouse):
    with warehouse.release() as release:
        reports.publish_dashboard(release, counts)
    report_lines = {
        name: read_report_lines(release, name)[1:] for name in release.tables
    }
    assert report_lines["dashboard/volume_over_time"] == [
        "2025-03-03,video,3",
        "2025-03-10,image,1",
    ]
    assert report_lines["dashboard/top_keywords"] == ["a,3", "b,1"]
    movers_df = release.read("dashboard/category_movers").select(
        "keyword", "change_pct_points"
    )
    assert set(collect_sorted_tuples(movers_df)) == {("a", -100), ("b", 100)}
    sentiment_df = release.read("dashboard/platform_sentiment_matrix").select(
        "platform", "positive_pct"
    )
    assert collect_sorted_tuples(sentiment_df) == [
        ("image", 0),
        ("video", pytest.approx(200 / 3)),
    ]


def test_publishes_eda_reports(posts, warehouse):
    with warehouse.release() as release:
        reports.publish_exploration(release, posts, posts.limit(0))
    report_lines = {
        name: read_report_lines(release, name)[1:] for name in release.tables
    }
    assert report_lines["eda/platform_summary"] == [
        "image,1,1,5.0,5.0,5",
        "video,3,1,0.33,0.0,1",
    ]
    assert report_lines["eda/keyword_distribution"] == ["image,b,1", "video,a,3"]
    assert report_lines["eda/engagement_by_keyword"] == [
        "image,b,1,5.0,5,1",
        "video,a,3,0.33,1,1",
    ]
    assert report_lines["eda/top_authors"] == [
        "1,image,y,1,5",
        "2,video,x,2,1",
        "3,video,y,1,0",
    ]


def test_publishes_trends_summaries_and_model_insights(frame, counts, warehouse):
    gold_metrics_df = frame(
        "model string, macro_f1 double, is_production boolean",
        ("m", 0.7, True),
        ("n", 0.1, False),
    )
    topic_metrics_df = frame(
        "model string, k int, umass_coherence double",
        ("nmf", 6, -1.5),
        ("lda", 6, -2.0),
    )
    with warehouse.release() as release:
        release.export(topics.EVALUATION, topic_metrics_df)
        assert reports.publish_trends(release, counts) == reports.Period(EARLY, LATE, 4)
        reports.publish_summaries(release, counts)
        insights_df = reports.publish_insights(release, counts, gold_metrics_df)
    emerging_topics = list(
        csv.DictReader(read_report_lines(release, reports.EMERGING_TOPICS))
    )
    assert [
        (row["early_share"], row["change_pct_points"]) for row in emerging_topics
    ] == [
        (str(1 / 3), "66.67"),
        (str(2 / 3), "-66.67"),
    ]
    assert "2025-03-03,video,positive,2,66.7" in read_report_lines(
        release, reports.SENTIMENT_OVER_TIME
    )
    ranks_df = release.read("features/topic_by_keyword").select(
        "keyword", "dominant_topic_id", "place"
    )
    assert collect_sorted_tuples(ranks_df) == [("a", 0, 1), ("a", 1, 2), ("b", 1, 1)]
    assert set(collect_sorted_tuples(insights_df)) >= {
        ("topic", "T0", 2),
        ("rising", "T1", 66.67),
        ("declining", "T0", -66.67),
        ("sentiment_model", "m", 0.7),
        ("topic_model", "k", 6),
        ("topic_model", "umass_coherence", -1.5),
    }


def test_build_mart_reports_summary_counts(table, lists, warehouse):
    scores_by_content = {
        "the good": 9,
        "the bad": 1,
        "muy good": 0,
        "the good one": -1,
        " ": 3,
        None: 3,
    }
    rows = (
        {
            "row_id": row_id,
            "platform": "video",
            "content": content,
            "engagement_score": score,
        }
        for row_id, (content, score) in enumerate(scores_by_content.items())
    )
    with warehouse.release() as release:
        assert features.build_mart(
            release, table("posts", *rows), lists
        ) == features.MartReport(
            blank_posts=2,
            sentiment_labels={
                "negative": 1,
                "neutral": 0,
                "positive": 2,
                "undetermined": 1,
            },
            engagement_tiers={"none": 2, "med": 1, "high": 1},
        )
        assert features.build_mart(release, table("posts"), lists).blank_posts == 0


def test_gold_sheet_is_sampled_labelled_and_evaluated(
    posts, frame, lists, warehouse, tmp_path, caplog
):
    train_df = frame(
        "tokens array<string>, label string",
        *[(["yay"], "positive"), (["boo"], "negative")] * 5,
    )
    with warehouse.release() as release:
        sentiment.sample_gold_sheet(release, posts)
        TrainingSet.of(train_df).train(NAIVE_BAYES).save(release)
        unlabelled_paths = release.locations(sentiment.GOLD_SHEET)
        assert sentiment.evaluate_sheet_files(
            release, unlabelled_paths, lists.lexicon
        ).isEmpty()
    assert "no ranking" in caplog.text and not release.has(sentiment.GOLD_RANKING)

    with next(Path(*unlabelled_paths).glob("*.csv")).open(
        encoding="utf-8-sig", newline=""
    ) as sample_file:
        header, *records = csv.reader(sample_file)
    expected_rows = collect_sorted_tuples(
        posts.select("row_id", "platform", "keyword", "content")
    )
    assert header == ["row_id", "platform", "keyword", "content", "gold_label"]
    assert sorted(records) == [[*map(str, row), ""] for row in expected_rows]
    labels = ["positive", "positive", "negative", "Neutral"]
    labelled_path = tmp_path / "filled.csv"
    with labelled_path.open("w", encoding="utf-8-sig", newline="") as labelled_file:
        csv.writer(labelled_file).writerows(
            [header, *([*row, label] for row, label in zip(expected_rows, labels))]
        )

    lists.lexicon.write.parquet(str(tmp_path / "sentiment_lexicon.parquet"))
    main(
        [
            "gold-eval",
            f"--tables={tmp_path}",
            f"--warehouse={warehouse.root}",
            f"--sheets={labelled_path}",
        ]
    )
    assert read_report_lines(warehouse.snapshot(), sentiment.GOLD_RANKING)[1:] == [
        "lexicon_compound,gold,3,0.6667,1.0,1,true",
        "lexicon_polarity,gold,3,0.6667,1.0,2,false",
        "tfidf_supervised,gold,3,0.4444,0.6667,3,false",
    ]


def test_export_overwrites_previous_output_and_manifest_matches_files(
    frame, warehouse, tmp_path
):
    schema = "text string, number bigint, day date"
    exports = Warehouse(warehouse.spark, str(tmp_path / "out"))
    for rows in (
        [("old", 1, None)],
        [("NA", -(2**60), EARLY), ("", None, None), (' é"\n', 0, None)],
    ):
        with warehouse.release() as release:
            release.replace("any_cleaned", frame(schema, *rows).coalesce(1))
        main(
            [
                "export",
                "any_cleaned",
                f"--warehouse={warehouse.root}",
                f"--to={exports.root}",
            ]
        )
    expected_lines = [
        "text,number,day",
        f"NA,{-(2**60)},2025-03-03",
        ",,",
        '" é""',
        '",0,',
    ]
    assert read_report_lines(exports.snapshot(), "any_cleaned") == expected_lines
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            export.build_manifest(exports.snapshot(), "any_cleaned")
        )
    ] == [
        ("day", 3, 1, None, None),
        ("number", 3, 2, None, 2.0**60),
        ("text", 3, 2, 6, None),
    ]


def test_export_manifest_reconciles_with_source_tables(dataset):
    tables = {
        "video_cleaned": cleaning.clean_video_comments,
        "image_cleaned": cleaning.clean_image_posts,
        "short_cleaned": cleaning.clean_short_posts,
        "features_dataset": mart.build_feature_mart,
    }
    dataset.start([mart.export_csv_tables, *tables.values()])
    manifest = dataset.rows(mart.export_csv_tables)
    for name, query in tables.items():
        rows = dataset.rows(query)
        column_stats = {
            stats["column_name"]: stats
            for stats in manifest
            if stats["export_name"] == name
        }
        assert column_stats.keys() == {
            column for column in rows[0] if "topic" not in column
        }
        for column, stats in column_stats.items():
            values = [row[column] for row in rows if row[column] not in (None, "")]
            value_type = type(values[0])
            assert (stats["records"], stats["filled"]) == (len(rows), len(values))
            assert stats["code_points"] == (
                sum(map(len, values)) if value_type is str else None
            )
            expected_magnitude = (
                pytest.approx(sum(map(abs, values)))
                if value_type in (int, float)
                else None
            )
            assert stats["magnitude"] == expected_magnitude
