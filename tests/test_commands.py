"""End-to-end tests that run the jobs through the CLI against a single warehouse."""

from datetime import date

import pytest

from chatterloom.cli import main
from chatterloom.jobs import features, full_run, reports, sentiment, serving, topics
from chatterloom.sources.tables import Tables
from chatterloom.sources.warehouse import Warehouse
from tests.support import collect_as_dict, collect_sorted_tuples

ROUTED_TABLES = ["on_time_comments", "set_aside_comments"]


@pytest.fixture
def run(spark, warehouse, data_root):
    """Return a CLI runner that expands TABLES to a --tables option for the smallest dataset."""

    def run_command(command: str, *extra_args: object) -> None:
        tables_option = f"--tables={data_root / 'sf0.001'}"
        args = [tables_option if arg == "TABLES" else arg for arg in command.split()]
        main([*args, *map(str, extra_args), "--warehouse", warehouse.root])

    return run_command


def test_any_csv_file_can_be_profiled_and_cleaned(run, warehouse, tmp_path):
    # Synthetic export with a duplicate row, HTML markup and a missing ID.
    path = tmp_path / "Forum_dataset.csv"
    path.write_text(
        "Thread ID,Body,Votes\n" + "t1,<b>Hi</b> @you,\n" * 2 + ",orphan,3\n"
    )
    run("profile", path)
    report = {
        row[:3]: row[3]
        for row in collect_sorted_tuples(warehouse.read("forum_raw_profile"))
    }
    assert report["*", "duplicate_rows", ""] == 1
    assert ("Thread ID", "role", "id") in report
    run("clean --no-scrub-social", path)
    assert collect_sorted_tuples(warehouse.read("forum_cleaned")) == [
        ("t1", "Hi @you", 0)
    ]


def test_csv_from_known_source_is_loaded_into_modelling_pool(run, warehouse, tmp_path):
    path = tmp_path / "anything.csv"
    path.write_text(
        "Keyword,Post ID,Caption,Author,Published Date,"
        "Like Count,Comment Count,Post URL,Collected At\n"
        "NIM,07100000000047000141,#hello,me,2025-04-01T23:30:00.000Z,n/a,3.0,,2025-04-02\n"
    )
    run("clean", path)
    run("unify TABLES")
    pool_df = warehouse.read("modelling_pool").select(
        "source_key", "content", "engagement_score"
    )
    assert collect_sorted_tuples(pool_df) == [("07100000000047000141", "hello", 3)]


def test_stream_routes_available_rows_and_outputs_are_listed(
    run, table, warehouse, tmp_path, capsys
):
    published_dates = ["2025-03-01", "2025-03-02T23:00:00Z", "2025-04-01", "soon"]
    comments = (
        {"published_date": day, "collected_at": date(2025, 3, 12)}
        for day in published_dates
    )
    table("video_comments", *comments).write.parquet(
        str(tmp_path / "video_comments.parquet")
    )
    run("stream lateness --once --allowed-days 10 --tables", tmp_path)
    routes = [
        collect_as_dict(warehouse.read(name), "delay_days", "route")
        for name in ROUTED_TABLES
    ]
    assert routes == [{10: "on_time", -20: "on_time"}, {11: "late", None: "undated"}]
    run("list")
    assert [
        line.split()[0] for line in capsys.readouterr().out.splitlines()
    ] == ROUTED_TABLES


@pytest.mark.parametrize("command", ["profile nowhere.csv", "trends", "unify TABLES"])
def test_missing_input_exits_with_clear_error(run, warehouse, command):
    with pytest.raises(SystemExit, match="chatterloom: No"):
        run(command)
    assert warehouse.snapshot().number == 0


def test_weekly_refresh_resumes_after_failure_and_feeds_serving_store(
    spark, run, warehouse, monkeypatch, tmp_path
):
    model_warehouse = Warehouse(spark, str(tmp_path / "models"))
    run("benchmark TABLES --models", model_warehouse.root)
    run("gold-eval TABLES --models", model_warehouse.root)
    assert warehouse.read(sentiment.GOLD_RANKING).count() == 3
    initial_snapshot = warehouse.snapshot()

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(reports, "publish_trends", lambda *_: 1 / 0)
        run("weekly TABLES --run-id w1")
    assert warehouse.snapshot() == initial_snapshot

    monkeypatch.delattr(features, "build_mart")
    run("weekly TABLES --run-id w1")
    run("weekly TABLES --run-id w1")
    snapshot = warehouse.snapshot()
    assert snapshot.number == initial_snapshot.number + 1
    assert all(
        map(
            snapshot.has, [topics.SWEEP, topics.EMBEDDINGS, "features/topic_by_keyword"]
        )
    )
    section_counts = collect_as_dict(
        snapshot.read(reports.INSIGHTS).groupBy("section").count(), "section", "count"
    )
    expected_counts = {
        "topic": 5,
        "rising": 3,
        "declining": 2,
        "sentiment_model": 1,
        "topic_model": 2,
    }
    assert section_counts.items() >= expected_counts.items()

    run("trends --weeks 2")
    assert (
        warehouse.read(reports.VOLUME_OVER_TIME).select("week").distinct().count() == 3
    )

    run("assign-topics TABLES --output", tmp_path / "assigned")
    assigned_df = spark.read.parquet(str(tmp_path / "assigned"))
    mart_topics = collect_as_dict(
        snapshot.read(features.MART), "row_id", "dominant_topic_label"
    )
    assert collect_as_dict(assigned_df, "row_id", "dominant_topic_label") == mart_topics

    run("load-store")
    task_counts_df = (
        warehouse.read(serving.MODEL_EVAL).groupBy("task").agg({"macro_f1": "count"})
    )
    assert collect_sorted_tuples(task_counts_df) == [("sentiment", 6), ("topic", 0)]
    run("lookup --keyword NIM --output", tmp_path / "looked_up")
    run("search nim --field keyword --output", tmp_path / "found")
    lookup_df, search_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("looked_up", "found")
    )
    assert (
        collect_sorted_tuples(lookup_df.select("row_id"))
        == collect_sorted_tuples(search_df.select("row_id"))
        != []
    )
    run("find keyword:ni* --output", tmp_path / "by_prefix")
    assert spark.read.parquet(str(tmp_path / "by_prefix")).count() == search_df.count()


def test_full_pipeline_publishes_atomically_and_is_idempotent(
    spark, run, warehouse, data_root, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(reports, "publish_dashboard", lambda *_: 1 / 0)
        run("run-all TABLES")
    assert not any(
        map(warehouse.snapshot().has, [features.MART, serving.POST_FEATURES])
    )

    monkeypatch.delattr(features, "build_mart")
    run("run-all TABLES")
    snapshot = warehouse.snapshot()
    assert all(
        map(snapshot.has, [serving.FULLTEXT_INDEX, reports.INSIGHTS, reports.HEADLINE])
    )
    row_counts = full_run.run_full_pipeline(
        warehouse, Tables(spark, str(data_root / "sf0.001"))
    )
    assert warehouse.snapshot() == snapshot
    assert (
        row_counts[features.MART]
        == snapshot.read(reports.HEADLINE).first().total_posts
        > 0
    )
