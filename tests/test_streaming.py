"""Tests for streaming jobs across restarts, replayed batches and failures."""

from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from chatterloom.operators import joins
from chatterloom.sources.tables import Tables
from chatterloom.streaming import ingest, trends
from chatterloom.streaming.sinks import ReleaseSink
from tests.support import collect_sorted_tuples

MONDAY = date(2025, 3, 3)


@pytest.fixture
def deliver(spark, table, warehouse, tmp_path):
    """Append any given rows to the landing table and run a job over all available input."""
    landing = Tables(spark, str(tmp_path))

    def append_and_run(job, table_name: str, *rows: dict):
        if rows:
            table(table_name, *rows).coalesce(1).write.mode("append").parquet(
                landing.location(table_name)
            )
        query = (
            job(landing.stream(table_name), warehouse)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return query

    return append_and_run


def test_sink_is_idempotent_for_replayed_batches(spark, warehouse):
    sink = ReleaseSink(
        warehouse, "numbers", lambda release, df: release.append("numbers", df)
    )
    for batch_id in (0, 0, 1):
        sink.write(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_sorted_tuples(warehouse.read("numbers")) == [(0,), (1,)]


def test_counts_recover_from_crash_between_sink_write_and_batch_commit(
    deliver, warehouse, monkeypatch
):
    def make_post(day: int) -> dict:
        return {
            "platform": "video",
            "content": "x",
            "published_date": MONDAY + timedelta(day),
        }

    original_write = ReleaseSink.write
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            ReleaseSink, "write", lambda *args: (original_write(*args), 1 / 0)
        )
        deliver(trends.weekly_volume, "posts", make_post(0), make_post(700))
    deliver(
        trends.weekly_volume, "posts", make_post(6), {**make_post(0), "content": " "}
    )
    assert [
        row[2] for row in collect_sorted_tuples(warehouse.read(trends.WEEKLY_VOLUME))
    ] == [2, 1]


def test_late_posts_update_sentiment_shares_across_inline_threshold_changes(
    deliver, warehouse, lists, monkeypatch
):
    def make_post(content: str) -> dict:
        return {"platform": "video", "content": content, "published_date": MONDAY}

    job = partial(trends.weekly_sentiment, lists=lists)
    deliver(job, "posts", make_post("the good"), make_post("the bad"))
    with monkeypatch.context() as patch:
        patch.setattr(joins, "INLINE_WORDS", 5)
        deliver(job, "posts", make_post("the good"), make_post("muy good"))
    deliver(job, "posts", make_post("the good"))
    shares = [
        row[2:]
        for row in collect_sorted_tuples(warehouse.read(trends.WEEKLY_SENTIMENT))
    ]
    assert shares == [("negative", 1, 25.0), ("positive", 3, 75.0)]


def test_deduplication_state_expires_after_one_week(deliver, warehouse):
    def make_post(post_id: str | None, day: int) -> dict:
        return {
            "post_id": post_id,
            "collected_at": MONDAY + timedelta(day),
            "like_count": day,
        }

    deliver(
        ingest.suppress_refetches,
        "image_posts",
        make_post("a", 1),
        make_post("a", 0),
        make_post(None, 0),
    )
    query = deliver(
        ingest.suppress_refetches, "image_posts", make_post("a", 6), make_post("b", 30)
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    deliver(
        ingest.suppress_refetches, "image_posts", make_post("a", 30), make_post("b", 30)
    )
    deduplicated_df = warehouse.read(ingest.RECENT_POSTS).select(
        "post_id", "like_count"
    )
    assert collect_sorted_tuples(deduplicated_df) == [("a", 0), ("a", 30), ("b", 30)]


def test_late_unseen_ids_are_routed_to_late_posts_table(deliver, warehouse, caplog):
    def make_post(post_id: str, day: int) -> dict:
        return {"post_id": post_id, "collected_at": MONDAY + timedelta(day)}

    deliver(ingest.suppress_refetches, "image_posts", make_post("a", 30))
    late_posts = [
        make_post("b", 0),
        make_post("c", 23),
        make_post("d", 24),
        make_post("a", 29),
    ]
    deliver(ingest.suppress_refetches, "image_posts", *late_posts)
    assert collect_sorted_tuples(
        warehouse.read(ingest.RECENT_POSTS).select("post_id")
    ) == [("a",), ("d",)]
    assert collect_sorted_tuples(
        warehouse.read(ingest.LATE_POSTS).select("post_id")
    ) == [("b",), ("c",)]
    assert "2 fetches came too late" in caplog.text


def test_backlog_is_processed_in_bounded_batches_without_loss(
    spark, table, warehouse, tmp_path
):
    landing = Tables(spark, str(tmp_path))
    post_df = table(
        "posts", {"platform": "video", "content": "x", "published_date": MONDAY}
    )
    for _ in range(3):
        post_df.coalesce(1).write.mode("append").parquet(landing.location("posts"))
    writer = trends.weekly_volume(
        landing.stream("posts", bytes_per_trigger=1), warehouse
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert [batch.numInputRows for batch in query.recentProgress] == [1, 1, 1]
    assert collect_sorted_tuples(warehouse.read(trends.WEEKLY_VOLUME)) == [
        (MONDAY, "video", 3)
    ]
