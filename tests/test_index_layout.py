"""Tests for task, row and Parquet page sizes in the full-text index."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from chatterloom.jobs import serving
from chatterloom.operators import search
from chatterloom.operators.boolean_search import find_posts
from tests.support import get_max_rows_by_operator, collect_sorted_tuples

POSTS = 60_000


@pytest.fixture(scope="module")
def texts(spark):
    """Return posts that share a platform, a keyword and one token, plus one unique token each."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return session.range(0, POSTS, numPartitions=12).selectExpr(
        "id AS row_id",
        "'video' AS platform",
        "'nim' AS keyword",
        "'common w' || id AS clean_text",
    )


def test_common_token_does_not_skew_index_partitions(texts):
    by_partition = search.build_index(texts).groupBy(F.spark_partition_id())
    posting_counts = [
        count for _, count in by_partition.agg(F.sum(F.size("postings"))).collect()
    ]
    assert sum(posting_counts) == 4 * POSTS
    assert max(posting_counts) < POSTS / 2


def test_long_posting_lists_are_split_without_losing_posts(texts, warehouse):
    with warehouse.release() as release:
        index_df = serving.store_index(release, texts.filter("row_id < 3000"))
    assert index_df.agg(F.max(F.size("postings"))).first()[0] <= 256
    assert (
        find_posts(index_df, 'platform:video AND "common w"* NOT w7').count() == 2_999
    )


def test_search_skips_most_parquet_pages_in_partition(spark, frame, warehouse):
    texts_df = spark.range(160_000).selectExpr(
        "id AS row_id", "'' AS platform", "'' AS keyword", "'w' || id AS clean_text"
    )
    with warehouse.release() as release:
        index_df = serving.store_index(release, texts_df)
    matches_df = search.search(index_df, frame("search_phrase string", ["w77"]))
    assert collect_sorted_tuples(matches_df) == [("w77", 77, "", 1)]
    assert get_max_rows_by_operator(matches_df)["Scan parquet"] <= 4_000


@pytest.mark.parametrize("posts", [1_000, 4_000])
def test_search_task_size_stays_bounded_as_matches_grow(spark, warehouse, posts):
    # Synthetic posts repeat a single token, so their position lists are highly compressible.
    repeats = 250
    texts_df = spark.range(posts).selectExpr(
        "id AS row_id",
        "'' AS platform",
        "'' AS keyword",
        f"repeat('no ', {repeats}) AS clean_text",
    )
    with warehouse.release() as release:
        index_df = serving.store_index(release, texts_df)
    for expression, term_count in {"no": 1, '"no n"*': 2}.items():
        matches = collect_sorted_tuples(
            find_posts(index_df, expression).select("row_id", F.spark_partition_id())
        )
        assert [row_id for row_id, _ in matches] == list(range(posts))
        assert (
            max(Counter(partition_id for _, partition_id in matches).values())
            * repeats
            * term_count
            < 300_000
        )
    assert collect_sorted_tuples(find_posts(index_df, "absent")) == []
