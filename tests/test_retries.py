"""Tests that results are unchanged when failed tasks are retried, e.g. after executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from chatterloom.jobs import clean, collect
from chatterloom.operators import ranking, sampling
from chatterloom.sources.schemas import IMAGE
from tests.support import collect_as_dict, collect_sorted_tuples


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits all rows."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure that is made up for the test")

    return df.mapInArrow(inject_failure, df.schema)


@pytest.fixture(scope="module")
def fetches(table):
    return table(
        "image_posts", *({"row_id": 7 * n, "post_id": str(n % 20)} for n in range(60))
    )


def test_retries_do_not_duplicate_rows_or_inflate_counts(fetches, warehouse):
    with warehouse.release() as release:
        audit_counts = clean.clean_source(
            release, IMAGE, fail_first_attempt(fetches), drop_repeats=False
        )
        ingest_stats = collect.collect_fetch_log(
            release, IMAGE, fail_first_attempt(fetches)
        )
    assert (
        audit_counts["rows_in"]
        == ingest_stats.fetched
        == warehouse.read("image_cleaned").count()
        == 60
    )
    assert ingest_stats.added == warehouse.read("image_master").count() == 20


def test_row_numbers_are_contiguous_after_retries(fetches, monkeypatch):
    monkeypatch.setattr(ranking, "MIN_SLICE_ROWS", 10)
    numbered_df = ranking.with_row_number(
        fail_first_attempt(fetches), "number", "row_id"
    )
    assert collect_as_dict(numbered_df, "number", "row_id") == {
        n: 7 * n for n in range(60)
    }


def test_train_test_split_is_unchanged_after_retries(fetches):
    examples = fetches.selectExpr("row_id", "'neutral' AS label")
    expected = collect_sorted_tuples(sampling.with_train_test_split(examples))
    assert (
        collect_sorted_tuples(
            sampling.with_train_test_split(fail_first_attempt(examples))
        )
        == expected
    )
