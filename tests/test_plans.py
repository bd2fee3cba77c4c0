"""Tests for physical plan properties that determine query scalability."""

import re

import pytest

from chatterloom.plans import cleaning, exploration, reports, serving, trends


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query) -> str:
        query(spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query", [trends.sentiment_over_time, serving.lookup_by_facets]
)
def test_date_filter_is_pushed_down_to_scan(plan_of, query):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(published_date,", plan_of(query)
    )


def test_report_prunes_columns_and_tokenises_once_per_scorer(plan_of):
    plan = plan_of(reports.sentiment_by_keyword)
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<row_id:bigint,platform:string,keyword:string,content:string>"
    ]
    assert plan.count("regexp_extract_all(cased_text") == 1
    assert plan.count("regexp_extract_all(clean_text") == 1


def test_cleaning_and_tagging_shuffle_once(plan_of):
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan_of(cleaning.derive_keyword), re.M))
        == 1
    )


def test_top_authors_avoids_global_sort(plan_of):
    plan = plan_of(exploration.top_authors)
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan
