"""Tests that each named query matches its reference SQL on standard and edge-case data."""

import pytest

from chatterloom.plans import (
    cleaning,
    exploration,
    features,
    ingest,
    reports,
    sentiment,
    serving,
    topics,
)
from tests.awkward_tables import EdgeCaseTables
from tests.support import Dataset, assert_same_rows, discover_queries_with_sql

STATEMENTS = discover_queries_with_sql()

# Together, these queries exercise every parser, scorer and file format with edge-case values.
EDGE_CASE_QUERIES = [
    ingest.collect_video_comments,
    ingest.collect_image_posts,
    cleaning.build_unified_pools,
    cleaning.clean_audit,
    features.modelling_text,
    features.text_structure,
    features.detect_language,
    sentiment.post_sentiment,
    sentiment.lexicon_classification_report,
    topics.tfidf_weights,
    reports.dashboard_refresh,
    exploration.engagement_by_keyword,
    serving.fulltext_index,
    serving.match_vs_substring,
]
CASES = [
    *(("dataset", query) for query in STATEMENTS),
    *(("awkward", query) for query in EDGE_CASE_QUERIES),
]


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    EdgeCaseTables(seed=1).write(data_dir)
    dataset = Dataset(spark, data_dir)
    yield dataset
    dataset.close()


@pytest.fixture(scope="module", autouse=True)
def start_selected_queries(request):
    for item in request.session.items:
        if item.module is request.module:
            params = item.callspec.params
            request.getfixturevalue(params["tables"]).start([params["query"]])


@pytest.mark.parametrize(("tables", "query"), CASES)
def test_query_matches_reference_sql(request, tables, query):
    dataset = request.getfixturevalue(tables)
    expected = dataset.sql(STATEMENTS[query])
    assert expected
    assert_same_rows(dataset.rows(query), expected)
