"""Tests for ranking, quantiles and sampling against pandas, with hot keys in a third of rows."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from chatterloom.operators import engagement, joins, quantiles, ranking, sampling
from tests.support import collect_as_dict, collect_sorted_tuples


@pytest.fixture(params=["small", "large"])
def any_size(request, monkeypatch):
    """Run a test with both the small-input and large-input query plans."""
    if request.param == "large":
        monkeypatch.setattr(ranking, "MIN_SLICE_ROWS", 10)
        monkeypatch.setattr(quantiles, "SORTABLE_ROWS", 25)
        monkeypatch.setattr(quantiles, "BINS", 64)
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    scores = np.where(rng.random(900) < 1 / 3, 0, rng.pareto(0.7, 900).astype(int) - 1)
    return pd.DataFrame(
        {
            "row_id": 2**62 + rng.permutation(900) * 300,
            "platform": [
                *rng.choice(["video", "video", "image"], 897),
                "quiet",
                "quiet",
                "solo",
            ],
            "engagement_score": [*scores[:897], 0, -1, 7],
        }
    )


@pytest.fixture(scope="module")
def posts(spark, skewed):
    return spark.createDataFrame(pa.table(skewed))


def test_row_number_orders_ids_beyond_double_precision(any_size, posts, skewed):
    numbered_df = ranking.with_row_number(posts, "number", "row_id")
    assert collect_as_dict(numbered_df, "number", "row_id") == dict(
        enumerate(sorted(skewed.row_id))
    )


def test_quantiles_are_exact(any_size, posts, skewed):
    probabilities = {
        "lowest": 0.0,
        "p25": 0.25,
        "p50": 0.5,
        "p99": 0.99,
        "highest": 1.0,
    }
    actual = collect_sorted_tuples(
        quantiles.quantiles(posts, "engagement_score", "platform", probabilities)
    )
    expected = (
        skewed.groupby("platform")
        .engagement_score.quantile(list(probabilities.values()))
        .unstack()
    )
    assert [row[1:] for row in actual] == pytest.approx(expected.to_numpy())


def test_quantiles_preserve_null_keys_and_infinite_values(any_size, frame):
    rows = [
        (None, 1.0),
        (None, 2.0),
        (None, None),
        ("none", None),
        *[("far", float("inf"))] * 30,
    ]
    actual = quantiles.quantiles(
        frame("key string, value double", *rows), "value", "key", {"p": 0.5}
    )
    assert collect_as_dict(actual, "key", "p") == {None: 1.5, "far": float("inf")}


def test_engagement_is_ranked_per_platform(any_size, posts, skewed):
    scores = skewed.engagement_score.clip(lower=0)
    percentile = scores.groupby(skewed.platform).rank(pct=True)
    median = scores.where(scores > 0).groupby(skewed.platform).transform("median")
    actual = engagement.with_engagement(posts).toArrow().to_pandas().set_index("row_id")
    actual = actual.loc[skewed.row_id]
    assert actual.engagement_pct.tolist() == percentile.tolist()
    assert actual.engagement_high.tolist() == (percentile.round(4) >= 0.75).tolist()
    tiers = np.select([scores == 0, scores < median], ["none", "med"], "high")
    assert actual.engagement_tier.tolist() == tiers.tolist()


def test_engagement_ranking_does_not_shuffle_posts(posts, capsys):
    engagement.with_engagement(posts).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_stratified_split_is_exact_and_independent_of_partitioning(
    any_size, posts, skewed
):
    examples = posts.withColumnRenamed("platform", "label").select("label", "row_id")
    split = collect_sorted_tuples(sampling.with_train_test_split(examples))
    assert split == collect_sorted_tuples(
        sampling.with_train_test_split(examples.repartition(3))
    )
    for label, size in skewed.platform.value_counts().items():
        assert sum(row[0] == label and row[2] == "test" for row in split) == round(
            size / 5
        )


def test_labelling_sample_includes_small_platforms_in_full_and_is_deterministic_per_seed(
    posts,
):
    candidates = posts.selectExpr("*", "'k' AS keyword", "'text' AS content")
    sample = collect_sorted_tuples(
        sampling.sample_for_labelling(candidates, per_platform=5)
    )
    assert [row[0] for row in sample] == ["image"] * 5 + ["quiet"] * 2 + ["solo"] + [
        "video"
    ] * 5
    assert sample == collect_sorted_tuples(
        sampling.sample_for_labelling(candidates.repartition(3), per_platform=5)
    )
    assert sample != collect_sorted_tuples(
        sampling.sample_for_labelling(candidates, per_platform=5, seed=1)
    )


def test_row_number_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(ranking, "MIN_SLICE_ROWS", 10)
    small_df, large_df = (
        ranking.with_row_number(spark.range(size), "place", "id")
        for size in (100, 1_200)
    )
    assert large_df.rdd.getNumPartitions() > 2 * small_df.rdd.getNumPartitions()
    assert collect_sorted_tuples(large_df) == [(i, i) for i in range(1_200)]
