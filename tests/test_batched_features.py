"""Tests for post features computed from prefiltered texts. All texts are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from chatterloom.functions.ascii import filter_ascii_words
from chatterloom.functions.tokens import SENTIMENT_ASCII
from chatterloom.operators.features import with_post_features

WORDS = "good GOOD bad plain very not never isn't the a muy und x Y 7 Éa \u212a \u0130 🚀 →".split()
SEPARATORS = [
    *" " * 9,
    *"\n\x1c\x85\xa0\u2003\u200b!?_'’#@",
    "",
    "  ",
    "&amp;",
    " www.x ",
]


@pytest.mark.parametrize(
    "expected",
    [
        {"one, two GOOD three": "GOOD", "goodly café": "café", "one": "", None: None},
        {"zero not a b c d good": "not a b good"},
        {"not 🚀 → a b c good": "not 🚀 → a b good"},
    ],
)
def test_ascii_filter_keeps_only_candidate_words(check, expected):
    check(
        filter_ascii_words(F.col("text"), SENTIMENT_ASCII, ["good"], ["not"], reach=2),
        expected,
    )


def test_batched_features_match_full_text_features(frame, lists):
    rng = random.Random(0)
    texts = [None, "", " ", "\xa0"] + [
        "".join(
            rng.choice(SEPARATORS) + rng.choice(WORDS) for _ in range(rng.randrange(25))
        )
        for _ in range(2_000)
    ]
    posts_df = frame("row_id bigint, content string", *enumerate(texts))
    posts_df = posts_df.withColumn("published_date", F.lit(None).cast("date"))
    full_text_df, batched_df = (
        with_post_features(posts_df, lists, batched) for batched in (False, True)
    )
    assert batched_df.dtypes == full_text_df.dtypes
    assert sorted(batched_df.collect()) == sorted(full_text_df.collect())
