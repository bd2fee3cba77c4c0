"""Tests for language detection, sentiment and keyword matching with small and large word lists."""

import math
import re

import pytest

from chatterloom.operators import joins, keywords, language, phrases, sentiment, terms
from chatterloom.operators.features import with_post_features, with_sentiment
from chatterloom.operators.sentiment_rules import (
    BOOSTS,
    CONTRAST_WORDS,
    FACTORS,
    IDIOMS,
    with_extended_compound_score,
)
from chatterloom.operators.text import with_modelling_text, with_topic_tokens
from chatterloom.plans import sentiment as queries
from tests.support import (
    collect_as_dict,
    get_max_rows_by_operator,
    collect_sorted_tuples,
)

# Expected valence sum for each text, before normalisation to a compound score.
RULE_SUMS = {
    "": 0,
    "plain words!": 0,
    "good bad!": 0,
    "good, good": 4,
    "GOOD": 2,
    "a GOOD one": 2.733,
    "very bad": -2.3,
    "very. very x good": 2 + 0.3 * 0.95 + 0.3 * 0.9,
    "very x y z good": 2,
    "Isn't very BAD": -3.033 * -0.74,
    "not not good": 2 * 0.74**2,
    "bad!!!!!!": -2 - 4 * 0.292,
}
FULL_RULE_SUMS = {
    "good but bad": 2 * 0.5 - 2 * 1.5,
    "it is the bomb": 3,
    "not the bomb": 3 * -0.74,
    "the bombastic good": 2,
    "fine :) \N{THUMBS DOWN SIGN}": 2 - 1.8,
    "zzz :)": 2,
    "zzz:) :D": 2 + 2.5,
    "zzz \N{THUMBS DOWN SIGN}": -1.8,
    "it is THE BOMB": 3.733,
    "if x<3 then": 0,
    "x <3": 2.5,
    "HTTP://x note:day c:/x": 0,
    "never so good": 2 * 1.25,
    "the least good": 2 * -0.74,
    "at least good": 2,
    "kind of good": 2 - 0.293,
    "good?": 2,
    "good??": 2.36,
    "good?????": 2.96,
}


@pytest.fixture(params=["inline", "joined"])
def any_list_size(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(joins, "INLINE_WORDS", 1)
        monkeypatch.setattr(keywords, "INLINE_KEYWORDS", 1)
        monkeypatch.setattr(phrases, "CHARACTERS_PER_PASS", 10)
        monkeypatch.setattr(language, "SHIPPED_PROFILE_CELLS", 1)


@pytest.fixture(scope="module")
def texts(frame):
    return lambda contents: with_modelling_text(
        frame("row_id bigint, content string", *enumerate(contents))
    )


def approx_compound_scores(valence_sums: dict[str, float]) -> dict[str, float]:
    return pytest.approx(
        {text: s / math.sqrt(s * s + 15) for text, s in valence_sums.items()}
    )


def test_rule_based_score(any_list_size, texts, lists):
    scored_df = sentiment.with_compound_score(texts(RULE_SUMS), lists.lexicon)
    assert collect_as_dict(scored_df, "content", "compound") == approx_compound_scores(
        RULE_SUMS
    )


def test_extended_score_applies_production_and_extended_rules(texts, lists):
    scored_df = with_extended_compound_score(
        texts(RULE_SUMS | FULL_RULE_SUMS), lists.lexicon
    )
    assert collect_as_dict(scored_df, "content", "compound") == approx_compound_scores(
        RULE_SUMS | FULL_RULE_SUMS
    )


def test_custom_lexicons_add_and_override_idioms_emoticons_and_emoji(texts, table):
    hundred_points = "\N{HUNDRED POINTS SYMBOL}"
    thumbs_up = "\N{THUMBS UP SIGN}"
    skin_tone_emoji = thumbs_up + "\N{EMOJI MODIFIER FITZPATRICK TYPE-4}"
    valences = {"break a leg": 1.5, "=)": 1.25, hundred_points: 2.25, "good": 2.0}
    lexicon = table(
        "sentiment_lexicon", *({"term": t, "valence": v} for t, v in valences.items())
    )
    rows = [
        ("=)", "emoticon", 3.0),
        ("xd", "emoticon", 1.4),
        (skin_tone_emoji, "emoji", 0.5),
    ]
    rows += [("good morning", "idiom", 0.0), (":)", "emoticon", 0.25)]
    expressions = table(
        "sentiment_expressions",
        *(dict(zip(("term", "kind", "valence"), row)) for row in rows),
    )
    valence_sums = {f"so {term}": valence for term, valence in valences.items()}
    valence_sums |= {
        "so XD": 1.4,
        f"so{skin_tone_emoji}{thumbs_up}": 0.5 + 1.8,
        "Good morning :)": 0.25,
    }
    scored_df = with_extended_compound_score(
        texts(valence_sums), lexicon, expressions=expressions
    )
    assert collect_as_dict(scored_df, "content", "compound") == approx_compound_scores(
        valence_sums
    )


def test_full_rule_queries_differ_from_production_only_where_extended_rules_apply(
    dataset,
):
    dataset.start(
        [
            queries.full_rule_sentiment,
            queries.lexicon_compound,
            queries.reaction_sentiment,
        ]
    )
    extended_scores, base_scores, reaction_scores = (
        {row["row_id"]: row["compound"] for row in dataset.rows(query)}
        for query in (
            queries.full_rule_sentiment,
            queries.lexicon_compound,
            queries.reaction_sentiment,
        )
    )
    assert (
        extended_scores.keys() == base_scores.keys() and extended_scores != base_scores
    )
    valences = {
        row["term"]: row["valence"] for row in dataset.sql("FROM sentiment_expressions")
    }
    trigger_terms = [*valences, *IDIOMS, *BOOSTS, *FACTORS, *CONTRAST_WORDS]
    trigger_pattern = re.compile(
        "|".join(["[^a-z .,!]", *map(re.escape, trigger_terms)])
    )
    posts = dataset.sql(
        "SELECT row_id, lower(content) AS text FROM posts WHERE trim(content) <> ''"
    )
    unaffected_ids = [
        row["row_id"]
        for row in posts
        if not trigger_pattern.search(re.sub(" +", " ", row["text"]))
    ]
    assert unaffected_ids and all(
        extended_scores[row_id] == base_scores[row_id] for row_id in unaffected_ids
    )

    expression_only_rows = dataset.sql(
        "FROM reactions SEMI JOIN sentiment_expressions ON content = term"
    )
    scores = {
        row["content"]: reaction_scores[row["row_id"]] for row in expression_only_rows
    }
    assert scores and scores == approx_compound_scores(
        {term: valences[term] for term in scores}
    )


def test_polarity_skips_missing_subjectivities(any_list_size, texts, lists):
    scored_df = sentiment.with_polarity(
        texts(["not GOOD plain bad bad", "bad", "none"]), lists.lexicon
    )
    assert collect_sorted_tuples(
        scored_df.select("row_id", "polarity_hits", "polarity", "subjectivity")
    ) == [
        (0, 4, -0.375, 0.75),
        (1, 1, -1.0, 0.0),
        (2, 0, 0.0, 0.0),
    ]


def test_only_english_posts_are_labelled(any_list_size, frame, lists):
    expected = {
        "The good": ("en", "positive"),
        "a isn&#39;t good": ("en", "negative"),
        "a muy good": ("es", "undetermined"),
        "the und good": ("de", "undetermined"),
        " a ": ("unknown", "undetermined"),
        "good @the": ("unknown", "undetermined"),
    }
    rows = with_sentiment(
        frame("content string", *zip(expected), ["The good"]), lists
    ).collect()
    assert len(rows) == len(expected) + 1
    assert {row.content: (row.lang, row.sentiment_label) for row in rows} == expected


def test_post_features_avoid_shuffles_and_python_udfs(spark, lists, capsys):
    posts = spark.range(1).selectExpr(
        "string(id) AS content", "current_date() AS published_date"
    )
    with_post_features(posts, lists).filter("sentiment_label = 'positive'").explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_bigrams_span_stop_words_but_not_posts(any_list_size, texts, lists):
    tokenised_df = with_topic_tokens(
        texts(["Ab, the ab x ab", "the", "cd"]), lists.stop_words
    )
    assert collect_sorted_tuples(terms.term_counts(tokenised_df)) == [
        (0, "ab", 3),
        (0, "ab ab", 2),
        (2, "cd", 1),
    ]


def test_vocabulary_counts_empty_documents_and_breaks_ties_by_term(frame):
    documents = [["common"]] * 11 + [["b"], ["a"]] * 5
    truncated_df = frame("tokens array<string>", *zip(documents[:-1]))
    assert collect_sorted_tuples(terms.select_vocabulary(truncated_df, 9)) == [
        ("b", 5, 5, math.log(21 / 6) + 1)
    ]
    padded_df = frame("tokens array<string>", *zip([*documents, []]))
    assert [row.term for row in terms.select_vocabulary(padded_df, 2).collect()] == [
        "common",
        "a",
    ]


def test_frequent_terms_is_empty_without_tokens(frame):
    assert terms.frequent_terms(frame("tokens array<string>", [[]])).collect() == []


def test_keywords_match_whole_words_in_priority_order(any_list_size, frame):
    tracked_keywords = frame(
        "keyword string, priority bigint",
        ("NIM", 2),
        ("Task Robots", 1),
        ("C++", 2),
        ("++", 3),
    )
    expected = {
        "nim and TASK ROBOTS": "Task Robots",
        "(nim)": "NIM",
        "nim or c++": "C++",
        "a ++ b": "++",
        "minimal nim_tools énim c++x task, robots": None,
        "\N{DESERET SMALL LETTER EW}nim": None,
        "": None,
    }
    posts = frame("row_id bigint, text string", *enumerate(expected))
    assert (
        collect_as_dict(
            keywords.with_keyword(posts, "text", tracked_keywords), "text", "keyword"
        )
        == expected
    )


def test_trigram_detection_ignores_out_of_vocabulary_trigrams(
    any_list_size, frame, texts
):
    labelled_df = frame(
        "lang string, text string", ("en", "THE"), ("de", "derer"), ("und", "xyz")
    )
    profiles = language.trigram_profiles(labelled_df, "text")
    posts = texts(["the the xyz", "der", "xyz", "&#;"])
    assert collect_sorted_tuples(language.detect_by_trigrams(posts, profiles)) == [
        (0, "en", pytest.approx(2 * math.log(2 / 5))),
        (1, "de", pytest.approx(math.log(2 / 7))),
        (2, "unknown", None),
        (3, "unknown", None),
    ]
    untrained_predictions = language.detect_by_trigrams(posts, profiles.limit(0))
    assert {row.lang for row in untrained_predictions.collect()} == {"unknown"}


def test_trigram_detection_does_not_explode_rows(frame, texts):
    profiles = language.trigram_profiles(
        frame("lang string, text string", ("en", "the")), "text"
    )
    predictions = language.detect_by_trigrams(texts(["the " * 500] * 4), profiles)
    assert max(get_max_rows_by_operator(predictions).values()) == 4
