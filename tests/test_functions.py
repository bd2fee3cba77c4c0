"""Row-level expressions on awkward texts. The broken markup is made up for the tests."""

import html
import random
from collections import Counter
from datetime import date
from html.entities import html5
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from chatterloom.functions import batches, dates, labels, numbers, text, tokens
from chatterloom.functions.columns import dictionary, with_columns_evaluated_once
from chatterloom.functions.entities import decode_entities
from chatterloom.functions.file_names import parse_file_tags
from chatterloom.functions.structure import structure_features

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
ROCKET = "\N{ROCKET}"
TOKEN_LISTS = [["b", "a", "b", "a", "b"], [], ["a"], None, ["c", "c"]]


def text_column() -> Column:
    return F.col("text")


def test_only_unicode_whitespace_is_blank(check):
    blank = dict.fromkeys(["", " \t\r\n", NBSP, WIDE_SPACE, "\x85"], False)
    non_blank = dict.fromkeys([" a ", ROCKET, "\N{ZERO WIDTH SPACE}", "\x1f"], True)
    check(text.is_non_blank(text_column()), {None: None, **blank, **non_blank})


def test_strips_tags_without_inserting_whitespace(check):
    unclosed = "<" * 200_000
    cases = {
        " a<b>c</b> ": "ac",
        "a<x\ny>b": "ab",
        "1 < 2 > 0": "1  0",
        "<> <3": "<> <3",
    }
    check(
        text.strip_tags(text_column()),
        {**cases, "<<b>b>": "b>", "<i>a <$1": "a <$1", unclosed: unclosed},
    )


def test_social_scrubbing(check):
    cases = {
        "see https://x.example/a?b=#c now": "see now",
        "xwww.x.example HTTP://LOUD http:// www.": "x HTTP://LOUD http:// www.",
        "@ñandú hi me@mail.example @": "hi me .example @",
        "#Día ##x #a#b # #! &#39;": "Día #x ab # #! &39;",
        "@ahttp://b c": "c",
        f" a{NBSP}b \n c{WIDE_SPACE}": "a b c",
        "@only": "",
        None: None,
    }
    check(text.scrub_social(text_column()), cases)


def test_decode_entities_matches_html_unescape(check):
    fragments = [
        "&",
        "&",
        "&#",
        "&#x",
        ";",
        "amp",
        "not",
        "in",
        "lt",
        "0",
        "39",
        "1F600",
        "d800",
        " ",
    ]
    rng = random.Random(1)
    fuzz_inputs = ["".join(rng.choices(fragments, k=8)) for _ in range(2_000)]
    codes = [
        *range(300),
        0xFDD0,
        0xFEFF,
        0xFFFE,
        0x1FFFF,
        0x10FFFD,
        0x110000,
        2**31,
        10**30,
    ]
    texts = [
        *(f"a&{name}b" for name in html5),
        *(f"&#{code};&#x{code:x}.&#X000000{code:X};" for code in codes),
        *fuzz_inputs,
        "&amp;amp; &zzq; &notit; R&D &" + "amp" * 20 + ";",
    ]
    check(
        decode_entities("text"), {escaped: html.unescape(escaped) for escaped in texts}
    )


def test_structure_features_count_code_points(frame):
    features = structure_features(text_column())
    texts_df = frame("text string", [f"ÉA{NBSP}b!! {ROCKET}→ #x@y www.z/#f?"], ["12"])
    assert [tuple(row) for row in texts_df.select(*features.values()).collect()] == [
        (24, 5, 4.0, 2, 1, 1, 2, 0.2, 2, 1),
        (2, 1, 2.0, 0, 0, 0, 0, 0.0, 0, 0),
    ]


def test_char_ngrams_preserve_code_points(frame):
    long_text = f"\N{BYTE ORDER MARK}{ROCKET}\n{ROCKET}"
    ngrams_df = tokens.with_char_ngrams(
        frame("text string", [long_text], ["ab"]), text_column(), 3
    )
    ngrams = [
        ngram
        for (ngram,) in ngrams_df.select(
            tokens.from_fixed_width(F.col("gram"))
        ).collect()
    ]
    assert ngrams == [long_text[:3], long_text[1:], None]


@pytest.mark.parametrize("lists", [TOKEN_LISTS, [[]], []])
def test_counts_terms_per_document(lists):
    terms, *coo_arrays = batches.count_terms(pa.array(lists, pa.list_(pa.string())))
    expected = Counter(
        (doc_id, term)
        for doc_id, words in enumerate(words or [] for words in lists)
        for term in [*words, *map(" ".join, pairwise(words))]
    )
    assert {
        (doc_id, terms[term_id].as_py()): count
        for doc_id, term_id, count in zip(*coo_arrays)
    } == expected


def test_inverted_index_stores_token_positions_per_document():
    documents = pa.record_batch({"id": range(len(TOKEN_LISTS))})
    words, postings = batches.build_inverted_index(
        pa.array([["x"], *TOKEN_LISTS])[1:], documents
    )
    assert dict(zip(words.to_pylist(), postings.to_pylist())) == {
        "a": [{"id": 0, "positions": [1, 3]}, {"id": 2, "positions": [0]}],
        "b": [{"id": 0, "positions": [0, 2, 4]}],
        "c": [{"id": 4, "positions": [0, 1]}],
    }


def test_dates_are_parsed_strictly(check):
    invalid = dict.fromkeys(
        ["2025-02-30", "2025-4-1", "yesterday", "0000-01-01", "", None]
    )
    check(
        dates.parse_iso_date(text_column()),
        {f"{NBSP}2024-02-29T23:59:59-08:00": date(2024, 2, 29), **invalid},
    )


def test_calendar_features(check):
    date_col = text_column().cast("date")
    cases = {
        "2025-06-01": (date(2025, 5, 26), 2025, 6, 6, 1),
        "2024-12-30": (date(2024, 12, 30), 2024, 12, 0, 0),
        None: (None, None, None, None, 0),
    }
    check(
        F.struct(
            dates.truncate_to_week(date_col),
            *dates.calendar_features(date_col).values(),
        ),
        cases,
    )


def test_numbers_are_parsed_strictly(check):
    invalid = dict.fromkeys(
        ["n/a", "1.2K", "NaN", "Infinity", "1d", "0x10", ".", "", None]
    )
    check(
        numbers.parse_number(text_column()),
        {" 3.0 ": 3.0, "-.5": -0.5, "1e3": 1000.0, **invalid},
    )
    check(
        numbers.parse_number(text_column(), "bigint"),
        {"7100000000047000141.0": 7100000000047000141},
    )


def test_neutral_score_bounds_are_exclusive(check):
    cases = {
        "0.05": "positive",
        "0.049": "neutral",
        "-0.049": "neutral",
        "-0.05": "negative",
    }
    check(labels.label_from_score(text_column().cast("double")), cases)


def test_parses_platform_and_stage_from_file_name(check):
    cases = {
        "cleaned/Video_master_dataset.csv": ("video", "raw"),
        "a.b/image_dataset_cleaned.v2.csv": ("image", "clean"),
        "my_forum_CLEAN": ("my_forum_clean", "clean"),
    }
    check(F.struct(*parse_file_tags(text_column()).values()), cases)


def test_dictionary_lookup_returns_value_or_null(check):
    entries = {
        key: index
        for index, key in enumerate(["", "naïve", '"${x}\\', *map(str, range(500))])
    }
    check(
        dictionary(entries, "int")(text_column()),
        {**entries, "absent": None, None: None},
    )
    check(dictionary({}, "int")(text_column()), {"absent": None})


def test_filter_does_not_reevaluate_computed_column(spark, capsys):
    df = with_columns_evaluated_once(
        spark.range(1), digest=F.sha1(F.col("id").cast("string"))
    )
    df.filter("digest > '0' AND digest < 'z'").explain()
    assert capsys.readouterr().out.count("sha1(") == 1


def test_computed_column_replaces_column_with_same_name(spark):
    df = with_columns_evaluated_once(spark.range(1), id=F.col("id") + 1)
    assert [row.asDict() for row in df.collect()] == [{"id": 1}]
