"""Tests for PII sanitisation. All addresses, numbers and names are synthetic."""

import random
import re

import pytest

from chatterloom.llm import queries
from chatterloom.llm.personal_data import PII_RECOGNISERS, make_deny_list_recogniser
from chatterloom.llm.sanitisation import RedactionPolicy, find_revealing_terms, sanitise
from chatterloom.operators import joins
from tests.llm.texts import generate_words, sha256

EMAIL_ADDRESS = "q.v@example.org"


def is_luhn_valid(digits: str) -> bool:
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
}


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def linked(documents):
    """Build a corpus where `Quorvex` and `Xylb` occur only alongside one email address.

    As controls, `quorum` is common and `zed` appears in only one distinct context.
    """
    filler = [" ".join(["quorum", *generate_words(seed, 6, 5)]) for seed in range(60)]
    email_texts = [f"{filler[i]} Quorvex and Xylb: {EMAIL_ADDRESS}" for i in range(4)]
    duplicates = ["zed 10.0.0.7"] * 5
    return documents(*enumerate(email_texts + duplicates + filler))


def test_query_matches_reference_patterns(dataset, corpus):
    rows = dataset.rows(queries.personal_data_spans)
    assert sorted(row["doc_id"] for row in rows) == list(corpus)
    for row in rows:
        spans = find_reference_spans(corpus[row["doc_id"]])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row["base_sha256"] == sha256(",".join(formatted_spans))
        assert (
            re.findall(r"(?:email|ip|card|phone):\d+:\d+", row["spans"])
            == formatted_spans
        )
        assert all(
            row[f"n_{kind}"] == [span[0] for span in spans].count(kind)
            for kind in REFERENCE_RULES
        )
        assert bool(row["spans"]) == bool(spans)


def test_redacts_identifiers_in_random_fragments(documents):
    fragments = (
        "a@b.c _ . - + +1 (555) 4111 1111 1.2.3.4 0255 256 99 @ é 🙂 \ufeff x".split()
    )
    fragments += [" ", "\n", "4111 1111 1111 1111", "+49 30 123456"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    for row in sanitise(
        documents(*enumerate(texts)), RedactionPolicy(max_disclosure=2)
    ).collect():
        text, offset, expected = texts[row.doc_id], 0, ""
        assert [
            (span.kind, span.start, span.end) for span in row.spans
        ] == find_reference_spans(text)
        for kind, start, end in find_reference_spans(text):
            expected += (
                f"{text[offset:start]}[{kind.upper()}]" if start >= offset else ""
            )
            offset = max(offset, end)
        assert row.text == expected + text[offset:]


def test_generalises_revealing_terms_with_safe_stems_and_removes_others(linked):
    terms = {
        row.term: (row.disclosure, row.label)
        for row in find_revealing_terms(linked).collect()
    }
    full_disclosure = pytest.approx(1.0)
    assert terms == {
        "quorvex": (full_disclosure, "quo*"),
        "xylb": (full_disclosure, "[REMOVED]"),
        "and": (full_disclosure, "[REMOVED]"),
    }


@pytest.mark.parametrize("inline_words", [joins.INLINE_WORDS, 1])
def test_masks_revealing_terms_when_entity_is_absent(
    documents, linked, monkeypatch, inline_words
):
    monkeypatch.setattr(joins, "INLINE_WORDS", inline_words)
    docs_df = linked.union(
        documents(
            (100, "Ask QUORVEX."), *((doc_id, "and") for doc_id in range(101, 120))
        )
    )
    texts = {
        row.doc_id: row.text
        for row in sanitise(docs_df, RedactionPolicy(max_disclosure=0.9)).collect()
    }
    assert texts[0].endswith(" quo* and [REMOVED]: [EMAIL]") and texts[0].startswith(
        "quorum "
    )
    assert (texts[4], texts[100]) == ("zed [IP]", "Ask quo*.")


def test_redacts_deny_listed_names(documents):
    policy = RedactionPolicy(
        identifiers=(
            *PII_RECOGNISERS,
            make_deny_list_recogniser(["Ånn Exämple", "Ånn"]),
        )
    )
    assert (
        sanitise(documents((1, "ånn exämple, Ånna")), policy).first().text
        == "[NAME], Ånna"
    )


def test_handles_edge_case_and_very_long_texts(documents):
    long_runs = " x ".join(("a" * 300_000 + "@", "1" * 300_000, "1 " * 100_000))
    texts = [
        None,
        "",
        long_runs,
        "a@b" + ".c" * 100_000,
        f"é {EMAIL_ADDRESS} " * 20_000,
    ]
    docs_df = documents(*enumerate(texts), (None, EMAIL_ADDRESS), (None, EMAIL_ADDRESS))
    result_df = sanitise(docs_df)
    assert sorted(result_df.columns) == sorted(docs_df.columns)
    expected_texts = [
        None,
        "",
        long_runs,
        "[EMAIL]",
        "é [EMAIL] " * 20_000,
        "[EMAIL]",
        "[EMAIL]",
    ]
    assert [(row.text, row.start) for row in result_df.collect()] == [
        (text, "start") for text in expected_texts
    ]


def test_handles_empty_table_and_uses_no_python_udfs(documents, linked, capsys):
    assert sanitise(documents()).collect() == []
    sanitise(linked).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
