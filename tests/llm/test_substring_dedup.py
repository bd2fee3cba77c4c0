import random

import pyarrow as pa
import pytest

from chatterloom.llm import queries, queries_sql, substring_dedup
from chatterloom.llm.lempel_ziv import parse_block
from chatterloom.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.texts import generate_words, split_words
from tests.support import assert_same_rows, collect_sorted_tuples


def brute_force_dedup(
    texts: dict[int, str | None], window: int
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words, duplicate_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(passage)
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
    return deduplicated


def assert_matches_brute_force(
    documents, texts: dict[int, str | None], window: int
) -> None:
    rows = remove_duplicate_substrings(documents(*texts.items()), window).collect()
    assert {row.doc_id: split_words(row.text) for row in rows} == brute_force_dedup(
        texts, window
    )
    words = {doc_id: split_words(text) for doc_id, text in texts.items()}
    for row in rows:
        assert (
            row.n_words
            == len(words[row.doc_id])
            == row.n_removed + len(split_words(row.text))
        )
        for start, length, source_id, source_start in row.spans:
            assert length >= window and (source_id, source_start) < (row.doc_id, start)
            original = words[source_id][source_start : source_start + length]
            assert words[row.doc_id][start : start + length] == original


def test_query_matches_reference_sql(dataset):
    expected = dataset.sql(queries_sql.REPEATED_PASSAGES)
    assert any(row["n_removed"] for row in expected)
    assert_same_rows(dataset.rows(queries.repeated_passages), expected)


@pytest.mark.parametrize("window, vocabulary", [(20, 2), (7, 4), (1, 5000)])
def test_matches_brute_force_with_many_short_duplicates(documents, window, vocabulary):
    rng = random.Random(window)
    doc_ids = rng.sample(range(-(2**62), 2**61), 150)
    texts = {
        doc_id: " ".join(generate_words(doc_id, rng.randrange(120), vocabulary))
        for doc_id in doc_ids
    }
    assert_matches_brute_force(documents, texts, window)


def test_deduplicates_frequent_passage_split_across_blocks(documents, monkeypatch):
    monkeypatch.setattr(substring_dedup, "PASSAGE_WORDS_PER_COPY", 200)
    shared_passage = generate_words(0, 60)
    texts = {
        doc_id: " ".join(
            generate_words(doc_id, 12, 2) + shared_passage + generate_words(-doc_id, 30)
        )
        for doc_id in range(1, 200)
    }
    assert_matches_brute_force(documents, texts, 20)


def test_finds_duplicate_across_factor_boundary():
    block = pa.table(
        {"doc_id": [1, 2], "start": [0, 0], "text": ["a b c d x", "y c d e"]}
    )
    passage = pa.table({"doc_id": [3], "start": [10], "text": ["a b c d e"]})
    factors = parse_block(block, passage, 3).select(range(5)).to_pylist()
    assert [tuple(row.values()) for row in factors] == [
        (3, 10, 4, 1, 0),
        (3, 12, 3, 2, 1),
    ]


def test_handles_edge_case_and_very_long_texts(documents):
    long_text = " ".join(generate_words(1, 150_000))
    texts = {
        1: None,
        2: "",
        3: " \t\n",
        4: "ha " * 50_000,
        5: long_text,
        6: f"  début {long_text[400_000:]}\n\nfin",
        7: "x" * 1_500_000,
        8: "\u00a0 ".join(generate_words(1, 30)),
    }
    assert_matches_brute_force(documents, texts, 20)


def test_preserves_whitespace_and_handles_duplicate_or_null_ids(documents):
    docs_df = documents(
        (1, "a b c"),
        (2, " x\ta b\nc  y\n\nz"),
        (2, " x\ta b\nc  y\n\nz"),
        (None, "a b c"),
    )
    rows = (
        remove_duplicate_substrings(docs_df, window=3)
        .select("doc_id", "n_removed", "text")
        .collect()
    )
    assert sorted(map(tuple, rows)) == [(1, 0, "a b c"), *[(2, 3, " x\ty\n\nz")] * 2]


def test_handles_many_duplicate_rows(documents):
    text = " ".join(generate_words(0, 40))
    result_df = remove_duplicate_substrings(
        documents(*[(1, text)] * 2000, *[(2, f"new {text}")] * 500)
    )
    assert collect_sorted_tuples(result_df.groupBy("doc_id", "n_removed").count()) == [
        (1, 0, 2000),
        (2, 40, 500),
    ]


def test_empty_table_returns_no_rows(documents):
    assert remove_duplicate_substrings(documents()).collect() == []
