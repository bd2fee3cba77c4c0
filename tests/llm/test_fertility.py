import math
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from chatterloom.llm import queries
from chatterloom.llm.fertility import evaluate_quality
from chatterloom.llm.vocabularies import resolve_vocabulary_path
from tests.llm.texts import generate_words, split_words


@pytest.fixture(scope="module")
def vocabularies() -> list:
    return [resolve_vocabulary_path(name) for name in queries.FERTILITY_VOCABULARIES]


def base_counts(text: str | None) -> tuple:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_query_matches_reference_counts_and_quality_labels(dataset, corpus):
    rows = {row["doc_id"]: row for row in dataset.rows(queries.document_quality)}
    actual_counts = {doc_id: tuple(row.values())[1:7] for doc_id, row in rows.items()}
    assert actual_counts == {
        doc_id: base_counts(text) for doc_id, text in corpus.items()
    }
    assert not any(row["kept"] for row in rows.values() if row["base_failed"])
    confusion_matrix = Counter(
        (label["quality"], rows[label["doc_id"]]["kept"])
        for label in dataset.sql("SELECT doc_id, quality FROM labels")
        if not rows[label["doc_id"]]["base_failed"]
    )
    assert confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 2 * confusion_matrix[0, True]


def test_handles_edge_case_rows(documents, vocabularies):
    half_repeated = " ".join(["ha"] * 25 + generate_words(0, 25))
    texts = [
        None,
        "",
        " \n \n",
        "a\r\na\na\n\xa0\n\xa0",
        "<é> & 🙂",
        half_repeated,
        "x" * 200_000,
    ]
    texts += [" ".join(generate_words(0, 200_000, 200))] * 2
    rows = evaluate_quality(
        documents(*((None, text) for text in texts)), vocabularies
    ).collect()
    assert sorted(tuple(row)[1:7] for row in rows) == sorted(map(base_counts, texts))
    assert all(row.kept == (not row.base_failed) for row in rows)
    assert evaluate_quality(documents(), vocabularies).collect() == []


def test_fertility_metrics_match_sentencepiece(documents, vocabularies):
    text = "the cat and the 🦜 ate ꙮ"
    tokenizer = SentencePieceProcessor(model_file=str(vocabularies[0]))
    ids = [token_id for word in text.split() for token_id in tokenizer.encode(word)]
    probabilities = [count / len(ids) for count in Counter(ids).values()]
    row = evaluate_quality(documents((1, text)), vocabularies).first()
    assert row.script == "latin" and row.fertility[1].fallback_share > 0
    assert tuple(row.fertility[0])[1:] == pytest.approx(
        (
            len(text.replace(" ", "")) / len(ids),
            sum(map(tokenizer.is_byte, ids)) / len(ids),
            -sum(p * math.log2(p) for p in probabilities),
        )
    )


def test_bands_are_per_language_with_script_fallback(frame, vocabularies):
    # The texts are synthetic random letters; some are deliberately mislabelled.
    to_georgian = str.maketrans("waeioubdkmr", "ვაეიოუბდკმრ")
    latin = [" ".join(generate_words(seed, 100)) for seed in range(32)]
    georgian = [text.translate(to_georgian) for text in latin]
    typical_rows = [("en", text) for text in latin[:30]] + [
        ("ka", text) for text in georgian[:30]
    ]
    edge_case_rows = [
        ("en", georgian[30]),
        (None, georgian[31]),
        (None, latin[31].replace(" ", " 🦜")),
    ]
    docs_df = frame(
        "doc_id long, lang string, text string",
        *((doc_id, *row) for doc_id, row in enumerate(typical_rows + edge_case_rows)),
    )
    results = evaluate_quality(docs_df, vocabularies).collect()
    assert sorted(row.doc_id for row in results if not row.kept) == [60, 62]
