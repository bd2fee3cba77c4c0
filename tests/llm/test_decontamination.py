import math
import random
import re

import numpy as np
import pytest

from chatterloom.llm import queries
from chatterloom.llm.decontamination import (
    MatchConfig,
    find_contamination,
    remove_contaminated,
)
from chatterloom.llm.simhash import BitVotes, HammingIndex
from tests.llm.texts import replace_random_words, generate_words
from tests.support import collect_sorted_tuples

SCHEMA = "item_id long, text string"


def shingles_of(text: str) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.casefold())
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def brute_force_overlaps(
    texts: dict[int, str], items: dict[int, str]
) -> dict[tuple[int, int], float]:
    """Return the IDF-weighted shingle containment of (doc_id, item_id) pairs scoring at least 0.8."""
    item_shingles = {item_id: shingles_of(text) for item_id, text in items.items()}
    weights = {
        shingle: math.log1p(
            len(item_shingles)
            / sum(shingle in other for other in item_shingles.values())
        )
        for shingles in item_shingles.values()
        for shingle in shingles
    }
    scores = {
        (doc_id, item_id): sum(map(weights.get, shingles & doc_shingles))
        / sum(map(weights.get, shingles))
        for doc_id, doc_shingles in zip(texts, map(shingles_of, texts.values()))
        for item_id, shingles in item_shingles.items()
    }
    return {pair: score for pair, score in scores.items() if round(score, 12) >= 0.8}


def test_query_matches_brute_force(dataset, corpus):
    items = {row["item_id"]: row["text"] for row in dataset.sql("FROM benchmark")}
    rows = dataset.rows(queries.benchmark_leaks)
    actual = {(row["doc_id"], row["item_id"]): row["similarity"] for row in rows}
    assert actual and actual == pytest.approx(brute_force_overlaps(corpus, items))


@pytest.mark.parametrize("words_per_scan", [10**6, 2000])
def test_detects_all_exact_and_most_edited_copies(documents, frame, words_per_scan):
    lengths = [*range(5, 70, 2), 130, 255, 256, 700]
    items = {length: generate_words(length, length) for length in lengths}
    leaked_items = [
        replace_random_words(words, edits, seed)
        for words in items.values()
        for seed, edits in enumerate((0, 1, 1, 1, 2, 9), 1000)
    ]
    texts = {
        doc_id: " ".join(
            generate_words(-doc_id - 1, doc_id % 40)
            + words
            + generate_words(doc_id + 5000, doc_id % 7)
        )
        for doc_id, words in enumerate(leaked_items)
    }
    item_texts = {item_id: " ".join(words) for item_id, words in items.items()}
    expected = brute_force_overlaps(texts, item_texts)

    docs_df = documents(*texts.items())
    benchmark_df = frame(SCHEMA, *item_texts.items())
    leaks_df = find_contamination(
        docs_df, benchmark_df, MatchConfig(words_per_scan=words_per_scan)
    )
    actual = {(row.doc_id, row.item_id): row.similarity for row in leaks_df.collect()}
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert all(pair in actual for pair, score in expected.items() if score > 0.9999)
    assert (
        np.mean([pair in actual for pair, score in expected.items() if score < 0.9999])
        >= 0.9
    )


def test_shared_template_is_not_flagged_as_contamination(documents, frame):
    template = generate_words(0, 44)
    benchmark_df = frame(
        SCHEMA, *((i, " ".join(template + generate_words(i, 6))) for i in range(1, 40))
    )
    docs_df = documents(
        (1, " ".join(template + generate_words(99, 6))),
        (2, " ".join(template + generate_words(7, 6))),
    )
    assert collect_sorted_tuples(find_contamination(docs_df, benchmark_df)) == [
        (2, 7, 0, 1.0)
    ]


def test_handles_edge_case_rows(documents, frame):
    german = "Wie groß ist die Straße, bitte?"
    chinese = "中国的首都是哪里"
    benchmark_df = frame(
        SCHEMA,
        (1, german),
        (1, german),
        (None, chinese),
        (2, None),
        (3, ""),
        (4, "wie groß"),
    )
    uppercase_text = "WIE GROSS IST\nDIE “STRASSE” BITTE!!"
    long_text = " ".join([*generate_words(0, 200_000), german, german])
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "Wie groß ist"),
        (4, "die Straße, bitte?"),
        (None, german),
    ]
    docs_df = documents(
        *clean_rows,
        (5, uppercase_text),
        (5, uppercase_text),
        (6, long_text),
        (7, f"问：{chinese}？"),
    )
    assert collect_sorted_tuples(find_contamination(docs_df, benchmark_df)) == [
        *[(5, 1, 0, 1.0)] * 2,
        (6, 1, 200_000, 1.0),
        (7, None, 1, 1.0),
    ]
    assert collect_sorted_tuples(
        remove_contaminated(docs_df, benchmark_df)
    ) == collect_sorted_tuples(documents(*clean_rows))
    assert find_contamination(docs_df, frame(SCHEMA)).collect() == []
    assert find_contamination(documents(), benchmark_df).collect() == []


def test_window_simhashes_match_bitwise_majority_vote():
    word_hashes = np.random.default_rng(0).integers(
        0, 2**64, 900, np.uint64
    ) | np.uint64(255)
    bits = (word_hashes[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
    for size in (1, 13, 255):
        votes = [
            bits[start : start + size].sum(axis=0) > size // 2
            for start in range(901 - size)
        ]
        expected = [
            sum(1 << int(bit) for bit in np.flatnonzero(majority)) for majority in votes
        ]
        assert BitVotes(word_hashes).simhashes(size).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_hamming_index_returns_all_matches_within_radius(radius):
    rng = random.Random(radius)
    fingerprints = np.array([rng.getrandbits(64) for _ in range(200)], np.uint64)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), i % 13)) for i in range(3000)
    ]
    probes = np.resize(fingerprints, 3000) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex(fingerprints, radius).within_radius(probes))) == set(
        zip(*expected)
    )
