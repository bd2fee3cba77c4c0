import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from chatterloom.llm import jaccard_join, queries
from chatterloom.llm.components import find_connected_components
from chatterloom.llm.jaccard_join import JaccardJoin, remove_near_duplicates
from tests.llm.texts import replace_random_words, generate_words, split_words
from tests.support import collect_sorted_tuples


def get_shingles(text: str | None, size: int) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    return {tuple(words[start : start + size]) for start in starts}


def brute_force_jaccard_join(
    texts: dict[int, str | None], size: int, threshold: float
) -> tuple[list, dict]:
    """Return the expected `groups` rows and the similarity of each pair meeting the threshold."""
    doc_shingles = {
        doc_id: get_shingles(texts[doc_id], size) for doc_id in sorted(texts)
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in doc_shingles.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    scores = {
        (a, b): Fraction(n, len(doc_shingles[a]) + len(doc_shingles[b]) - n)
        for (a, b), n in overlaps.items()
    }
    edges = {
        pair: float(score)
        for pair, score in scores.items()
        if score >= Fraction(str(threshold))
    }
    groups = {doc_id: {doc_id} for doc_id in doc_shingles}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    degrees = Counter(doc_id for pair in edges for doc_id in pair)
    return [
        (doc_id, len(doc_shingles[doc_id]), min(groups[doc_id]), degrees[doc_id])
        for doc_id in doc_shingles
    ], edges


def test_query_matches_brute_force(dataset, corpus):
    expected, edges = brute_force_jaccard_join(corpus, 3, 0.9)
    assert min(edges.values()) < 1
    assert (
        sorted(tuple(row.values()) for row in dataset.rows(queries.near_copy_groups))
        == expected
    )


@pytest.mark.parametrize("size, threshold", [(5, 0.8), (1, 0.5)])
def test_finds_each_pair_exactly_once_across_cohorts(
    documents, monkeypatch, size, threshold
):
    monkeypatch.setattr(jaccard_join, "COHORT_MEMBERS", 10)
    rng = random.Random(size)
    originals = [generate_words(0, 120)] * 10 + [
        generate_words(seed, rng.randrange(1, 90), 60) for seed in range(1, 20)
    ]
    copies = (
        replace_random_words(rng.choice(originals), rng.randrange(4), seed)
        for seed in range(300)
    )
    texts = dict(enumerate(" ".join(words[rng.randrange(3) :]) for words in copies))
    expected, edges = brute_force_jaccard_join(texts, size, threshold)

    join = JaccardJoin.of(
        documents(*texts.items()), size, threshold, block_bytes=10_000
    )
    assert collect_sorted_tuples(join.groups()) == expected
    class_ids = {row.class_id for row in join.members.collect()}
    expected_pairs = [
        (*pair, score) for pair, score in edges.items() if class_ids.issuperset(pair)
    ]
    assert collect_sorted_tuples(join.pairs()) == sorted(expected_pairs)


def test_templated_documents_collapse_into_few_classes(documents):
    similar_template, hub_template, isolated_template = (
        generate_words(seed, 44) for seed in range(3)
    )

    def fill_template(
        template: list[str], doc_id: int, num_fields: int
    ) -> tuple[int, str]:
        return doc_id, " ".join(
            [*template, *(f"{doc_id}-{field}" for field in range(num_fields))]
        )

    rows = [fill_template(similar_template, doc_id, 1) for doc_id in range(3000)]
    rows += [fill_template(hub_template, doc_id, 8) for doc_id in range(3000, 6000)] + [
        fill_template(hub_template, 6000, 0)
    ]
    rows += [
        fill_template(isolated_template, doc_id, 8) for doc_id in range(7000, 9000)
    ]
    join = JaccardJoin.of(documents(*rows))
    assert join.members.select("class_id").distinct().count() == 4
    assert [row[2:] for row in collect_sorted_tuples(join.groups())] == [
        *[(0, 2999)] * 3000,
        *[(3000, 1)] * 3000,
        (3000, 3000),
        *((doc_id, 0) for doc_id in range(7000, 9000)),
    ]


def test_handles_edge_case_texts_and_threshold_boundary(documents):
    long_words = generate_words(0, 120_000)
    short_words = generate_words(1, 12)
    texts = dict(
        enumerate(
            [
                None,
                None,
                "",
                " \n",
                "One",
                "oNE\t",
                "É",
                "é",
                "one two",
                "one one one one",
                "one one",
            ]
            + [
                " ".join(words)
                for words in (
                    long_words,
                    replace_random_words(long_words, 500, 2),
                    short_words,
                    short_words[:-1],
                    short_words[:-2],
                )
            ]
        )
    )
    docs_df = documents(*texts.items(), (4, "One"), (None, "One"))
    expected, edges = brute_force_jaccard_join(texts, 3, 0.9)
    assert edges[13, 14] == 0.9 and (14, 15) not in edges
    assert collect_sorted_tuples(JaccardJoin.of(docs_df, 3, 0.9).groups()) == expected


def test_dedup_keeps_lowest_id_per_group_with_all_columns(documents):
    docs_df = documents((5, "a b"), (3, "A b"), (4, None), (6, None), (None, "a b"))
    assert collect_sorted_tuples(
        remove_near_duplicates(docs_df)
    ) == collect_sorted_tuples(docs_df.filter("doc_id IS DISTINCT FROM 5"))
    assert remove_near_duplicates(documents()).collect() == []


def test_long_chain_forms_one_connected_component(frame):
    nodes = random.Random(0).sample(range(100), 100)
    edges_df = frame(
        "node long, other long", *zip(nodes, nodes[1:]), (501, 500), (500, 501), (7, 7)
    )
    assert collect_sorted_tuples(find_connected_components(edges_df)) == [
        *((node, 0) for node in range(1, 100)),
        (501, 500),
    ]
