import random

import pytest
import tiktoken

from chatterloom.llm import queries
from chatterloom.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from chatterloom.llm.vocabularies import read_ranks, resolve_vocabulary_path
from tests.llm.texts import generate_words, sha256

FRAGMENTS = [
    "'",
    "'ll",
    "'s",
    "l",
    " ",
    "  ",
    "\n",
    "\t",
    "é",
    "word",
    "7",
    "42",
    "!",
    "🙂",
    "漢",
    "\xa0",
]


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return read_ranks(resolve_vocabulary_path(queries.BYTE_RANKS))


def build_tiktoken_encoding(
    ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def assert_matches_tiktoken(documents, bpe: ByteBpe, texts: list[str | None]) -> None:
    encoded_df = bpe.encode(documents(*enumerate(texts))).withColumn(
        "decoded", bpe.decode("ids")
    )
    rows = sorted(encoded_df.collect())
    reference = build_tiktoken_encoding(bpe.ranks, bpe.pattern)
    assert [row.ids for row in rows] == [
        reference.encode_ordinary(text or "") for text in texts
    ]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]


def test_query_matches_tiktoken(dataset, corpus, ranks):
    encoded = zip(
        corpus.items(),
        build_tiktoken_encoding(ranks).encode_ordinary_batch(list(corpus.values())),
    )
    assert sorted(
        tuple(row.values()) for row in dataset.rows(queries.byte_bpe_digests)
    ) == [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for (doc_id, text), ids in encoded
    ]


@pytest.mark.parametrize("chunk_size, overlap", [(37, 30), (16, 16), (5, 1)])
def test_chunk_boundaries_do_not_change_token_ids(
    documents, ranks, chunk_size, overlap
):
    rng = random.Random(chunk_size)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(150))) for _ in range(200)]
    assert_matches_tiktoken(
        documents, ByteBpe(ranks, SPLIT_PATTERN, chunk_size, overlap), texts
    )


def test_misaligned_chunks_are_not_merged(documents, ranks):
    three_digit_pattern = SPLIT_PATTERN.replace(r" ?\p{N}+", r"\p{N}{1,3}")
    texts = [f"{'x' * offset}{'1234567' * 60} and more words" for offset in range(4)]
    assert_matches_tiktoken(
        documents, ByteBpe(ranks, three_digit_pattern, 30, 20), texts
    )


def test_encodes_edge_case_and_very_long_texts(documents, ranks):
    long_text = " ".join(generate_words(0, 60_000))
    repeated_chars = (
        f"{long_text[:40_000]}{' ' * 70_000}x{'a' * 70_000} {long_text[:40_000]}"
    )
    texts = [
        None,
        "",
        "<|endoftext|>",
        "\x00\ufeff",
        long_text,
        long_text[:32_768],
        long_text[:32_769],
        repeated_chars,
    ]
    assert_matches_tiktoken(documents, ByteBpe(ranks), texts)


def test_handles_duplicate_rows_null_ids_and_empty_input(documents, ranks):
    bpe = ByteBpe(ranks, chunk_size=40, overlap=30)
    text = " ".join(generate_words(0, 50))
    rows = bpe.encode(documents((1, text), (1, text), (None, text))).collect()
    assert [row.ids for row in rows] == [
        build_tiktoken_encoding(ranks).encode_ordinary(text)
    ] * 3
    assert bpe.encode(documents()).collect() == []


def test_decode_returns_raw_bytes(frame, ranks):
    ids_df = frame(
        "ids array<int>",
        ([ranks[b"\xff"], -1, None, 10**6, ranks[b"a"]],),
        ([],),
        (None,),
    )
    decoded_df = ids_df.select(ByteBpe(ranks).decode("ids"))
    assert [row[0] for row in decoded_df.collect()] == [b"\xffa", b"", None]
