import random
import zlib

import numpy as np
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from chatterloom.llm import queries, token_store
from chatterloom.llm.perfect_hash import build_table, look_up
from chatterloom.llm.token_store import TokenStore
from chatterloom.llm.vocabularies import build_word_encoder, resolve_vocabulary_path
from tests.llm.texts import generate_words

RECORD = np.dtype([("number", "<i8")])
EDGE_CASE_TEXTS = {
    -(
        2**63
    ): "It's  ÉTÉ\u00a0ΟΔΟΣ e\u0301 \u0301x 12.5% 漢字 🙂<|endoftext|>\x1f\x85end\r\n",
    -4: None,
    0: "",
    3: " \n ",
    8: " ".join(generate_words(0, 80_000)),
    9: "same",
    2**63 - 1: "same",
}


def get_reference_token_ids(
    name: str, texts: dict[int, str | None]
) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(name)))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts.values()], add_special_tokens=False
    )
    return {doc_id: [*encoding.ids, 1] for doc_id, encoding in zip(texts, encodings)}


def test_query_matches_reference_tokenizer(dataset, corpus):
    expected, start = [], 0
    for doc_id, ids in get_reference_token_ids(queries.STORE_TOKENIZER, corpus).items():
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        start += len(ids)
    assert (
        sorted(tuple(row.values()) for row in dataset.rows(queries.stored_tokens))
        == expected
    )


@pytest.mark.parametrize(
    "name, wordwise", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip(spark, documents, tmp_path, name, wordwise):
    store_dir = tmp_path / "a store"
    docs_df = documents(
        *EDGE_CASE_TEXTS.items(), (9, "same"), (9, "the larger text"), (None, "no key")
    )
    TokenStore.write(
        docs_df, str(store_dir), resolve_vocabulary_path(name), 1, wordwise
    )
    expected = get_reference_token_ids(name, EDGE_CASE_TEXTS)

    keys_df = docs_df.union(documents((77, "never stored")))
    fetched = TokenStore.open(spark, str(store_dir)).fetch(keys_df).collect()
    assert len(fetched) == len(expected)
    assert {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in fetched
    } == expected
    stream = b"".join(
        path.read_bytes() for path in sorted(store_dir.glob("shards/*.bin"))
    )
    ids = np.frombuffer(stream, "<u2").tolist()
    assert ids == [token for doc_tokens in expected.values() for token in doc_tokens]
    assert all(
        ids[row.start : row.start + row.n_tokens] == expected[row.doc_id]
        for row in fetched
    )


def test_word_encoder_matches_full_tokenizer():
    tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path(queries.STORE_TOKENIZER))
    )
    rng = random.Random(0)
    characters = [chr(code_point) for code_point in range(0x21, 0x540)]
    suffixes = ["", ".", "!!", ",###", "'s", "')", "\u030c", "<|endoftext|>"]
    words = [
        "".join(rng.choices(characters, k=3)) + rng.choice(suffixes)
        for _ in range(20_000)
    ]
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(words, add_special_tokens=False)
    ]
    assert list(build_word_encoder(tokenizer)(words)) == expected


def test_task_retry_leaves_no_partial_output(documents, tmp_path, monkeypatch):
    def fail_first_attempt(texts, size):
        yield slice(0, 1)
        assert TaskContext.get().attemptNumber(), "this attempt fails on purpose"
        yield slice(1, len(texts))

    monkeypatch.setattr(token_store, "slices", fail_first_attempt)
    texts = {doc_id: " ".join(generate_words(doc_id, 9)) for doc_id in range(40)}
    name = queries.STORE_TOKENIZER
    store_dir = tmp_path / "store"
    TokenStore.write(
        documents(*texts.items()), str(store_dir), resolve_vocabulary_path(name), 1
    )
    stream = b"".join(
        path.read_bytes() for path in sorted(store_dir.glob("shards/*.bin"))
    )
    assert np.frombuffer(stream, "<u2").tolist() == sum(
        get_reference_token_ids(name, texts).values(), []
    )


def test_empty_store_has_no_keys_and_rejects_overwrite(documents, tmp_path):
    write_args = (
        str(tmp_path / "store"),
        resolve_vocabulary_path(queries.STORE_TOKENIZER),
        70_000,
    )
    store = TokenStore.write(documents(), *write_args)
    assert store.id_type == "<u4" and store.fetch(documents((1, "a"))).collect() == []
    with pytest.raises(FileExistsError):
        TokenStore.write(documents(), *write_args)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 50, 20_000])
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(size):
    keys = np.arange(size) * 7 - 100
    table = build_table(keys, (keys * 3).view(RECORD))
    assert len(table) == 8 + 4 * (size // 2 + 1) + 16 * size
    read_counts = []

    def read(offsets: np.ndarray, dtype: np.dtype) -> np.ndarray:
        read_counts.append(len(offsets))
        return np.frombuffer(
            b"".join(table[offset : offset + dtype.itemsize] for offset in offsets),
            dtype,
        )

    lookup_keys = np.concatenate([keys, keys + 1, [5 * 10**12]])
    found, records = look_up(read, lookup_keys, RECORD)
    assert (
        lookup_keys[found].tolist() == keys.tolist()
        and (records["number"] == keys * 3).all()
    )
    assert sum(read_counts) <= 1 + 2 * len(lookup_keys)
