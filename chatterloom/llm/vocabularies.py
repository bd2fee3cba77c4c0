"""Loaders for public tokenizer files, and encoders that cache results for common text pieces.

Tokenizer files are read on the driver and broadcast to the executors.
"""

import base64
import os
import re
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from chatterloom.llm.arrays import pack_binary, unpack

BatchEncodeFn = Callable[[list[str]], Iterable[Sequence[int]]]

PIECE_CACHE_SIZE = 120_000

_MAX_CACHED_PIECE_LENGTH = 64
# Non-combining Latin, Greek and Cyrillic letters, and common trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_PUNCTUATION = '.,;:!?")#$%&*'


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read a `.tiktoken` file as a map from token bytes to merge rank (also the token id)."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def build_bpe_encoder(ranks: dict[bytes, int]) -> BatchEncodeFn:
    """Build an encoder that applies BPE to each piece without further pre-tokenization."""
    encoding = tiktoken.Encoding(
        "ranks", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
    )
    return lambda pieces: map(encoding.encode_ordinary, pieces)


def encode_whole(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def build_word_encoder(tokenizer: Tokenizer) -> BatchEncodeFn:
    """Build a per-word encoder for a tokenizer that drops whitespace and never merges across it.

    Normalization and pre-tokenization dominate tokenizer runtime, but a run of plain letters
    always maps, character by character, to a single pre-token. The tokenizer is probed once for
    the letters and punctuation that are safe, and matching runs are passed directly to its model.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    reserved_chars = {
        token.content[0] for token in tokenizer.get_added_tokens_decoder().values()
    }
    normalization_map = {ord(char): "".join(pre_tokenize(char)) for char in _LETTERS}
    letters = {
        char
        for char in _LETTERS
        if pre_tokenize(f"a{char}a") == [f"a{normalization_map[ord(char)]}a"]
    }
    punctuation = {
        char
        for char in _PUNCTUATION
        if pre_tokenize(f"a{char}") == ["a", *pre_tokenize(char)]
    }
    char_classes = (
        re.escape("".join(sorted(chars - reserved_chars)))
        for chars in (letters, punctuation)
    )
    # Words never contain spaces; the space only prevents an empty regex character class.
    fast_path_pattern = re.compile("([ {}]+)([ {}]*)".format(*char_classes))
    tokenize = tokenizer.model.tokenize
    encode_suffix = lru_cache(1024)(lambda suffix: encode_whole(tokenizer, suffix))

    def encode(word: str) -> list[int]:
        if not (match := fast_path_pattern.fullmatch(word)):
            return encode_whole(tokenizer, word)
        letter_run, suffix = match.groups()
        return [
            token.id for token in tokenize(letter_run.translate(normalization_map))
        ] + encode_suffix(suffix)

    return lambda words: map(encode, words)


class CachedPieceEncoder:
    """Encodes words or pre-tokens individually, caching the token ids of the first ones seen.

    Every call rehashes the cached pieces, so the cache size should not exceed the pieces per call.
    """

    def __init__(self, encode_all: BatchEncodeFn, cache_size: int = PIECE_CACHE_SIZE):
        self._encode_all = encode_all
        self._remembered = cache_size
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def __call__(
        self, pieces: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode flat pieces with per-text offsets into flat token ids with per-text offsets."""
        num_cached = len(self._pieces)
        dict_encoded = pa.concat_arrays(
            [self._pieces, pieces.cast(pa.string())]
        ).dictionary_encode()
        cache_misses = (
            dict_encoded.dictionary[num_cached:].to_numpy(zero_copy_only=False).tolist()
        )
        new_ids = pa.array(
            self._encode_all(cache_misses), pa.list_(pa.int32()), size=len(cache_misses)
        )
        ids_by_piece = pa.concat_arrays(
            [
                self._ids,
                pack_binary(new_ids.values.to_numpy(), new_ids.offsets.to_numpy()),
            ]
        )
        if num_cached < self._remembered:
            is_cacheable = (
                pc.binary_length(dict_encoded.dictionary).to_numpy()
                <= _MAX_CACHED_PIECE_LENGTH
            )
            cache_indices = np.flatnonzero(is_cacheable)[: self._remembered]
            self._pieces, self._ids = dict_encoded.dictionary.take(
                cache_indices
            ), ids_by_piece.take(cache_indices)
        ids, piece_offsets = unpack(
            ids_by_piece.take(dict_encoded.indices[num_cached:]), np.int32
        )
        return ids, piece_offsets[offsets]
