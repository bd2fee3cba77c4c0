"""Vectorized ASCII fast paths that reduce the input to Spark regexes and higher-order functions.

Spark evaluates both element by element. They still handle all non-ASCII text, so results never
depend on the Unicode version that a Python library supports.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from chatterloom.functions.text import WHITE_SPACE

_NON_ASCII_WHITESPACE = (
    f"[{''.join(char for char in WHITE_SPACE if not char.isascii())}]"
)
_TEXT_STATS_SCHEMA = "words int, visible int, letters int, capitals int, others string"


def filter_ascii_words(
    text: Column,
    word_characters: str,
    vocabulary: Iterable[str],
    triggers: Iterable[str] = (),
    reach: int = 0,
) -> Column:
    """Drop ASCII words whose lowercase form is not in `vocabulary`; join the rest with spaces.

    Words are runs of the ASCII `word_characters` and any non-ASCII characters. The `reach` words
    after a possible match in `triggers` are also kept, to preserve word distances in that window.
    """
    byte_map = bytes(
        b if b > 127 or chr(b) in word_characters else 32 for b in range(256)
    )
    vocabulary, triggers = (
        pa.array(list(x), pa.large_string()) for x in (vocabulary, triggers)
    )

    def filter_batch(texts: pa.Array) -> pa.Array:
        data, offsets = _to_byte_buffer(texts)
        word_lists = pc.ascii_split_whitespace(
            _from_byte_buffer(data.tobytes().translate(byte_map), offsets)
        )
        words = word_lists.flatten()
        lowercased = pc.ascii_lower(words)
        is_ascii = np.asarray(pc.string_is_ascii(words))
        keep_mask = ~is_ascii | np.asarray(pc.is_in(lowercased, vocabulary))
        if reach:
            # Add a gap of `reach` positions between texts so that no window crosses into the next.
            positions = np.cumsum(is_ascii) + reach * np.asarray(
                pc.list_parent_indices(word_lists)
            )
            opens_window = ~is_ascii | np.asarray(pc.is_in(lowercased, triggers))
            keep_mask |= positions <= np.maximum.accumulate(
                np.where(opens_window, positions + reach, 0)
            )
        indices = np.flatnonzero(keep_mask & (np.asarray(pc.binary_length(words)) > 0))
        starts = np.searchsorted(indices, word_lists.offsets.to_numpy())
        filtered = pa.LargeListArray.from_arrays(
            starts, words.take(indices), mask=texts.is_null()
        )
        return pc.binary_join(filtered, pa.scalar(" ", words.type)).cast(texts.type)

    return F.arrow_udf(filter_batch, "string")(text)


def compute_text_stats(text: Column) -> Column:
    """Count whitespace-separated `words` and ASCII `visible` characters, `letters` and `capitals`.

    The `others` field of the returned struct holds the non-ASCII, non-whitespace characters.
    """
    return F.arrow_udf(_compute_text_stats_batch, _TEXT_STATS_SCHEMA)(text)


def _compute_text_stats_batch(texts: pa.Array) -> pa.Array:
    data, offsets = _to_byte_buffer(
        pc.replace_substring_regex(texts, _NON_ASCII_WHITESPACE, " ")
    )

    def in_range(first: str, last: str) -> np.ndarray:
        return (data >= ord(first)) & (data <= ord(last))

    is_space = in_range("\t", "\r") | (data == 32)
    is_upper = in_range("A", "Z")
    is_non_ascii = data > 127
    masks = {
        "words": ~is_space & np.roll(is_space, 1),
        "visible": ~(is_space | is_non_ascii),
        "letters": is_upper | in_range("a", "z"),
        "capitals": is_upper,
    }
    counts = [
        np.add.reduceat(mask, offsets[:-1], dtype=np.int32) for mask in masks.values()
    ]
    indices = np.flatnonzero(is_non_ascii)
    others = _from_byte_buffer(
        data[indices].tobytes(), np.searchsorted(indices, offsets)
    ).cast(texts.type)
    return pa.StructArray.from_arrays(
        [*counts, others], [*masks, "others"], mask=texts.is_null()
    )


def _to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, each followed by a space, and their offsets."""
    empty, space = pa.array(["", " "], pa.large_string())
    padded = pc.binary_join_element_wise(
        texts.cast(space.type).fill_null(empty), empty, space
    )
    _, offsets, data = padded.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def _from_byte_buffer(data: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)
