"""Byte-level BPE over overlapping chunks, so that long texts are encoded in parallel.

Each chunk is pre-tokenised independently, assuming it starts on a pre-token boundary. That may be
wrong, but the split pattern has no lookbehind: once the scans of two adjacent chunks share a
boundary in their overlap, they agree from there on. The text is stitched at these shared
boundaries, and the pieces between them are encoded in parallel.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatterloom.functions.columns import nested_literal, let
from chatterloom.llm.arrays import to_list_array, counts_to_offsets
from chatterloom.llm.tasks import (
    make_text_udf,
    cache_per_worker,
    checkpoint_to_storage,
    to_struct_array,
    text_or_empty,
)
from chatterloom.llm.vocabularies import (
    CachedPieceEncoder,
    build_bpe_encoder,
    read_ranks,
)
from chatterloom.session import get_target_parallelism

# The pre-tokenisation pattern used to train the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Number of trailing pre-tokens that truncation at the end of a chunk can affect.
_UNSTABLE_PRE_TOKENS = 2


@dataclass(frozen=True)
class ByteBpe:
    """Byte-level BPE tokeniser defined by merge ranks. Chunk size and overlap are in characters."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN
    chunk_size: int = 32_768
    overlap: int = 512

    def __post_init__(self) -> None:
        if not 0 < self.overlap <= self.chunk_size:
            raise ValueError("The overlap must be positive and no longer than a chunk.")

    @classmethod
    def from_file(cls, path: Path | str, **kwargs) -> "ByteBpe":
        return cls(read_ranks(path), **kwargs)

    def encode(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id` and token `ids` for every row, identical to encoding without chunking.

        Null and empty texts produce no tokens. Duplicate rows and rows with a null `doc_id` are
        encoded normally, other columns are ignored, and special tokens are treated as plain text.
        Texts that fit in one chunk need no stitching, so they are encoded without a shuffle.
        """
        spark = documents.sparkSession
        texts = documents.select("doc_id", text_or_empty().alias("text"))
        encode_piece = self._piece_encoder(spark)
        num_partitions = get_target_parallelism(spark)
        is_long = F.length("text") > self.chunk_size
        full_text_ids = encode_piece("text", F.lit(0), F.lit(None).cast("int"))
        encoded_short = texts.filter(~is_long).select(
            "doc_id", full_text_ids.alias("ids")
        )

        long_texts = checkpoint_to_storage(
            texts.filter(is_long).withColumn("row", F.monotonically_increasing_id())
        )
        chunks = self._chunks(long_texts).repartition(num_partitions, "row", "chunk")
        pieces = self._stitched(chunks).repartition(num_partitions, "row", "piece")
        encoded_pieces = pieces.withColumn("ids", encode_piece("text", "start", "stop"))
        encoded_long = encoded_pieces.groupBy("row", "doc_id").agg(
            F.flatten(_collect_ordered("piece", "ids")).alias("ids")
        )
        return encoded_short.unionByName(encoded_long.drop("row"))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to their concatenated bytes, which may not be valid UTF-8.

        A null array returns null. Null and out-of-vocabulary ids are skipped.
        """
        tokens_by_rank = [""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens_by_rank[rank] = token.decode("latin-1")
        tokens = nested_literal(tokens_by_rank, "array<string>")
        characters = F.array_join(
            F.transform(ids, lambda rank: F.get(tokens, rank)), ""
        )
        return F.encode(characters, "ISO-8859-1")

    def _chunks(self, texts: DataFrame) -> DataFrame:
        """Return one row per chunk, with its `body` and the start of the next chunk (`ahead`)."""

        def with_overlap(bodies: Column) -> Column:
            def build_chunk(body: Column, index: Column) -> Column:
                lookahead = F.substring(F.get(bodies, index + 1), 1, self.overlap)
                return F.struct(
                    index.alias("chunk"), body.alias("body"), lookahead.alias("ahead")
                )

            return F.transform(bodies, build_chunk)

        bodies = F.regexp_extract_all(
            "text", F.lit(f"(?s).{{1,{self.chunk_size}}}+"), 0
        )
        return texts.select("row", "doc_id", F.inline(let(bodies, with_overlap)))

    def _stitched(self, chunks: DataFrame) -> DataFrame:
        """Return one row per piece, with its `text` and the `start` to `stop` range to encode.

        If adjacent chunks share no boundary, e.g. inside a pre-token longer than the overlap,
        later boundaries cannot be trusted, so the rest of the text stays a single piece.
        """
        doc_window = Window.partitionBy("row").orderBy("chunk")
        text_with_overlap = F.concat_ws("", "body", "ahead")
        shared_boundaries = F.array_intersect(
            "boundaries.head", F.lag("boundaries.tail").over(doc_window)
        )
        is_aligned = F.count("start").over(doc_window) == F.col("chunk") + 1
        assigned_chunks = (
            chunks.withColumn("boundaries", self._boundary_finder()(text_with_overlap))
            .withColumn(
                "start",
                F.when(F.col("chunk") == 0, 0).otherwise(
                    F.array_min(shared_boundaries)
                ),
            )
            .withColumn("start", F.when(is_aligned, F.col("start")))
            .withColumn("piece", F.count("start").over(doc_window))
            .withColumn("stop", self.chunk_size + F.lead("start").over(doc_window))
            .withColumn(
                "text",
                F.when(F.isnull("stop"), F.col("body")).otherwise(text_with_overlap),
            )
        )
        return assigned_chunks.groupBy("row", "doc_id", "piece").agg(
            F.array_join(_collect_ordered("chunk", "text"), "").alias("text"),
            F.max("start").alias("start"),
            F.max("stop").alias("stop"),
        )

    def _boundary_finder(self) -> Callable[[Column], Column]:
        """Build a UDF that finds pre-token start offsets in a chunk's `head` and `tail` overlaps."""
        split_regex = regex.compile(self.pattern)
        chunk_size = self.chunk_size
        overlap = self.overlap

        def find_boundaries(chunks: pa.Array) -> pa.Array:
            pre_token_lists = (
                split_regex.findall(chunk)[:-_UNSTABLE_PRE_TOKENS]
                for chunk in chunks.to_pylist()
            )
            starts = [
                counts_to_offsets(list(map(len, pre_tokens)))
                for pre_tokens in pre_token_lists
            ]
            return to_struct_array(
                head=[offsets[offsets < overlap] for offsets in starts],
                tail=[
                    offsets[offsets >= chunk_size] - chunk_size for offsets in starts
                ],
            )

        return make_text_udf(
            find_boundaries, "struct<head: array<int>, tail: array<int>>"
        )

    def _piece_encoder(self, spark: SparkSession) -> Callable[..., Column]:
        split_regex = regex.compile(self.pattern)
        ranks = self.ranks
        get_encoder = cache_per_worker(
            spark, lambda: CachedPieceEncoder(build_bpe_encoder(ranks))
        )

        def pre_tokenise(text: str, start: int, stop: int | None) -> list[str]:
            pre_tokens = split_regex.findall(text, start)
            if stop is None:
                return pre_tokens
            return pre_tokens[
                : np.searchsorted(
                    counts_to_offsets(list(map(len, pre_tokens))), stop - start
                )
            ]

        def encode(*columns: pa.Array) -> pa.Array:
            pre_token_lists = list(
                map(pre_tokenise, *(column.to_pylist() for column in columns))
            )
            flattened = pa.array(
                list(chain.from_iterable(pre_token_lists)), pa.string()
            )
            return to_list_array(
                *get_encoder()(
                    flattened, counts_to_offsets(list(map(len, pre_token_lists)))
                )
            )

        return make_text_udf(encode, "array<int>")


def _collect_ordered(order_column: str, value_column: str) -> Column:
    """Collect a group's values into an array sorted by `order_column`."""
    return F.sort_array(F.collect_list(F.struct(order_column, value_column)))[
        value_column
    ]
