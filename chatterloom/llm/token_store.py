"""Token ids in raw binary shards, with constant-time document lookup by key.

A store is a directory on a file system accessible to every executor:

    shards/N.bin   headerless little-endian unsigned token ids, sorted by doc_id within and
                   across shards, so that a trainer can stream or memory-map them
    index/N.mph    a minimal perfect hash table from doc_id to shard, offset and length
    store.json     the id type and the number of index files; written last

There is one shard per shuffle partition, so `spark.sql.shuffle.partitions` controls shard size.
Each task writes to a unique temporary file and then renames it, so task retries are safe.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chatterloom.functions.numbers import total
from chatterloom.llm.arrays import counts_to_offsets, pack_binary, find_run_starts
from chatterloom.llm.perfect_hash import build_table, look_up
from chatterloom.llm.tasks import (
    select_id_and_text,
    cache_per_worker,
    checkpoint_to_storage,
    slices,
)
from chatterloom.llm.vocabularies import (
    CachedPieceEncoder,
    build_word_encoder,
    encode_whole,
)
from chatterloom.llm.words import WordBatch
from chatterloom.operators.joins import join_lookup
from chatterloom.session import get_target_parallelism
from chatterloom.sources.files import HadoopPath

KEYS_PER_INDEX_FILE = 1_000_000

_INDEX_ENTRY_DTYPE = np.dtype(
    [("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<i8"), ("start", "<i8")]
)
_SHARD_LOCATION_SCHEMA = "doc_id long, shard int, offset long, n_tokens long"
_IDS_PER_READ = 1 << 16
_PAGE_BYTES = 4096
_SLICE_BYTES = 6 << 20
_WORD_CACHE_SIZE = 600_000

EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TokenStore:
    """A handle to a token store: its URI, token id dtype and number of index files."""

    address: str
    id_type: str
    index_files: int

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: str,
        tokenizer_file: Path | str,
        end_id: int,
        wordwise: bool = False,
    ) -> TokenStore:
        """Tokenize documents, append `end_id` to each and write to `folder`, which must not exist.

        `wordwise` encodes each distinct word once, which is several times faster. It is only
        correct for tokenizers that drop whitespace and never merge across it.

        Null or empty text is stored as just the end id. Rows with a null `doc_id` are dropped,
        and the rest are deduplicated by `doc_id`, keeping the text that sorts first. Other
        columns are ignored, and an empty DataFrame produces an empty store.
        """
        spark = documents.sparkSession
        if HadoopPath(spark, folder).exists():
            raise FileExistsError(folder)
        address = HadoopPath(spark, folder).address()
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        id_type = "<u2" if max_token_id < 1 << 16 else "<u4"

        encoder = cache_per_worker(
            spark, partial(_build_encoder, definition, end_id, wordwise)
        )
        row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
        deduplicated_df = (
            select_id_and_text(documents)
            .repartitionByRange(get_target_parallelism(spark), "doc_id")
            .withColumn("place", row_number)
            .filter("place = 1")
            .sortWithinPartitions("doc_id")
        )
        write_shard = partial(_write_shard, address, id_type, encoder)
        locations_df = checkpoint_to_storage(
            deduplicated_df.mapInArrow(write_shard, _SHARD_LOCATION_SCHEMA)
        )

        num_files = max(
            math.ceil(locations_df.count() / KEYS_PER_INDEX_FILE),
            get_target_parallelism(spark),
        )
        num_documents = _write_index(locations_df, address, num_files)
        metadata = {
            "id_type": id_type,
            "index_files": num_files,
            "documents": num_documents,
        }
        HadoopPath(spark, f"{folder}/store.json").write_text(json.dumps(metadata))
        return cls(address, id_type, num_files)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenStore:
        metadata = json.loads(HadoopPath(spark, f"{folder}/store.json").read_text())
        return cls(
            HadoopPath(spark, folder).address(),
            metadata["id_type"],
            metadata["index_files"],
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Read one row for each distinct `doc_id` in `keys` that exists in the store.

        Rows contain `start` (the total token count of all preceding documents), `n_tokens`, and
        `ids` as little-endian uint32. Cost scales with the number of keys, not the store size.
        """
        folder = self.address
        distinct_keys_df = keys.select(F.col("doc_id").cast("long")).dropna().distinct()
        offset_bucket = F.floor(F.col("offset") / _IDS_PER_READ)
        locations_df = (
            distinct_keys_df.withColumn("file", _index_file_id(self.index_files))
            .groupBy("file")
            .applyInArrow(
                lambda group: _lookup_locations(folder, group),
                f"{_SHARD_LOCATION_SCHEMA}, start long",
            )
            .repartition(
                get_target_parallelism(keys.sparkSession), "shard", offset_bucket
            )
            .sortWithinPartitions("shard", "offset")
        )
        read_token_ids = partial(_read_token_ids, folder, self.id_type)
        return locations_df.mapInArrow(
            read_token_ids, "doc_id long, start long, n_tokens long, ids binary"
        )


def _index_file_id(num_files: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(num_files))


def _write_index(locations_df: DataFrame, folder: str, num_files: int) -> int:
    """Write the index files and return the total number of keys."""

    def write_index_file(group: pa.Table) -> pa.Table:
        entries = np.rec.fromarrays(
            [group[name].to_numpy() for name in _INDEX_ENTRY_DTYPE.names],
            _INDEX_ENTRY_DTYPE,
        )
        with _open_atomic_output(
            _index_path(folder, group["file"][0].as_py())
        ) as output:
            output.write(build_table(group["doc_id"].to_numpy(), entries))
        return pa.table({"keys": [len(group)]})

    shard_sizes_df = locations_df.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    key_counts_df = (
        join_lookup(
            locations_df,
            shard_sizes_df.select("shard", shard_start.alias("earlier")),
            ["shard"],
        )
        .withColumns(
            {
                "start": F.col("earlier") + F.col("offset"),
                "file": _index_file_id(num_files),
            }
        )
        .groupBy("file")
        .applyInArrow(write_index_file, "keys long")
    )
    return key_counts_df.agg(total("keys")).first()[0]


def _lookup_locations(folder: str, group: pa.Table) -> pa.Table:
    """Look up keys that hash to one index file. Empty index files are never written."""
    keys = group["doc_id"].to_numpy()
    found, entries = np.zeros(len(keys), bool), np.zeros(0, _INDEX_ENTRY_DTYPE)
    fs, path = _resolve_uri(_index_path(folder, group["file"][0].as_py()))
    if fs.get_file_info(path).type != FileType.NotFound:
        with fs.open_input_file(path) as index_file:
            found, entries = look_up(
                partial(_read_items, index_file), keys, _INDEX_ENTRY_DTYPE
            )
    return pa.table(
        {
            "doc_id": keys[found],
            **{name: entries[name].copy() for name in _INDEX_ENTRY_DTYPE.names},
        }
    )


def _read_token_ids(
    folder: str, id_type: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read token ids at sorted locations, coalescing adjacent documents into one range read."""
    bytes_per_id = np.dtype(id_type).itemsize
    for batch in batches:
        shards, offsets, counts = (
            batch[name].to_numpy() for name in _INDEX_ENTRY_DTYPE.names[:3]
        )
        cumulative_gaps = offsets - counts_to_offsets(counts)[:-1]
        run_starts = find_run_starts(shards, cumulative_gaps, offsets // _IDS_PER_READ)
        for start, stop in zip(run_starts, [*run_starts[1:], len(batch)]):
            doc_offsets = counts_to_offsets(counts[start:stop])
            fs, path = _resolve_uri(_shard_path(folder, shards[start]))
            with fs.open_input_file(path) as shard_file:
                payload = shard_file.read_at(
                    doc_offsets[-1] * bytes_per_id, offsets[start] * bytes_per_id
                )
            ids = np.frombuffer(payload, id_type, doc_offsets[-1]).astype("<u4")
            run_batch = batch[start:stop].select(["doc_id", "start", "n_tokens"])
            yield run_batch.append_column("ids", pack_binary(ids, doc_offsets))


def _build_encoder(definition: str, end_id: int, wordwise: bool) -> EncodeFn:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode_texts = partial(map, partial(encode_whole, tokenizer))
    encode_batch = build_word_encoder(tokenizer) if wordwise else encode_texts
    encode_pieces = CachedPieceEncoder(encode_batch, _WORD_CACHE_SIZE)

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        unit_offsets = np.arange(len(texts) + 1)
        pieces = WordBatch.of(texts) if wordwise else WordBatch(texts, unit_offsets)
        ids, offsets = encode_pieces(pieces.values, pieces.offsets)
        return np.insert(ids, offsets[1:], end_id), offsets + unit_offsets

    return encode


def _write_shard(
    folder: str,
    id_type: str,
    encoder: Callable[[], EncodeFn],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition to the shard with the same id, and yield each document's location."""
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slices(batch["text"], _SLICE_BYTES)
    )
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    with _open_atomic_output(_shard_path(folder, shard)) as output:
        for chunk in chain([first_chunk], chunks):
            ids, offsets = encoder()(chunk["text"])
            output.write(ids.astype(id_type).tobytes())
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard": np.full(len(chunk), shard, np.int32),
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
            )
            tokens_written += len(ids)


def _read_items(
    file: pa.NativeFile, positions: np.ndarray, item: np.dtype
) -> np.ndarray:
    """Read fixed-size items at the given byte offsets, with one request per distinct page."""
    pages, page_indices = np.unique(positions // _PAGE_BYTES, return_inverse=True)
    page_buffers = np.zeros((len(pages), _PAGE_BYTES + item.itemsize), np.uint8)
    for buffer, page in zip(page_buffers, pages):
        data = file.read_at(len(buffer), page * _PAGE_BYTES)
        buffer[: len(data)] = np.frombuffer(data, np.uint8)
    byte_indices = (positions % _PAGE_BYTES)[:, None] + np.arange(item.itemsize)
    return page_buffers[page_indices[:, None], byte_indices].view(item).ravel()


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shards/{shard:08d}.bin"


def _index_path(folder: str, file: int) -> str:
    return f"{folder}/index/{file:08d}.mph"


def _resolve_uri(address: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(address.replace("s3a://", "s3://", 1))


@contextmanager
def _open_atomic_output(address: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to the target path on success."""
    fs, path = _resolve_uri(address)
    parent = path.rpartition("/")[0]
    temp_path = f"{parent}/.attempt-{uuid4().hex}"
    fs.create_dir(parent)
    with fs.open_output_stream(temp_path) as output:
        yield output
    fs.move(temp_path, path)
