"""Remove passages that occur earlier in the corpus, using relative Lempel-Ziv parsing.

Parsing every document against every reference block would be quadratic, so anchors (minimisers)
determine which block each passage is compared with:

1. A window's anchor is its half-length word n-gram with the smallest hash. Identical windows have
   the same anchor, and adjacent windows usually share one, so there are few anchors to count.
2. A window whose anchor occurs only once cannot be a duplicate. The other windows are grouped into
   passages, routed to a block containing the first document with that anchor, and factorised
   against that block.
3. Where a factor ends or is too short, some windows have no match in that document. If such a
   window is a duplicate, its first occurrence was left unmatched in the same way, so comparing
   these boundary windows with each other finds the remaining duplicates.

The result is the same as parsing against all blocks. Anchor hash collisions only add work.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterloom.functions.columns import let
from chatterloom.llm.arrays import (
    to_byte_buffer,
    counts_to_offsets,
    pack_binary,
    segment_sums,
    find_run_starts,
)
from chatterloom.llm.lempel_ziv import DIGEST_FIELDS, FACTOR_FIELDS, parse_block
from chatterloom.llm.tasks import (
    get_num_blocks,
    select_id_and_text,
    make_text_udf,
    checkpoint_to_storage,
    slices,
    to_struct_array,
)
from chatterloom.llm.words import (
    WordBatch,
    build_duplicate_checker,
    ngram_fingerprints,
    split_words,
)

PASSAGE_WORDS_PER_BLOCK = 250_000
PASSAGE_WORDS_PER_COPY = 8_000

_BYTES_PER_WORD = 6
_SPAN_FIELDS = FACTOR_FIELDS[1:]


def remove_duplicate_substrings(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove every run of `window` consecutive words that also starts at an earlier position.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Words are compared without normalisation, and always against the original input. The result has
    `doc_id`, `n_words`, `n_removed`, the remaining `text` with its whitespace preserved, and the
    removed word `spans`, each with the location it duplicates. Spans may overlap.

    Null text is treated as empty. Rows with a null id cannot be ordered and are dropped. Rows that
    share an id are treated as one document and get the same spans. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    texts = select_id_and_text(documents)
    spans = F.sort_array(F.collect_set(F.struct(*_SPAN_FIELDS)))
    factors = _factorise_passages(
        texts, _find_candidate_passages(texts, window), window
    )
    spans_by_doc = factors.groupBy("doc_id").agg(spans.alias("spans"))
    remove_spans_udf = make_text_udf(
        _remove_spans, "n_words long, n_removed long, text string"
    )
    return (
        texts.join(spans_by_doc, "doc_id", "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
        .select(
            "doc_id",
            F.inline(F.array(remove_spans_udf("text", "spans.start", "spans.length"))),
            "spans",
        )
    )


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return candidate duplicates: `doc_id`, `start`, `length` and a `source_id` to compare with."""
    schema = "anchor long, doc_id long, start int, windows int, recurs int"
    anchors = texts.mapInArrow(partial(_find_anchor_runs, window), schema)
    anchor_sources = checkpoint_to_storage(
        anchors.groupBy("anchor")
        .agg(
            F.min("doc_id").alias("source_id"), F.sum(F.col("recurs") + 1).alias("uses")
        )
        .filter("uses > 1")
        .drop("uses")
    )
    doc_window_spec = Window.partitionBy("doc_id").orderBy("start")
    run_end = F.col("start") + F.col("windows")
    continues_passage = (F.lag(run_end).over(doc_window_spec) == F.col("start")) & (
        F.lag("source_id").over(doc_window_spec) == F.col("source_id")
    )
    return checkpoint_to_storage(
        anchors.join(anchor_sources, "anchor")
        .filter("doc_id > source_id OR recurs = 1")
        .withColumn("opens", ~continues_passage.eqNullSafe(True))
        .withColumn("passage", F.count_if("opens").over(doc_window_spec))
        .groupBy("doc_id", "passage", "source_id")
        .agg(F.min("start").alias("start"), F.max(run_end + window - 1).alias("end"))
        .selectExpr("doc_id", "source_id", "start", "end - start AS length")
    )


def _factorise_passages(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Factorise candidate passages, replicating heavily referenced sources to limit block skew."""
    num_blocks = get_num_blocks(candidates, F.col("length"), PASSAGE_WORDS_PER_BLOCK)
    text_bytes = F.max(F.octet_length("text")).alias("bytes")
    source_sizes = texts.groupBy(F.col("doc_id").alias("source_id")).agg(text_bytes)
    words_per_replica = F.greatest(
        F.lit(PASSAGE_WORDS_PER_COPY), F.col("bytes") / _BYTES_PER_WORD
    )
    replica_counts = checkpoint_to_storage(
        candidates.groupBy("source_id")
        .agg(F.sum("length").alias("quoted"))
        .join(source_sizes, "source_id")
        .select(
            "source_id",
            "bytes",
            F.ceil(F.col("quoted") / words_per_replica).alias("copies"),
        )
    )
    replicated_words = F.col("copies") * F.col("bytes") / _BYTES_PER_WORD
    num_blocks = max(
        num_blocks,
        get_num_blocks(replica_counts, replicated_words, PASSAGE_WORDS_PER_BLOCK),
    )

    def assign_block(replica_index: Column) -> Column:
        return F.pmod(F.hash("source_id") + replica_index, F.lit(num_blocks)).alias(
            "block"
        )

    def extract_passages(words: Column) -> Column:
        def extract_passage(route: Column) -> Column:
            passage_words = F.slice(words, route["start"] + 1, route["length"])
            return route.withField("text", F.array_join(passage_words, " ")).dropFields(
                "length"
            )

        return F.transform("routes", extract_passage)

    passage_block = assign_block(F.pmod(F.xxhash64("doc_id", "start"), F.col("copies")))
    routes_by_doc = (
        candidates.join(replica_counts, "source_id")
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.struct("doc_id", passage_block, "start", "length")).alias(
                "routes"
            )
        )
    )
    passages = texts.join(routes_by_doc, "doc_id").select(
        F.inline(let(split_words("text"), extract_passages))
    )
    # Both sides of the cogroup derive from `texts`; `inline` gives each new, unambiguous columns.
    zero_start = F.lit(0).alias("start")
    reference_texts = (
        texts.join(replica_counts, F.col("doc_id") == F.col("source_id"))
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
        .select(
            F.inline(
                F.array(
                    F.struct("doc_id", assign_block(F.col("copy")), zero_start, "text")
                )
            )
        )
    )
    parsed = (
        reference_texts.groupBy("block")
        .cogroup(passages.groupBy("block"))
        .applyInArrow(
            lambda block, block_passages: parse_block(block, block_passages, window),
            ", ".join(f"{name} long" for name in FACTOR_FIELDS + DIGEST_FIELDS),
        )
    )
    return _with_boundary_repeats(parsed)


def _with_boundary_repeats(parsed: DataFrame) -> DataFrame:
    """Return the factors, plus boundary windows that occur at an earlier position in any block.

    Each block emits a digest only once, so even the most frequent window forms a small group.
    """
    position = F.struct(
        F.col("doc_id").alias("source_id"), F.col("start").alias("source_start")
    )
    partition_keys = map(F.coalesce, DIGEST_FIELDS, ("doc_id", "start"))
    earliest = F.first(position).over(
        Window.partitionBy(*partition_keys).orderBy("doc_id", "start")
    )
    source_columns = {
        name: F.coalesce(name, F.col("earliest")[name])
        for name in ("source_id", "source_start")
    }
    return (
        parsed.withColumn("earliest", earliest)
        .filter(F.col("source_id").isNotNull() | (F.col("earliest") < position))
        .withColumns(source_columns)
        .select(*FACTOR_FIELDS)
    )


def _find_anchor_runs(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows that share an anchor.

    `recurs` is 1 if the anchor occurs more than once in the same text.
    """
    anchor_size = (window + 1) // 2
    for chunk in (
        batch[row_slice] for batch in batches for row_slice in slices(batch["text"])
    ):
        words = WordBatch.of(chunk["text"])
        ngram_hashes = ngram_fingerprints(words.fingerprints(), anchor_size)
        min_hashes = ngram_hashes[: max(len(words.values) - window + 1, 0)].copy()
        for shift in range(1, window - anchor_size + 1):
            np.minimum(
                min_hashes,
                ngram_hashes[shift : shift + len(min_hashes)],
                out=min_hashes,
            )
        window_rows, window_starts = words.windows(window)
        run_starts = find_run_starts(window_rows, min_hashes[window_starts])
        run_rows = window_rows[run_starts]
        anchors = min_hashes[window_starts[run_starts]]
        ngram_rows, ngram_starts = words.windows(anchor_size)
        yield pa.record_batch(
            {
                "anchor": anchors.view(np.int64),
                "doc_id": chunk["doc_id"].take(run_rows),
                "start": (window_starts[run_starts] - words.offsets[run_rows]).astype(
                    np.int32
                ),
                "windows": np.diff(run_starts, append=len(window_starts)).astype(
                    np.int32
                ),
                "recurs": build_duplicate_checker(
                    ngram_rows, ngram_hashes[ngram_starts]
                )(run_rows, anchors).astype(np.int32),
            }
        )


def _remove_spans(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
    """Remove the given word spans from each text, along with their trailing whitespace."""
    data, offsets = to_byte_buffer(texts)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    follows_boundary = np.append(True, is_whitespace)
    follows_boundary[offsets] = True
    word_starts = np.flatnonzero(follows_boundary[:-1] & ~is_whitespace)
    row_word_offsets = np.searchsorted(word_starts, offsets)

    span_rows = pc.list_parent_indices(starts).to_numpy()
    span_starts = row_word_offsets[span_rows] + starts.flatten().to_numpy()
    start_counts, end_counts = (
        np.bincount(
            np.minimum(boundaries, row_word_offsets[span_rows + 1]),
            minlength=len(word_starts) + 1,
        )
        for boundaries in (span_starts, span_starts + lengths.flatten().to_numpy())
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

    text_ends = np.repeat(offsets[1:], np.diff(row_word_offsets))
    word_sizes = (
        np.minimum(np.append(word_starts, len(data))[1:], text_ends) - word_starts
    )
    boundaries = np.column_stack([word_starts, word_starts + word_sizes])[
        is_removed
    ].ravel()
    keep_mask = np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 0,
        np.diff(boundaries, prepend=0, append=len(data)),
    )
    return to_struct_array(
        n_words=np.diff(row_word_offsets),
        n_removed=segment_sums(is_removed, row_word_offsets),
        text=pack_binary(
            data[keep_mask],
            offsets - counts_to_offsets(word_sizes * is_removed)[row_word_offsets],
        ).view(pa.string()),
    )
