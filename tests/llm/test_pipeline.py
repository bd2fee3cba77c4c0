import re

import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from chatterloom.llm.byte_bpe import SPLIT_PATTERN
from chatterloom.llm.queries import BYTE_RANKS
from chatterloom.llm.tasks import checkpoint_to_storage
from chatterloom.llm.vocabularies import read_ranks, resolve_vocabulary_path
from chatterloom.sources.tables import Tables
from tests.llm import test_decontamination, test_jaccard_join
from tests.llm.test_sanitisation import find_reference_spans
from tests.llm.texts import sha256
from tests.support import collect_as_dict


def test_each_stage_processes_previous_stage_output(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    tables = Tables(spark, data_dir)
    edge_case_rows = [
        (-1, None, None, None, None),
        (-2, "12 34", "en", "a", 5),
        (-3, "and of the", None, None, None),
    ]
    docs_df = tables.read("documents")
    docs_df = docs_df.union(spark.createDataFrame(edge_case_rows, docs_df.schema))
    docs_df = docs_df.withColumns(
        dict.fromkeys(("score", "lang_pred", "spans", "component_id"), F.lit("own"))
    )
    input_dtypes = docs_df.dtypes
    texts_by_stage = [collect_as_dict(docs_df, "doc_id", "text")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = checkpoint_to_storage(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        texts_by_stage.append(collect_as_dict(docs_df, "doc_id", "text"))
    raw, lang_filtered, deduplicated, decontaminated, masked = texts_by_stage

    assert {-1, -2} <= raw.keys() - lang_filtered.keys() and len(lang_filtered) >= len(
        raw
    ) - 3
    assert collect_as_dict(docs_df, "doc_id", "lang")[-3] == "en"
    groups, _ = test_jaccard_join.brute_force_jaccard_join(lang_filtered, 5, 0.8)
    assert deduplicated.keys() == {group[2] for group in groups} != lang_filtered.keys()
    leaks = test_decontamination.brute_force_overlaps(
        deduplicated, collect_as_dict(tables.read("benchmark"), "item_id", "text")
    )
    assert (
        deduplicated.keys() - decontaminated.keys()
        == {doc_id for doc_id, _ in leaks}
        != set()
    )
    changed_ids = {
        doc_id for doc_id, text in decontaminated.items() if masked[doc_id] != text
    }
    assert (
        changed_ids
        == {
            doc_id
            for doc_id, text in decontaminated.items()
            if find_reference_spans(text)
        }
        != set()
    )
    assert not any(
        find_reference_spans(text) or re.search("@", text) for text in masked.values()
    )

    ranks = read_ranks(resolve_vocabulary_path(BYTE_RANKS))
    reference_encoder = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert {row.doc_id: (row.ids, row.decoded_sha256) for row in encoded} == {
        doc_id: (reference_encoder.encode_ordinary(text), sha256(text))
        for doc_id, text in masked.items()
    }


def test_pipeline_handles_empty_tables(spark, data_root, tmp_path):
    for name in ("documents", "benchmark"):
        empty_df = Tables(spark, str(data_root / "sf0.001")).read(name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
