"""Tests for API and CSV ingestion. All payloads and files, valid or malformed, are synthetic."""

import csv
import io
import json
import re
import tracemalloc
from datetime import date, datetime
from pathlib import PurePosixPath

import pyarrow as pa
import pytest

from chatterloom.jobs import collect, daily, load_csv
from chatterloom.operators import joins, masters
from chatterloom.plans import cleaning, ingest
from chatterloom.sources import csv_drops
from chatterloom.sources.csv_drops import split_records
from chatterloom.sources.responses import failures, explode_records, parse_responses
from chatterloom.sources.schemas import IMAGE, SHORT, VIDEO
from chatterloom.sources.tables import Tables
from chatterloom.sources.warehouse import MissingTableError
from tests.support import assert_same_rows, collect_as_dict, collect_sorted_tuples

IDENTIFIERS = ("video_id", "post_id", "tweet_id")
TEXTS = ("comment_text", "caption", "post_text")


def make_response(
    response_id: int, platform: str, payload: object, day: int = 1
) -> dict:
    return {
        "response_id": response_id,
        "platform": platform,
        "keyword": f"k{response_id}",
        "fetched_at": datetime(2025, 6, day, 23, 59),
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
    }


def make_comment(text: str, likes: object = 1) -> dict:
    fields = {
        "textDisplay": text,
        "authorDisplayName": "a",
        "publishedAt": "",
        "likeCount": likes,
    }
    return {"snippet": {"topLevelComment": {"snippet": fields}}}


def video(*items: object) -> dict:
    return {"video": {"id": {"videoId": "v"}}, "items": list(items)}


def test_comment_parsing_stops_at_first_incomplete_item(table):
    payloads = [
        video(make_comment("a"), make_comment("")),
        video(make_comment("b"), make_comment("fraction", 1.0), make_comment("after")),
        video(make_comment("c"), {}, make_comment("after")),
        video(make_comment("d"), 5, make_comment("after")),
        video(),
        json.dumps(video(make_comment("cut off")))[:-1],
        json.dumps(video(make_comment("trailed"))) + "}",
        None,
        {"error": {"code": 403}},
        {"video": {"id": {"playlistId": "p"}}, "items": [make_comment("playlist")]},
        {"video": {"id": {"videoId": "v"}}},
    ]
    responses = [
        make_response(i, "video", payload) for i, payload in enumerate(payloads)
    ]
    parsed_df = parse_responses(table("api_responses", *responses, responses[0]), VIDEO)
    records_df = explode_records(parsed_df, VIDEO).select(
        "arrival_id", "item_no", "comment_text"
    )
    assert collect_sorted_tuples(records_df) == [
        (0, 0, "a"),
        (0, 1, ""),
        (1, 0, "b"),
        (2, 0, "c"),
        (3, 0, "d"),
    ]
    assert collect_as_dict(failures(parsed_df), "response_id", "failure") == {
        **dict.fromkeys([1, 2, 3], "incomplete_item"),
        **dict.fromkeys([5, 6], "invalid_json"),
        **{7: "no_payload", 8: "api_error", 9: "no_video_id", 10: "no_items"},
    }


def test_payload_must_be_exactly_one_json_value(table):
    valid_json = '{"items":[{"id":"1"}]}'
    suffixes = [" \n", ',"x":1', ',"is_valid":true}', "]", ",1", valid_json]
    responses = [
        make_response(i, "image", valid_json + suffix)
        for i, suffix in enumerate(suffixes)
    ]
    parsed_df = parse_responses(table("api_responses", *responses), IMAGE)
    assert collect_sorted_tuples(
        explode_records(parsed_df, IMAGE).select("arrival_id")
    ) == [(0,)]
    failure_reasons = collect_as_dict(failures(parsed_df), "response_id", "failure")
    assert failure_reasons == dict.fromkeys(range(1, len(suffixes)), "invalid_json")


def test_image_ids_are_preserved_and_non_integer_counts_are_null(table):
    items = [
        {"id": 97100000000047000141, "likesCount": -1, "commentsCount": "3"},
        {"id": " 07 ", "likesCount": 2.0, "commentsCount": {"count": 1}, "extra": [1]},
        {"likesCount": True, "commentsCount": 0},
        "junk",
    ]
    parsed_df = parse_responses(
        table("api_responses", make_response(1, "image", {"items": items})), IMAGE
    )
    records_df = explode_records(parsed_df, IMAGE).select(
        "item_no", "post_id", "like_count", "comment_count"
    )
    assert collect_sorted_tuples(records_df) == [
        (0, "97100000000047000141", -1, None),
        (1, " 07 ", None, None),
        (2, None, None, 0),
        (3, None, None, None),
    ]


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_filter_new_records_uses_exact_null_safe_key_equality(
    frame, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    existing_keys = [("x", None), (None, None)]
    new_keys = [(None, "x"), ("X", None), ("x", "")]
    master_df, batch_df = (
        frame("a string, b string", *rows)
        for rows in (existing_keys, existing_keys + new_keys)
    )
    assert (
        collect_sorted_tuples(
            masters.filter_new_records(batch_df, master_df, ["a", "b"])
        )
        == new_keys
    )


def test_collection_keeps_earliest_fetch_and_is_idempotent(table, warehouse):
    responses_df = table(
        "api_responses",
        make_response(1, "image", {"items": [{"id": 1, "likesCount": 9}, {}]}, day=2),
        make_response(
            2, "image", {"items": [{"id": "1", "likesCount": 5}, {"id": 1}]}, day=1
        ),
        make_response(3, "image", "{"),
    )

    def ingest_batch(batch_df) -> tuple:
        with warehouse.release() as release:
            result = collect.collect_responses(release, IMAGE, batch_df)
        return (
            result.fetched,
            result.added,
            result.master_rows,
            warehouse.snapshot().number,
        )

    assert ingest_batch(responses_df.filter("response_id = 3")) == (0, 0, 0, 0)
    assert ingest_batch(responses_df) == (4, 2, 2, 1)
    assert ingest_batch(responses_df) == (4, 0, 2, 1)
    assert collect_as_dict(warehouse.read("image_master"), "post_id", "like_count") == {
        "1": 5,
        None: None,
    }


def test_daily_run_is_atomic_and_skips_completed_days(table, warehouse, monkeypatch):
    images = [
        {"id": 1, "caption": "@gone", "likesCount": -1, "commentsCount": 3},
        {"caption": "no id"},
    ]
    responses_df = table(
        "api_responses",
        make_response(1, "image", {"items": images}, day=1),
        make_response(
            2,
            "video",
            video(make_comment("<b>hi</b>", 4), make_comment("<b>hi</b>", 5)),
            day=2,
        ),
        make_response(3, "image", {"error": {"code": 500}}, day=2),
    )
    daily.run_day(warehouse, responses_df, date(2025, 6, 1))
    first_day_snapshot = warehouse.snapshot()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(daily, "to_pool", lambda *_, **__: 1 / 0)
        daily.run_day(warehouse, responses_df, date(2025, 6, 2))
    assert warehouse.snapshot() == first_day_snapshot

    daily.run_all_days(warehouse, responses_df)
    daily.run_all_days(warehouse, responses_df)
    assert warehouse.snapshot().number == 2
    assert [
        row[1:] for row in collect_sorted_tuples(warehouse.read(daily.RUN_LOG))
    ] == [
        ("image", 2, 2, 2, 1, 0, 2),
        ("video", 0, 0, 0, 0, 0, 0),
        ("image", 0, 0, 2, 1, 0, 2),
        ("video", 2, 1, 1, 1, 1, 4),
    ]
    assert collect_as_dict(warehouse.read(daily.POOL), "row_id", "content") == {
        0: "",
        1: "hi",
    }
    failed_df = warehouse.read(daily.FAILED_RESPONSES)
    assert collect_sorted_tuples(failed_df.select("response_id", "failure")) == [
        (3, "api_error")
    ]


def test_late_arriving_responses_are_collected(table, warehouse, caplog):
    responses = [make_response(i, "image", {"items": [{"id": i}]}) for i in (1, 2)]
    for count in (0, 1, 2, 2):
        daily.run_day(
            warehouse, table("api_responses", *responses[:count]), date(2025, 6, 1)
        )
    assert warehouse.snapshot().number == 3 and "landed after its run" in caplog.text
    assert collect_as_dict(warehouse.read(daily.POOL), "row_id", "source_key") == {
        0: "1",
        1: "2",
    }


def test_batch_deduplication_needs_only_master_key_digests(table, warehouse):
    fetch_log_df = table(
        "video_comments",
        {"row_id": 1, "author": "x"},
        {"row_id": 2, "comment_text": "x"},
    )
    with warehouse.release() as release:
        collect.collect_fetch_log(release, VIDEO, fetch_log_df.filter("row_id = 2"))
        release.replace(
            "video_master", release.read("video_master").select(masters.KEY_DIGEST)
        )
        result = collect.collect_fetch_log(release, VIDEO, fetch_log_df)
    assert collect_sorted_tuples(result.new_rows.select("arrival_id")) == [(1,)]


def drop(file_id: int, source, *records: str) -> dict:
    content = "\r\n".join([",".join(source.columns), *records]).encode()
    return {
        "file_id": file_id,
        "file_path": "x.csv",
        "charset": "utf-8",
        "file_bytes": content,
    }


def test_only_line_feeds_terminate_records(table):
    records = {
        "1,x\ry,3": ["1", "x\ry", "3"],
        "\r,a\r": ["\r", "a\r"],
        '"a"b,"""",c"d,""': ["ab", '"', 'c"d', None],
        '"never closed\n,': ["never closed\n,"],
    }
    split_df = split_records(table("csv_exports", drop(1, VIDEO, *records)))
    expected = [fields + [None] * (8 - len(fields)) for fields in records.values()]
    assert collect_as_dict(split_df, "record_no", "fields") == dict(
        enumerate(expected, start=1)
    )


def test_csv_files_are_deduplicated_into_pools(table, warehouse, caplog):
    row_template = "k,v,t,<b>hi</b>,me,2025-04-01,{},{}"
    first_file = drop(
        4,
        VIDEO,
        row_template.format("3", "soon"),
        row_template.format(" 3.0", "soon"),
        "k,,no id",
    )
    second_file = drop(
        7,
        VIDEO,
        row_template.format("3", "soon"),
        row_template.format("3", "later"),
        row_template.format("3.5", ""),
    )
    short_posts_file = drop(
        9, SHORT, "1,,,,,,,1,2,,,about nim,,u", "2,,,,,,,,,,,other,,u"
    )
    keywords_df = table("tracked_keywords", {"keyword": "NIM", "priority": 1})
    with warehouse.release() as release:
        report = load_csv.build_pools_from_csv(
            release,
            table("csv_exports", first_file, second_file, short_posts_file),
            keywords_df,
        )
        with pytest.raises(MissingTableError):
            load_csv.build_pools_from_csv(release, table("csv_exports"), keywords_df)
    assert report == {
        "video": {
            "loaded": 6,
            "repeats": 2,
            "without_id": 1,
            "off_topic": 0,
            "kept": 3,
        },
        "short": {
            "loaded": 2,
            "repeats": 0,
            "without_id": 0,
            "off_topic": 1,
            "kept": 1,
        },
    }
    assert "Skipping image" in caplog.text
    columns = ["file_id", "content", "engagement_score"]
    pool_rows = [
        collect_sorted_tuples(release.read(pool).select(*columns))
        for pool in ("modelling_pool", "eda_pool")
    ]
    assert pool_rows == [
        [(4, "hi", 3), (7, "hi", 0), (7, "hi", 3)],
        [(9, "about nim", 3)],
    ]


def test_redelivered_csv_files_leave_pools_unchanged(spark, dataset, warehouse):
    tables = Tables(spark, str(dataset.folder))
    files_df = tables.read("csv_exports")
    duplicated_df = files_df.union(
        files_df.withColumn("file_id", files_df.file_id + 2**50)
    )
    with warehouse.release() as release:
        load_csv.build_pools_from_csv(
            release, duplicated_df, tables.read("tracked_keywords")
        )
    baseline = dataset.rows(cleaning.csv_drops_to_pools)
    for pool, platforms in (("modelling", {"video", "image"}), ("eda", {"short"})):
        expected = [row for row in baseline if row["pool"] == pool]
        actual_df = release.read(f"{pool}_pool").selectExpr(
            f"'{pool}' AS pool", *list(baseline[0])[1:]
        )
        assert {row["platform"] for row in expected} == platforms
        assert_same_rows(actual_df.toArrow().to_pylist(), expected)


def test_csv_records_are_loaded_or_rejected_individually(table, warehouse):
    header = ", ".join(reversed(VIDEO.columns)).encode()
    files = [
        (
            "utf-8",
            b"\xef\xbb\xbf" + header + b'\n2025-01-02, 3.5 ,,"", "a\xff\n\n' + b"," * 8,
        ),
        ("windows-1252", header + b'\r\nsoon,1.2K,,\x80\x81,"a\\""\r\n,b"'),
        ("iso-8859-1", header),
        ("utf-8", b""),
        ("utf-8", b"other,columns\n1,2"),
        ("no-such-charset", header),
    ]
    file_rows = (
        {
            "file_id": file_id,
            "file_path": "video.csv",
            "charset": charset,
            "file_bytes": content,
        }
        for file_id, (charset, content) in enumerate(files)
    )
    with warehouse.release() as release:
        assert load_csv.load_csv_files(release, table("csv_exports", *file_rows)) == 3
    loaded_df = release.read("video_exports")
    columns = ["file_id", "collected_at", "like_count", "author", "comment_text"]
    assert collect_sorted_tuples(loaded_df.select(*columns)) == [
        (0, date(2025, 1, 2), 3.5, None, ' "a\N{REPLACEMENT CHARACTER}'),
        (1, None, None, "€\N{REPLACEMENT CHARACTER}", 'a\\"\r\n,b'),
    ]
    assert collect_sorted_tuples(
        release.read(load_csv.REJECTED_RECORDS).select(
            "file_id", "record_no", "rejection"
        )
    ) == [
        (0, 2, "surplus_fields"),
        (4, 1, "unknown_header"),
        (5, 0, "unknown_charset"),
    ]


def test_loaded_and_rejected_records_match_stdlib_csv_reader(dataset):
    dataset.start([ingest.load_csv_exports, ingest.rejected_csv_records])
    expected, rejected_count = [], 0
    for file in dataset.sql("FROM csv_exports"):
        charset = file["charset"].replace("utf-8", "utf-8-sig")
        content = file["file_bytes"].decode(charset, "replace")
        stem = PurePosixPath(file["file_path"]).stem
        for fields in csv.DictReader(
            io.StringIO(content, newline=""), restkey="surplus"
        ):
            record = {name.strip(): value or None for name, value in fields.items()}
            if "surplus" in record:
                rejected_count += 1
                continue
            likes = record.get("like_count") or record.get("likes") or ""
            expected.append(
                {
                    "file_id": file["file_id"],
                    "platform": stem.split("_")[0].lower(),
                    "stage": "clean" if "clean" in stem else "raw",
                    "source_key": next(
                        filter(None, map(record.get, IDENTIFIERS)), None
                    ),
                    "author": record.get("author") or record.get("user_id"),
                    "content": next(filter(None, map(record.get, TEXTS)), None),
                    "likes": (
                        float(likes) if re.fullmatch(r" *-?[0-9.]+ *", likes) else 0.0
                    ),
                }
            )
    assert_same_rows(dataset.rows(ingest.load_csv_exports), expected)
    assert len(dataset.rows(ingest.rejected_csv_records)) == rejected_count > 0


def test_all_invalid_json_responses_are_reported_as_failed(dataset):
    malformed_rows = dataset.sql(
        "SELECT DISTINCT * FROM api_responses WHERE NOT json_valid(payload)"
    )
    failed_rows = dataset.rows(ingest.failed_responses)
    reported_ids = sorted(
        row["response_id"] for row in failed_rows if row["failure"] == "invalid_json"
    )
    assert reported_ids == sorted(row["response_id"] for row in malformed_rows) != []


def test_batch_decoding_has_bounded_peak_memory():
    text = "caf\xe9 \N{ROCKET}\n" * 5_000
    file_count = 500
    batch = pa.array([text.encode()] * file_count), pa.array(
        ["utf-8", "no-such-charset"] * (file_count // 2)
    )
    tracemalloc.start()
    try:
        chunks = csv_drops._decode_batches(iter([batch]))
        matches = [
            value.as_py() and value.as_py() == text
            for chunk in chunks
            for value in chunk
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert matches == [True, None] * (file_count // 2)
    assert peak_bytes < batch[0].nbytes / 4
