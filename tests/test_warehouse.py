"""Tests for warehouse releases, CSV I/O and checkpoint directory configuration."""

import codecs
import csv
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from chatterloom.sources import scratch
from chatterloom.sources.csv_files import format_report, read_csv_or_parquet
from chatterloom.sources.warehouse import (
    FOLDERS_PER_MERGE,
    ConcurrentReleaseError,
    MissingTableError,
)
from tests.support import collect_sorted_tuples


def test_release_commits_atomically(spark, warehouse):
    with warehouse.release() as release:
        release.replace("numbers", spark.range(1))
    first_snapshot = warehouse.snapshot()
    with pytest.raises(ZeroDivisionError), warehouse.release() as release:
        release.replace("numbers", spark.range(2))
        release.replace("others", spark.range(2))
        raise ZeroDivisionError
    assert warehouse.snapshot() == first_snapshot
    with pytest.raises(MissingTableError):
        warehouse.read("others")
    with warehouse.release() as release:
        release.replace("numbers", spark.range(3))
    assert (
        first_snapshot.read("numbers").count(),
        warehouse.read("numbers").count(),
    ) == (1, 3)


def test_appends_accumulate_and_can_be_compacted(spark, warehouse):
    for row_count in (2, 0, 1):
        with warehouse.release() as release:
            assert release.append("numbers", spark.range(row_count))[1] == row_count
    assert (
        warehouse.snapshot().number
        == len(warehouse.snapshot().locations("numbers"))
        == 2
    )
    with warehouse.release() as release:
        release.compact("numbers")
    assert len(warehouse.snapshot().locations("numbers")) == 1
    assert collect_sorted_tuples(warehouse.read("numbers")) == [(0,), (0,), (1,)]


def test_small_appends_are_compacted_without_rewriting_large_files(spark, warehouse):
    with warehouse.release() as release:
        release.append("numbers", spark.range(-100_000, 0))
    (base_path,) = release.locations("numbers")
    for number in range(18):
        with warehouse.release() as release:
            release.append("numbers", spark.range(number, number + 1, numPartitions=1))
        first_path, *other_paths = release.locations("numbers")
        assert first_path == base_path and len(other_paths) < FOLDERS_PER_MERGE
    assert collect_sorted_tuples(warehouse.read("numbers").filter("id >= -1")) == [
        (n,) for n in range(-1, 18)
    ]
    expired_paths = warehouse.superseded()
    assert expired_paths and not set(expired_paths) & set(release.locations("numbers"))
    assert warehouse.superseded(keep=19) == []


def test_snapshot_returns_latest_release(warehouse):
    for number in range(1, 12):
        with warehouse.release() as release:
            release.notes["number"] = number
        assert warehouse.snapshot().notes == {"number": number}


def test_second_concurrent_commit_fails(warehouse):
    with pytest.raises(ConcurrentReleaseError), warehouse.release() as slow_release:
        slow_release.notes["writer"] = "slow"
        with warehouse.release() as fast_release:
            fast_release.notes["writer"] = "fast"
    assert warehouse.snapshot().notes == {"writer": "fast"}


def test_csv_exports_include_utf8_bom_and_round_trip(frame, warehouse):
    special_chars = ' "é",\\\r\n# '
    df = frame(
        "id int, text string, day date, share double, words array<string>",
        (3, special_chars, date(2025, 1, 2), 1 / 3, ['a"b', ","]),
        (2, "", None, None, []),
        (1, None, None, 0.25, None),
    )
    with warehouse.release() as release:
        release.export_all({"all": df.repartition(2), "none": df.limit(0)})
        release.export("report", format_report(df.drop("words"), ["id"], decimals=1))
    assert collect_sorted_tuples(release.read("all")) == collect_sorted_tuples(df)
    assert collect_sorted_tuples(release.read("none")) == []
    files = {
        name: list(Path(*release.locations(name)).glob("*.csv"))
        for name in release.tables
    }
    assert all(
        path.read_bytes().startswith(codecs.BOM_UTF8 + b"id,")
        for paths in files.values()
        for path in paths
    )
    with Path(*files["report"]).open(encoding="utf-8-sig", newline="") as report_file:
        assert list(csv.reader(report_file))[1:] == [
            ["1", "", "", "0.3"],
            ["2", "", "", ""],
            ["3", special_chars, "2025-01-02", "0.3"],
        ]


@pytest.mark.parametrize(
    ("written_as", "charset"), [("utf-8-sig", "utf-8"), ("cp1252", "windows-1252")]
)
def test_reads_csv_with_unknown_schema(spark, tmp_path, written_as, charset):
    path = tmp_path / "forum.csv"
    path.write_bytes(
        ' price in € ,a.b,at\r\n3,"“é”\n\\",2025-04-01T23:30:00Z\r\n'.encode(written_as)
    )
    rows = read_csv_or_parquet(spark, str(path), charset).collect()
    assert [row.asDict() for row in rows] == [
        {"price in €": 3, "a.b": "“é”\n\\", "at": "2025-04-01T23:30:00Z"}
    ]


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf = {}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(mock_spark)
    mock_spark.conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert scratch.get_checkpoint_dir(mock_spark) == "hdfs:///shared"
