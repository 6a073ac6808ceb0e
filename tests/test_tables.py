from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from seatwise.results import create_summary_df
from seatwise.sources import tables
from seatwise.sources.files import Journal
from seatwise.sources.tables import (
    BatchMismatchError,
    KeyedTable,
    Table,
    TableNotBuiltError,
)
from tests.comparison import assert_same_rows

MAY = datetime(2026, 5, 1)
JUNE = datetime(2026, 6, 1)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_summary_df(spark, rows, "key bigint, value string")


@pytest.fixture
def monthly(spark):
    return lambda *rows: create_summary_df(
        spark, rows, "month timestamp_ntz, value string"
    )


def test_journal_finds_latest_record_and_rejects_overwrites(spark, tmp_path):
    journal = Journal(spark, tmp_path)
    for record_number in range(1, 10):
        assert journal.last_number() == record_number - 1
        journal.add(record_number, {"n": record_number})
    with pytest.raises(FileExistsError):
        journal.add(9, {})
    assert journal.read(9) == {"n": 9}


def test_uncommitted_files_are_never_read(spark, tmp_path, pairs):
    Table(spark, tmp_path).write_files(pairs((1, "draft")))
    with pytest.raises(TableNotBuiltError):
        Table(spark, tmp_path).read()


def test_failed_write_preserves_existing_rows(spark, tmp_path, pairs):
    table = Table(spark, tmp_path)
    table.replace(pairs((1, "old")))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(8).select(
                "id",
                when(col("id") == 7, raise_error("stop")).cast("string").alias("v"),
            )
        )
    assert_same_rows(Table(spark, tmp_path).read().collect(), [(1, "old")])


def test_concurrent_writer_is_rejected(spark, tmp_path, pairs):
    first_writer = Table(spark, tmp_path)
    second_writer = Table(spark, tmp_path)
    first_writer.replace(pairs((1, "first")))
    with pytest.raises(FileExistsError):
        second_writer.replace(pairs((1, "second")))
    assert_same_rows(Table(spark, tmp_path).read().collect(), [(1, "first")])


def test_append_overwrites_only_specified_partitions(spark, tmp_path, monthly):
    table = Table(spark, tmp_path / "a table", partition_by="month")
    table.replace(monthly((MAY, "a"), (JUNE, "b"), (None, "c")))
    old_snapshot_df = table.read()
    table.append(monthly((JUNE, "d"), (MAY, "e")), replacing={str(JUNE), None})

    assert_same_rows(table.read().collect(), [(MAY, "a"), (JUNE, "d"), (MAY, "e")])
    assert_same_rows(table.read([str(JUNE)]).collect(), [(JUNE, "d")])
    assert old_snapshot_df.count() == 3
    assert_same_rows(
        spark.read.parquet(*table.superseded_folders()).collect(), [("b",), ("c",)]
    )


def test_batch_append_is_idempotent_after_compaction(
    spark, tmp_path, monthly, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_WRITES_BEFORE_COMPACTION", 1)
    table = Table(spark, tmp_path, partition_by="month")
    table.append(monthly((MAY, "a"), (JUNE, "b")), batch=0)
    table.append(monthly((JUNE, "c")), batch=1)
    table.compact()
    table.append(monthly((JUNE, "c")), batch=1)

    assert len(table.current.folders) == 2
    assert_same_rows(table.read().collect(), [(MAY, "a"), (JUNE, "b"), (JUNE, "c")])
    assert_same_rows(
        table.read_folders(table.commit_of(1).added).collect(), [(JUNE, "c")]
    )


def test_reused_batch_id_with_different_rows_is_rejected_until_rewind(
    spark, tmp_path, pairs
):
    table = Table(spark, tmp_path)
    for batch_id in (1, 2, 3):
        table.append(pairs((batch_id, "old")), batch_id)
    with pytest.raises(BatchMismatchError):
        table.append(pairs((2, "new")), 2)
    with pytest.raises(BatchMismatchError):
        table.is_replay(2)
    table.rewind(2)
    table.append(pairs((2, "new")), 2)
    assert_same_rows(table.read().collect(), [(1, "old"), (2, "new")])


def count_scanned_rows(df) -> int:
    """Return the number of rows output by the Parquet scans of an already collected DataFrame."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.mark.parametrize(
    "wanted", [[5, 399_990], range(200_000, 200_100)], ids=["few keys", "a range"]
)
def test_small_key_lookup_prunes_scan_of_large_table(
    spark, tmp_path, monkeypatch, wanted
):
    monkeypatch.setattr(tables, "BYTES_WORTH_PRUNING", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    table = KeyedTable(session, tmp_path, ["key"])
    table.replace(
        session.range(0, 400_000, numPartitions=1).selectExpr(
            "id * 7 % 400000 AS key", "'row' AS value"
        )
    )
    matched_df = table.rows_for(create_summary_df(session, zip(wanted), "key bigint"))
    assert sorted(row.key for row in matched_df.collect()) == list(wanted)
    assert 0 < count_scanned_rows(matched_df) <= 60_000


def test_upserts_supersede_older_rows_before_and_after_compaction(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_WRITES_BEFORE_COMPACTION", 3)
    table = KeyedTable(spark, tmp_path, ["key"])
    expected = {}
    for changes in (
        {1: "z", 2: "z", None: "z"},
        {2: "y", 3: "y"},
        {2: None, None: "x"},
        {},
        {1: "w"},
    ):
        table.upsert(pairs(*changes.items()))
        expected |= changes
        assert_same_rows(table.read().collect(), expected.items())
    assert len(table.current.folders) == 2
    assert_same_rows(
        table.rows_for(pairs((1, ""), (None, ""), (9, ""))).collect(),
        [(1, "w"), (None, "x")],
    )


def test_small_upserts_are_compacted_without_rewriting_base_files(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_WRITES_BEFORE_COMPACTION", 2)
    table = KeyedTable(spark, tmp_path, ["key"])
    expected = dict.fromkeys(range(100), "base")
    table.upsert(pairs(*expected.items()))
    (base_folder,) = table.current.folders
    for changes in ({1: "z", 2: "z"}, {1: "y"}, {3: "x"}):
        table.upsert(pairs(*changes.items()))
        expected |= changes
    assert table.current.folders[0] == base_folder and len(table.current.folders) == 3
    assert_same_rows(table.read().collect(), expected.items())


def test_in_progress_write_is_not_listed_as_superseded(spark, tmp_path, pairs):
    table = Table(spark, tmp_path)
    table.replace(pairs((1, "old")))
    (old_folder,) = table.current.folders
    table.replace(pairs((1, "new")))
    table.write_files(pairs((1, "next")))
    assert [Path(folder).name for folder in table.superseded_folders()] == [old_folder]
