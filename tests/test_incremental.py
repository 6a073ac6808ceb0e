"""Tests for incremental tables: idempotent loads, late-arriving data and recovery from interrupted runs."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import date
from itertools import permutations
from unittest.mock import patch

import pytest

from seatwise import Settings
from seatwise.incremental.customers import CurrentCustomersTable
from seatwise.incremental.engagement import backfill_engagement
from seatwise.incremental.mrr import MonthlyMrrTable
from seatwise.incremental.queries import incremental_mrr_monthly, incremental_usage_fact
from seatwise.incremental.sources import MergeResult, SourceTable
from seatwise.incremental.usage import DeduplicatedUsageTable, UsageFactTable
from seatwise.models.staging import clean_usage, deduplicate_usage
from seatwise.sources.schemas import CUSTOMER_UPDATES, CUSTOMERS, EXTRACT_LINES
from seatwise.sources.tables import BatchMismatchError, Table
from tests.comparison import assert_same_rows
from tests.rows import (
    collect_by_key,
    make_conversion,
    customer,
    event,
    make_file_lines,
    make_df,
    make_trial,
    update,
    use,
    make_warehouse,
    write_sources,
)
from tests.traffic import measure_shuffle_ratio, generate_raw_usage


@contextmanager
def stopping_before_a_write_to(table):
    with patch.object(
        table, "write_files", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        yield


def test_source_merge_is_idempotent_and_atomic(spark, tmp_path):
    empty_fields = "," * (len(CUSTOMERS.columns) - 2)
    csv_lines = [
        ",".join(CUSTOMERS.columns),
        *(
            line + empty_fields
            for line in ("1,", "2,First", "2,Last", "3,New", ",No id")
        ),
        "cut",
    ]
    lines_df = make_df(
        spark, EXTRACT_LINES, make_file_lines(CUSTOMERS, "a.csv", csv_lines)
    )
    seed_df = make_df(
        spark,
        CUSTOMERS,
        [
            {"company_id": 1, "company_name": ""},
            {"company_id": 2, "company_name": "last"},
        ],
    )

    def open_table() -> SourceTable:
        return SourceTable(spark, str(tmp_path), CUSTOMERS).seed(seed_df)

    interrupted_source = open_table()
    with stopping_before_a_write_to(interrupted_source.table):
        interrupted_source.merge(lines_df)
    assert collect_by_key(open_table().read(), "company_id", "company_name") == {
        1: "",
        2: "last",
    }

    assert open_table().merge(lines_df) == MergeResult(
        2, 6, 2, inserted=1, updated=1, unchanged=1, final_rows=3
    )
    version = open_table().table.current.version
    assert open_table().merge(lines_df) == MergeResult(
        3, 6, 2, inserted=0, updated=0, unchanged=3, final_rows=3
    )
    assert open_table().table.current.version == version
    assert collect_by_key(open_table().read(), "company_id", "company_name") == {
        1: "",
        2: "Last",
        3: "New",
    }
    assert collect_by_key(
        open_table().delivery.quarantine(), "line_number", "reject_reason"
    ) == {6: "missing_id", 7: "wrong_field_count"}


def test_late_arriving_older_update_does_not_undo_delete(spark, tmp_path):
    snapshot_df = make_df(
        spark,
        CUSTOMERS,
        [customer(1, updated_at="2026-07-01"), customer(2, updated_at="2026-07-01")],
    )
    deletes = [
        update(1, "2026-07-05", is_deleted=True),
        update(2, "2026-07-05", is_deleted=True),
    ]
    upserts = [
        update(1, "2026-07-04", "paused"),
        update(2, "2026-07-06", " PAUSED"),
        update(3, None),
    ]
    for attempt, (first_batch, second_batch) in enumerate(
        permutations([deletes, upserts])
    ):
        table = CurrentCustomersTable(spark, f"{tmp_path}/{attempt}").seed(snapshot_df)
        for batch in (first_batch, second_batch, first_batch):
            table.apply(make_df(spark, CUSTOMER_UPDATES, batch))
        assert collect_by_key(table.read(), "company_id", "subscription_status") == {
            2: "paused",
            3: "active",
        }


def test_usage_fact_rewrites_only_partition_with_late_arriving_original(
    spark, tmp_path
):
    events = [make_trial(1, "2026-04-01", "2026-04-08")]
    first_batch = [
        use(1, "2026-03-02"),
        use(1, "2026-04-02"),
        use(1, "2026-05-02", created_at=None),
        use(1, "2026-05-03"),
        use(None, None),
    ]
    second_batch = [
        use(1, "2026-04-02", created_at="2026-06-09"),
        use(1, "2026-04-20"),
        use(1, "2026-05-02"),
        use(None, None),
    ]
    fact = UsageFactTable(
        spark, str(tmp_path), make_warehouse(spark, events=events).events
    )

    fact.apply(make_warehouse(spark, usage=first_batch).usage_rows, 1)
    initial_folders = set(fact.table.current.folders)
    for _ in range(2):
        fact.apply(make_warehouse(spark, usage=second_batch).usage_rows, 2)

    assert fact.table.current.version == 2
    assert [
        folder.split("usage_month=")[1][:7]
        for folder in initial_folders - set(fact.table.current.folders)
    ] == ["2026-05"]
    assert_same_rows(
        fact.read().collect(),
        make_warehouse(
            spark, events=events, usage=first_batch + second_batch
        ).fct_usage_events.collect(),
    )
    assert_same_rows(
        fact.report(2).collect(),
        [
            (date(2026, 4, 1), 2, 1, 0, 1, 2),
            (date(2026, 5, 1), 1, 0, 1, 0, 2),
            (None, 1, 0, 0, 1, 1),
        ],
    )


def test_monthly_mrr_is_restated_exactly_once_after_interrupted_loads(spark, tmp_path):
    settings = Settings(first_month=date(2026, 3, 1))
    initial_events = [
        make_conversion(1, "2026-03-10"),
        event(1, "upgrade", "2026-06-01", 300),
        make_conversion(2, "2026-01-01", 7),
    ]
    late_events = [
        event(1, "downgrade", "2026-06-20", 60, subscription_start_date="2026-04-15")
    ]
    batch_df = make_warehouse(spark, events=late_events).events

    def open_table() -> MonthlyMrrTable:
        return MonthlyMrrTable(spark, str(tmp_path), settings)

    open_table().apply(make_warehouse(spark, events=initial_events).events, 1)
    for failure_point in ("monthly", "state"):
        table = open_table()
        with stopping_before_a_write_to(getattr(table, failure_point)):
            table.apply(batch_df, 2)
    for _ in range(2):
        open_table().apply(batch_df, 2)

    expected_df = make_warehouse(
        spark, events=initial_events + late_events, settings=settings
    ).fct_mrr_monthly
    assert open_table().read().collect() == expected_df.collect()
    changes = collect_by_key(
        open_table().restatements().filter("batch_number = 2"),
        "month_end",
        "mrr_change",
    )
    assert [changes[month] for month in sorted(changes)] == [0, -40, -40, 0]
    with pytest.raises(ValueError, match="new folder"):
        MonthlyMrrTable(spark, str(tmp_path), Settings())


def test_monthly_mrr_extends_to_later_months_without_replaying_batches(spark, tmp_path):
    first_batch = [
        make_conversion(1, "2026-05-10"),
        event(1, "voluntary_churn", "2026-06-20", sub_end_date="2026-08-09"),
    ]
    second_batch = [make_conversion(2, "2026-07-01", 7)]
    august_settings = Settings(as_of=date(2026, 8, 31))
    for batch_number, (events, settings) in enumerate(
        [(first_batch, Settings()), (second_batch, august_settings)], start=1
    ):
        table = MonthlyMrrTable(spark, str(tmp_path), settings)
        table.apply(make_warehouse(spark, events=events).events, batch_number)
    assert [(row.month_end.month, row.mrr) for row in table.read().collect()] == [
        (5, 100),
        (6, 100),
        (7, 107),
        (8, 7),
    ]


def test_batch_replay_rejects_different_rows_and_extends_calendar_for_same_rows(
    spark, tmp_path
):
    batch_df = make_warehouse(spark, events=[make_conversion(1, "2026-06-10")]).events
    MonthlyMrrTable(spark, str(tmp_path)).apply(batch_df, 1)
    july_table = MonthlyMrrTable(
        spark, str(tmp_path), Settings(as_of=date(2026, 7, 31))
    )
    with pytest.raises(BatchMismatchError):
        july_table.apply(
            make_warehouse(spark, events=[make_conversion(2, "2026-06-10")]).events, 1
        )
    july_table.apply(batch_df, 1)
    assert [(row.month_end.month, row.mrr) for row in july_table.read().collect()] == [
        (6, 100),
        (7, 100),
    ]


def test_usage_job_rerun_with_new_rows_matches_full_refresh(spark, tmp_path):
    events = [make_trial(1, "2026-04-01", "2026-04-08")]
    usage = [use(1, "2026-05-02"), use(1, "2026-07-02")]

    def run_job() -> tuple[list, Table]:
        data_dir = write_sources(tmp_path / "data", events=events, usage=usage)
        report = incremental_usage_fact(
            spark, data_dir, output_dir=str(tmp_path)
        ).collect()
        return sorted(report), Table(
            spark, tmp_path / "incremental_usage_fact", "usage_month"
        )

    (report, table), (rerun_report, rerun_table) = run_job(), run_job()
    assert (rerun_report, rerun_table.current) == (report, table.current)

    usage.append(use(1, "2026-07-20"))
    events.append(make_conversion(1, "2026-07-21"))
    report, table = run_job()
    assert report == [
        (1, date(2026, 5, 1), 1, 1, 0, 0, 1),
        (3, date(2026, 7, 1), 2, 2, 0, 0, 2),
    ]
    expected_df = make_warehouse(spark, events=events, usage=usage).fct_usage_events
    assert_same_rows(
        table.read().select(expected_df.columns).collect(), expected_df.collect()
    )


def test_mrr_job_rerun_with_new_rows_or_later_as_of_date_matches_full_refresh(
    spark, tmp_path
):
    events = [make_conversion(1, "2026-05-10")]

    def run_job(as_of: date) -> tuple[dict, int]:
        data_dir = write_sources(tmp_path / "data", events=events)
        last_batch_df = incremental_mrr_monthly(
            spark, data_dir, Settings(as_of), str(tmp_path)
        ).filter("batch_number = 4")
        mrr_by_month = {
            month_end.month: mrr
            for month_end, mrr in collect_by_key(
                last_batch_df, "month_end", "mrr"
            ).items()
        }
        table = MonthlyMrrTable(spark, str(tmp_path), Settings(as_of))
        assert {
            row.month_end.month: row.mrr for row in table.read().collect()
        } == mrr_by_month
        return mrr_by_month, table.monthly.current.version

    assert (
        run_job(date(2026, 6, 30))
        == run_job(date(2026, 6, 30))
        == ({5: 100, 6: 100}, 4)
    )
    events.append(make_conversion(2, "2026-06-15", 50, created_at="2026-07-20"))
    assert run_job(date(2026, 6, 30))[0] == {5: 100, 6: 150}
    assert run_job(date(2026, 7, 31))[0] == {5: 100, 6: 150, 7: 150}


def test_backfill_rerun_overwrites_only_requested_month(spark, tmp_path):
    def run_backfill(usage, first_month, as_of) -> dict:
        warehouse = make_warehouse(
            spark, events=[make_conversion(1, "2025-12-01")], usage=usage
        )
        table = backfill_engagement(
            warehouse.events,
            warehouse.usage,
            str(tmp_path),
            Settings(as_of, first_month),
        )
        metrics_by_month = collect_by_key(
            table.read(), "month_end", "events_30d", "days_since_last_usage"
        )
        return {
            month_end.month: metrics for month_end, metrics in metrics_by_month.items()
        }

    usage = [use(1, "2025-11-01"), use(1, "2026-01-29"), use(1, "2026-01-30")]
    assert run_backfill(usage, date(2025, 12, 1), date(2026, 3, 31)) == {
        12: (0, 60),
        1: (2, 1),
        2: (1, 29),
        3: (0, 60),
    }
    usage.append(use(1, "2026-01-31"))
    assert run_backfill(usage, date(2026, 2, 1), date(2026, 2, 28)) == {
        12: (0, 60),
        1: (2, 1),
        2: (2, 28),
        3: (0, 60),
    }


def test_batch_above_broadcast_threshold_shuffles_full_rows_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("seatwise.operators.joins.MAX_BROADCAST_HASHES", 0)
    usage_df = clean_usage(generate_raw_usage(spark))
    table = DeduplicatedUsageTable(spark, str(tmp_path))
    duplicates_df = usage_df.filter("usage_id % 5000 = 0").withColumn(
        "usage_id", usage_df.usage_id + 100_001
    )
    input_df = usage_df.union(duplicates_df)
    table.apply(input_df.filter("usage_id % 2 = 1"), 1)
    assert (
        measure_shuffle_ratio(
            input_df, lambda: table.apply(input_df.filter("usage_id % 2 = 0"), 2)
        )
        < 1.5
    )
    assert_same_rows(table.read().collect(), deduplicate_usage(input_df).collect())
