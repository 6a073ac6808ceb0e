"""Tests for failure recovery and incremental file processing in streaming jobs."""

from __future__ import annotations

import os
import time
from datetime import date, datetime
from functools import partial
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from seatwise import Settings, Warehouse
from seatwise.results import with_float_amounts
from seatwise.sources.parquet import read_parquet
from seatwise.sources.schemas import SUBSCRIPTION_EVENTS, USAGE
from seatwise.sources.tables import Table
from seatwise.specifications import get_job_sql
from seatwise.streaming.activation import TrialActivationStream
from seatwise.streaming.base import read_stream, replay
from seatwise.streaming.billing import LastBillStream, UnrecoveredPaymentsStream
from seatwise.streaming.usage import (
    DailyUsageStream,
    DistinctUsageStream,
    SilentAccountsStream,
    UnpaidAccessStream,
)
from tests.comparison import assert_matches_sql
from tests.rows import (
    make_arrow_table,
    collect_by_key,
    make_conversion,
    event,
    make_trial,
    use,
    make_warehouse,
    write_sources,
)

JOBS = {
    "stream_usage_fact": DistinctUsageStream,
    "stream_daily_usage": DailyUsageStream,
    "stream_post_trial_alerts": UnpaidAccessStream,
    "stream_silent_accounts": SilentAccountsStream,
    "stream_latest_mrr": LastBillStream,
    "stream_unrecovered_payments": UnrecoveredPaymentsStream,
    "stream_trial_activation": TrialActivationStream,
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes one new file per source, runs the job from its checkpoint and reads its output."""

    def run(job_cls, *source_batches, **settings):
        streams = []
        for source, rows in zip(job_cls.sources, source_batches, strict=True):
            input_dir = tmp_path / source.name
            input_dir.mkdir(exist_ok=True)
            file_index = len(list(input_dir.iterdir()))
            pq.write_table(
                make_arrow_table(source, rows), input_dir / f"{file_index}.parquet"
            )
            # Backdate each file to a month before the previous one to simulate a restored backlog.
            os.utime(
                input_dir / f"{file_index}.parquet",
                (0, time.time() - file_index * 30 * 86_400),
            )
            streams.append(read_stream(spark, str(input_dir), source))
        job = job_cls(spark, str(tmp_path / "output"), Settings(**settings))
        job.start(*streams).awaitTermination()
        return job.read()

    return run


@pytest.mark.parametrize("name", JOBS)
def test_failure_after_commit_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, name
):
    create_job = partial(JOBS[name], spark, str(tmp_path))
    if JOBS[name] is UnpaidAccessStream:
        create_job = partial(
            create_job, Warehouse.from_parquet(spark, awkward_dir).events
        )
    failing_job = create_job()
    original_apply = failing_job.apply
    original_append = Table.append

    def append_then_fail(*args, **kwargs):
        original_append(*args, **kwargs)
        raise InterruptedError("stopped for the test")

    def fail_on_second_batch(batch_df, batch_id):
        with patch.object(
            Table, "append", append_then_fail if batch_id == 1 else original_append
        ):
            original_apply(batch_df, batch_id)

    failing_job.apply = fail_on_second_batch
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        failing_job.catch_up(awkward_dir)
    assert_matches_sql(
        with_float_amounts(create_job().catch_up(awkward_dir)),
        get_job_sql(name),
        awkward_dir,
    )


def test_late_usage_shortens_then_retracts_inactivity_gap(deliver):
    def run_and_collect_gaps(*days):
        return collect_by_key(
            deliver(SilentAccountsStream, [use(1, day) for day in days]),
            "last_active_date",
            "silent_days",
        )

    assert run_and_collect_gaps("2026-01-01", "2026-05-01") == {date(2026, 1, 1): 120}
    assert run_and_collect_gaps("2026-03-01") == {date(2026, 3, 1): 61}
    assert run_and_collect_gaps("2026-03-02") == {}


def test_late_payment_recovery_retracts_alerts_within_recovery_window(deliver):
    failed_at = [
        "2026-02-28 11:59:59",
        "2026-02-28 12:00",
        "2026-03-21 12:00",
        "2026-03-21 12:00:01",
        "2026-06-10",
    ]
    failures = [
        event(1, "payment_failed", timestamp, subscription_event_id=i)
        for i, timestamp in enumerate(failed_at)
    ]

    def run_and_collect_alert_ids(events):
        return sorted(
            row.subscription_event_id
            for row in deliver(UnrecoveredPaymentsStream, events).collect()
        )

    assert run_and_collect_alert_ids(failures) == [0, 1, 2, 3]
    assert run_and_collect_alert_ids(
        [event(1, "payment_recovered", "2026-03-21 12:00")]
    ) == [0, 3]
    assert run_and_collect_alert_ids(failures) == [0, 3]


def test_future_dated_rows_are_retained_until_as_of_date_advances(deliver):
    later_as_of = date(2026, 9, 30)
    assert deliver(
        SilentAccountsStream, [use(1, "2026-06-01"), use(1, "2026-09-01")]
    ).isEmpty()
    gaps_df = deliver(SilentAccountsStream, [], as_of=later_as_of)
    assert collect_by_key(gaps_df, "returned_date", "silent_days") == {
        date(2026, 9, 1): 92
    }
    assert deliver(
        UnrecoveredPaymentsStream, [event(1, "payment_failed", "2026-06-25")]
    ).isEmpty()
    assert deliver(UnrecoveredPaymentsStream, [], as_of=later_as_of).count() == 1
    with pytest.raises(ValueError, match="payment_recovery_days"):
        deliver(UnrecoveredPaymentsStream, [], payment_recovery_days=14)


def test_conversion_known_at_restart_retracts_unpaid_access_alert(spark, tmp_path):
    data_dir = write_sources(tmp_path / "data", usage=[use(1, "2026-02-01")])
    expired_trials = [make_trial(1, "2026-01-01", "2026-01-08")]
    for events, expected_count in (
        (expired_trials, 1),
        ([*expired_trials, make_conversion(1, "2026-02-02")], 0),
    ):
        job = UnpaidAccessStream(
            spark, str(tmp_path), make_warehouse(spark, events=events).events
        )
        assert job.catch_up(data_dir).count() == expected_count


def test_activation_requires_trial_and_is_updated_by_late_rows(deliver):
    def run_and_collect_activations(usage, events):
        return collect_by_key(
            deliver(TrialActivationStream, usage, events), "company_id", "activated_at"
        )

    category_by_day = {
        "2026-01-30": "A",
        "2026-01-31": "B",
        "2026-02-02": "C",
        "2026-02-04": "C",
    }
    assert (
        run_and_collect_activations(
            [
                use(1, day, category=category)
                for day, category in category_by_day.items()
            ],
            [],
        )
        == {}
    )
    assert run_and_collect_activations(
        [], [make_trial(1, "2026-01-29", "2026-02-05")]
    ) == {1: datetime(2026, 2, 4)}
    assert run_and_collect_activations([use(1, "2026-01-29", category=None)], []) == {
        1: datetime(2026, 2, 2)
    }
    assert (
        run_and_collect_activations([], [make_trial(1, "2025-01-01", "2025-01-08")])
        == {}
    )


def test_replay_runs_three_batches_and_copies_only_sources_with_too_few_files(
    spark, small_dir, tmp_path
):
    multi_file_dir = tmp_path / "data"
    read_parquet(spark, small_dir, USAGE).repartition(6).write.parquet(
        f"{multi_file_dir}/usage_data.parquet"
    )
    for data_dir, source in (
        (str(multi_file_dir), USAGE),
        (small_dir, SUBSCRIPTION_EVENTS),
    ):
        writer = replay(
            spark, data_dir, source, str(tmp_path / "work")
        ).writeStream.format("noop")
        query = (
            writer.option("checkpointLocation", str(tmp_path / source.name))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        assert len(query.recentProgress) == 3
    assert [path.name for path in (tmp_path / "work").iterdir()] == [
        "replayed_subscription_events"
    ]


def test_replay_rejects_stale_copy_of_rewritten_source(spark, tmp_path):
    data_dir = write_sources(tmp_path / "data", usage=[use(1, "2026-01-01")])
    replay(spark, data_dir, USAGE, str(tmp_path / "work"))
    write_sources(tmp_path / "data", usage=[use(2, "2026-01-01")])
    with pytest.raises(ValueError, match="rewritten"):
        replay(spark, data_dir, USAGE, str(tmp_path / "work"))
