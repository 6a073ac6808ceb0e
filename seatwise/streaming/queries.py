"""Entry points that backfill each streaming job from the Parquet sources in ``data_dir``.

Tables and checkpoints are written to ``output_dir``, by default a new folder under ``spark.checkpoint.dir``.
Each function returns the stored result. To run a job continuously, use its ``start`` method.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatwise.plans.warehouse import Warehouse
from seatwise.results import with_float_amounts
from seatwise.session import new_run_dir
from seatwise.settings import DEFAULT_SETTINGS, Settings
from seatwise.streaming.activation import TrialActivationStream
from seatwise.streaming.base import StreamJob
from seatwise.streaming.billing import LastBillStream, UnrecoveredPaymentsStream
from seatwise.streaming.usage import (
    DailyUsageStream,
    DistinctUsageStream,
    SilentAccountsStream,
    UnpaidAccessStream,
)


def stream_usage_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and deduplicate usage events as they arrive."""
    return _run_backfill(DistinctUsageStream, spark, data_dir, output_dir)


def stream_daily_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running usage totals per day and category."""
    return _run_backfill(DailyUsageStream, spark, data_dir, output_dir)


def stream_post_trial_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain one alert per company that keeps using the product after an unpaid trial."""
    events = Warehouse.from_parquet(spark, data_dir).events
    return _run_backfill(UnpaidAccessStream, spark, data_dir, output_dir, events=events)


def stream_silent_accounts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Detect when long periods of account inactivity start and end."""
    return _run_backfill(
        SilentAccountsStream, spark, data_dir, output_dir, settings=settings
    )


def stream_latest_mrr(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Track each company's last billed MRR and plan."""
    return _run_backfill(LastBillStream, spark, data_dir, output_dir, settings=settings)


def stream_unrecovered_payments(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Alert on each failed payment that was not recovered by its deadline."""
    return _run_backfill(
        UnrecoveredPaymentsStream, spark, data_dir, output_dir, settings=settings
    )


def stream_trial_activation(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Track the activation time of each trial."""
    return _run_backfill(
        TrialActivationStream, spark, data_dir, output_dir, settings=settings
    )


def _run_backfill(
    job: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    **arguments,
) -> DataFrame:
    stream_job = job(spark, output_dir or new_run_dir(spark, "stream"), **arguments)
    return with_float_amounts(stream_job.catch_up(data_dir))
