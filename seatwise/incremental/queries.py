"""Jobs that maintain stored tables from the Parquet sources in ``data_dir``.

Tables are written to ``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
Jobs are idempotent for the same input and folder. If the input or ``as_of`` changes, a rerun produces
the same result as a full rebuild.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from seatwise.functions.dates import month_start_of
from seatwise.incremental.customers import CurrentCustomersTable, build_scd2_history
from seatwise.incremental.engagement import backfill_engagement
from seatwise.incremental.mrr import MonthlyMrrTable
from seatwise.incremental.sources import MergeResult, SourceTable
from seatwise.incremental.usage import UsageFactTable
from seatwise.operators.joins import union_all
from seatwise.plans.stored import open_warehouse
from seatwise.results import create_summary_df, with_float_amounts
from seatwise.session import run_concurrently, new_run_dir
from seatwise.settings import DEFAULT_SETTINGS, Settings
from seatwise.sources.parquet import read_parquet
from seatwise.sources.schemas import (
    CUSTOMER_UPDATES,
    CUSTOMERS,
    EXTRACT_LINES,
    EXTRACTS,
    Source,
)
from seatwise.sources.tables import Table


def merge_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the CSV delivery into the three stored source tables and return merge statistics."""
    output_dir = output_dir or new_run_dir(spark, "merge_delivery")
    lines = read_parquet(spark, data_dir, EXTRACT_LINES)

    def merge_source(source: Source) -> tuple:
        table = SourceTable(spark, output_dir, source).seed(
            read_parquet(spark, data_dir, source)
        )
        return (source.name, *table.merge(lines))

    schema = ", ".join(
        ["source_name string", *(f"{name} bigint" for name in MergeResult._fields)]
    )
    return create_summary_df(
        spark, run_concurrently(spark, merge_source, EXTRACTS), schema
    )


def customer_snapshot_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert the change feed into the stored customer table, in arrival order."""
    customers = CurrentCustomersTable(
        spark, output_dir or new_run_dir(spark, "current_customers")
    )
    customers.seed(read_parquet(spark, data_dir, CUSTOMERS))
    updates = read_parquet(spark, data_dir, CUSTOMER_UPDATES)
    first_sync, last_sync = updates.agg(F.min("synced_at"), F.max("synced_at")).first()
    cutoffs = (
        [
            first_sync + (last_sync - first_sync) * step / batches
            for step in range(1, batches)
        ]
        if first_sync
        else []
    )
    for _, batch_df in _split_into_loads(updates, "synced_at", cutoffs):
        customers.apply(batch_df)
    return customers.read()


def customer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each customer's status, plan, seats and owner."""
    table = Table(
        spark,
        f"{output_dir or new_run_dir(spark, 'customer_history')}/customer_history",
    )
    snapshot, updates = (
        read_parquet(spark, data_dir, source)
        for source in (CUSTOMERS, CUSTOMER_UPDATES)
    )
    table.replace(build_scd2_history(snapshot, updates))
    return table.read()


def incremental_usage_fact(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Load usage recorded before, during and after the ``as_of`` month, and return per-batch statistics."""
    warehouse = open_warehouse(spark, data_dir, settings)
    fact = UsageFactTable(
        spark, output_dir or new_run_dir(spark, "usage_fact"), warehouse.events
    )
    batches = dict(
        _split_into_loads(
            warehouse.cleaned_usage,
            "created_at",
            [month_start_of(settings.as_of, n) for n in (0, 1)],
        )
    )
    fact.catch_up(batches)
    return union_all(
        fact.report(n).select(lit(n).cast("long").alias("batch_number"), "*")
        for n in batches
    )


def incremental_mrr_monthly(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Load events in recorded order and show how late-arriving events restate reported months.

    The batches are: older events, the month before the ``as_of`` month, the ``as_of`` month, and later events.
    """
    events = open_warehouse(spark, data_dir, settings).events
    table = MonthlyMrrTable(
        spark, output_dir or new_run_dir(spark, "mrr_monthly"), settings
    )
    table.catch_up(
        dict(
            _split_into_loads(
                events,
                "created_at",
                [month_start_of(settings.as_of, n) for n in (-1, 0, 1)],
            )
        )
    )
    return with_float_amounts(table.restatements())


def engagement_backfill(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill each paying account's engagement and recency as of every month-end."""
    warehouse = open_warehouse(spark, data_dir, settings)
    output_dir = output_dir or new_run_dir(spark, "engagement")
    return with_float_amounts(
        backfill_engagement(
            warehouse.events, warehouse.usage, output_dir, settings
        ).read()
    )


def _split_into_loads(
    rows: DataFrame, timestamp_col: str, cutoffs: Sequence[date | datetime]
) -> Iterator[tuple[int, DataFrame]]:
    """Split ``rows`` at ascending ``cutoffs`` into batches numbered from 1. Null timestamps go in the first batch."""
    bounds = [lit(cutoff.isoformat()).cast("timestamp_ntz") for cutoff in cutoffs]
    for batch, (start, end) in enumerate(
        zip([None, *bounds], [*bounds, None]), start=1
    ):
        batch_df = rows if start is None else rows.filter(col(timestamp_col) >= start)
        yield batch, (
            batch_df
            if end is None
            else batch_df.filter(isnull(timestamp_col) | (col(timestamp_col) < end))
        )
