"""Jobs that ingest the raw CSV lines in ``extract_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatwise.results import with_float_amounts
from seatwise.session import new_run_dir
from seatwise.sources.deliveries import LoadedDelivery
from seatwise.sources.parquet import read_parquet
from seatwise.sources.schemas import (
    CUSTOMERS,
    EXTRACT_LINES,
    SUBSCRIPTION_EVENTS,
    USAGE,
    Source,
)


def csv_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load customer CSV lines into a typed table, quarantining malformed records."""
    return _load(spark, data_dir, CUSTOMERS, output_dir)


def csv_subscription_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load subscription event CSV lines into a typed table, quarantining malformed records."""
    return _load(spark, data_dir, SUBSCRIPTION_EVENTS, output_dir)


def csv_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load usage CSV lines into a typed table, quarantining malformed records."""
    return _load(spark, data_dir, USAGE, output_dir)


def _load(
    spark: SparkSession, data_dir: str, source: Source, output_dir: str | None
) -> DataFrame:
    delivery = LoadedDelivery(
        spark, output_dir or new_run_dir(spark, "delivery"), source
    )
    return with_float_amounts(
        delivery.load(read_parquet(spark, data_dir, EXTRACT_LINES)).lines()
    )
