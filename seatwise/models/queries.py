"""One job per warehouse relation, run against the Parquet or CSV sources in ``data_dir``.

Staging and intermediate jobs publish their relation as a view of the same name. Mart jobs overwrite
the stored table, run its data quality checks, log and persist the results, and return the stored
rows. Marts are written to ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatwise.models.mrr import build_month_end_state, build_mrr_spans
from seatwise.plans.build import materialize_mart
from seatwise.plans.stored import open_warehouse
from seatwise.results import with_float_amounts
from seatwise.session import new_run_dir
from seatwise.settings import DEFAULT_SETTINGS, Settings


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer snapshot, standardized so that spelling variants do not split segments."""
    return _publish_view("stg_customers", spark, data_dir)


def stg_subscription_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the cleaned subscription events with GBP amounts added."""
    return _publish_view("stg_subscription_events", spark, data_dir, settings)


def stg_usage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all cleaned usage rows, with probable duplicates flagged."""
    return _publish_view("stg_usage_events", spark, data_dir)


def int_trial_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the start and end of each company's trial."""
    return _publish_view("int_trial_periods", spark, data_dir)


def int_trial_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each company's event, credit and category totals for its trial."""
    return _publish_view("int_trial_usage", spark, data_dir)


def int_conversions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the date and subscription terms of each company's first conversion."""
    return _publish_view("int_conversions", spark, data_dir, settings)


def int_churns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the type, date and lost MRR of each company's latest churn."""
    return _publish_view("int_churns", spark, data_dir, settings)


def int_mrr_change_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish each company's MRR change events."""
    return _publish_view("int_mrr_change_events", spark, data_dir, settings)


def int_latest_mrr(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the MRR, plan and billing period of each company's latest billing event."""
    return _publish_view("int_latest_mrr", spark, data_dir, settings)


def mrr_state_at_month_end(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return MRR per company and month-end, the detail rows underlying the monthly MRR mart."""
    events = open_warehouse(spark, data_dir, settings).events
    return with_float_amounts(build_month_end_state(build_mrr_spans(events, settings)))


def dim_customers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Materialize one row per customer with its attributes, trial, conversion, churn and current MRR."""
    return _materialize_mart("dim_customers", spark, data_dir, settings, output_dir)


def fct_subscription_events(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Materialize all subscription events with both native-currency and GBP amounts."""
    return _materialize_mart(
        "fct_subscription_events", spark, data_dir, settings, output_dir
    )


def fct_usage_events(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Materialize deduplicated usage events, partitioned by month, with unpaid access flagged."""
    return _materialize_mart("fct_usage_events", spark, data_dir, settings, output_dir)


def fct_mrr_monthly(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Materialize MRR, active customers and average revenue per account at each month-end."""
    return _materialize_mart("fct_mrr_monthly", spark, data_dir, settings, output_dir)


def rpt_trial_activation(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Materialize each trial's engagement metrics with activation and conversion flags."""
    return _materialize_mart(
        "rpt_trial_activation", spark, data_dir, settings, output_dir
    )


def rpt_churn_signals(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Materialize each converted company's engagement, churn status and notice period."""
    return _materialize_mart("rpt_churn_signals", spark, data_dir, settings, output_dir)


def rpt_expansion_candidates(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Materialize live paying accounts, flagging those that are ready for expansion."""
    return _materialize_mart(
        "rpt_expansion_candidates", spark, data_dir, settings, output_dir
    )


def rpt_customer_health(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Materialize live accounts with their recency, engagement, payment-risk and expansion flags."""
    return _materialize_mart(
        "rpt_customer_health", spark, data_dir, settings, output_dir
    )


def _publish_view(
    name: str, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    return with_float_amounts(open_warehouse(spark, data_dir, settings).publish(name))


def _materialize_mart(
    name: str,
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    output_dir: str | None,
) -> DataFrame:
    warehouse = open_warehouse(spark, data_dir, settings)
    materialize_mart(warehouse, name, output_dir or new_run_dir(spark, name))
    return with_float_amounts(warehouse.publish(name))
