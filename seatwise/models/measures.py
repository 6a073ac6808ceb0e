"""Individual measures, computed without building the full mart that contains them.

Nothing is persisted, and Spark prunes the scans and joins that a measure does not need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from seatwise.models import customers, reports, usage
from seatwise.models.lifecycle import is_event_type
from seatwise.models.staging import EVENT_RECORDED_ORDER, STANDARDIZATION_RULES
from seatwise.operators import cleaning
from seatwise.plans.stored import open_warehouse
from seatwise.results import with_float_amounts
from seatwise.settings import DEFAULT_SETTINGS, Settings
from seatwise.sources.schemas import SUBSCRIPTION_EVENTS


def standardize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized categorical columns of each subscription event."""
    events = open_warehouse(spark, data_dir).events
    return events.select(
        "subscription_event_id", *STANDARDIZATION_RULES[SUBSCRIPTION_EVENTS.name]
    )


def normalize_currency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each subscription event's amounts in its native currency and in GBP."""
    events = open_warehouse(spark, data_dir, settings).events
    amount_columns = (
        "monthly_recurring_revenue",
        "monthly_recurring_revenue_gbp",
        "invoice_amount",
        "invoice_amount_gbp",
    )
    return with_float_amounts(
        events.select("subscription_event_id", "currency", *amount_columns)
    )


def flag_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag subscription events that duplicate an earlier event, ignoring id and recorded time."""
    events = open_warehouse(spark, data_dir).events
    dedup_columns = [
        name for name in SUBSCRIPTION_EVENTS.columns if name not in EVENT_RECORDED_ORDER
    ]
    return cleaning.flag_duplicates(events, dedup_columns, EVENT_RECORDED_ORDER).select(
        "subscription_event_id",
        "company_id",
        "event_type",
        "event_instance_number",
        "is_probable_duplicate",
    )


def ever_converted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each customer has ever converted to a paid plan."""
    return open_warehouse(spark, data_dir).accounts.select(
        "company_id", "ever_converted"
    )


def time_to_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days from trial start to first paid date for each converted customer."""
    converted_accounts = open_warehouse(spark, data_dir).accounts.filter(
        "ever_converted"
    )
    return converted_accounts.select(
        "company_id", "trial_start_date", "first_paid_date", "days_to_convert"
    )


def current_customer_state(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's current churn status and MRR, accounting for reactivation."""
    accounts = open_warehouse(spark, data_dir, settings).accounts
    return with_float_amounts(
        accounts.select(
            "company_id", "subscription_status", "has_churned", "current_mrr"
        )
    )


def tenure_at_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each churned customer's paid tenure in months."""
    churned_accounts = open_warehouse(spark, data_dir).accounts.filter("has_churned")
    return churned_accounts.select(
        "company_id", "first_paid_date", "churn_date", "tenure_months_at_churn"
    )


def months_subscribed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the calendar months that overlap each converted customer's paid period."""
    converted_accounts = open_warehouse(spark, data_dir, settings).accounts.filter(
        "ever_converted"
    )
    return converted_accounts.select(
        "company_id", customers.months_subscribed(settings).alias("months_subscribed")
    )


def trial_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events, credits, categories and active days per trial, including unknown companies."""
    warehouse = open_warehouse(spark, data_dir)
    return with_float_amounts(
        usage.compute_trial_engagement(
            warehouse.int_trial_periods, warehouse.usage_rows
        )
    )


def trial_usage_bands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's trial usage band."""
    report = open_warehouse(spark, data_dir, settings).rpt_trial_activation
    return report.select("company_id", "trial_usage_events", "trial_usage_band")


def activation_flag(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag customers whose trial met the activation thresholds for active days and categories."""
    report = open_warehouse(spark, data_dir, settings).rpt_trial_activation
    return report.select(
        "company_id", "trial_active_days", "trial_categories_touched", "is_activated"
    )


def post_conversion_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count events and active days in each customer's paid period, omitting customers with none."""
    warehouse = open_warehouse(spark, data_dir, settings)
    return reports.aggregate_post_conversion_usage(
        warehouse.accounts, warehouse.usage, settings
    )


def engagement_bands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each converted customer's events per subscribed month and engagement band."""
    report = open_warehouse(spark, data_dir, settings).rpt_churn_signals
    return report.select("company_id", "events_per_month", "engagement_band")


def last_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each converted customer's latest cancellation notice date, if any, up to its churn date."""
    return (
        _load_cancellation_notices(spark, data_dir)
        .select("company_id", "cancellation_scheduled_date")
        .dropna()
    )


def cancellation_to_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each converted customer's voluntary churn flag and notice period in days."""
    return _load_cancellation_notices(spark, data_dir).select(
        "company_id", "is_voluntary_churn", "days_cancellation_to_churn"
    )


def usage_30d(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate each company's usage over the 30 days ending on the reporting date."""
    events = open_warehouse(spark, data_dir, settings).usage
    return with_float_amounts(usage.aggregate_usage_30d(events, settings.as_of))


def usage_180d(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate each company's usage starting 180 days before the reporting date."""
    events = open_warehouse(spark, data_dir, settings).usage
    return with_float_amounts(usage.aggregate_usage_180d(events, settings.as_of))


def upgrade_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count upgrades for every company in the subscription log."""
    events = open_warehouse(spark, data_dir).events
    return events.groupBy("company_id").agg(
        count_if(is_event_type("upgrade")).alias("previous_upgrades")
    )


def plan_capacity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return purchased seats as a fraction of the plan's seat cap for each live paying account."""
    report = open_warehouse(spark, data_dir, settings).rpt_expansion_candidates
    return report.select(
        "company_id", "current_seat_count", "plan_seat_cap", "plan_capacity_utilisation"
    )


def expansion_ready(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag live paying accounts that are near their seat cap, are recently active and have never upgraded."""
    report = open_warehouse(spark, data_dir, settings).rpt_expansion_candidates
    return report.select("company_id", "flag_expansion_ready")


def seat_utilisation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each live account's ratio of peak users to purchased seats, over 30 and 180 days."""
    report = _load_recent_activity(spark, data_dir, settings)
    return report.select(
        "company_id", "seat_utilisation_30d", "peak_user_utilisation_180d"
    )


def usage_recency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each live account's last usage time, days since last usage and inactivity flag."""
    report = _load_recent_activity(spark, data_dir, settings)
    return report.select(
        "company_id",
        "last_usage_at",
        "days_since_last_usage",
        "flag_no_recent_engagement",
    )


def risk_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each live account's flags for low sustained engagement and past-due payment."""
    report = open_warehouse(spark, data_dir, settings).rpt_customer_health
    return report.select("company_id", "flag_low_sustained_engagement", "flag_past_due")


def _load_cancellation_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = open_warehouse(spark, data_dir)
    return reports.with_cancellation_notice(
        warehouse.accounts.filter("ever_converted"), warehouse.events
    )


def _load_recent_activity(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    warehouse = open_warehouse(spark, data_dir, settings)
    return reports.compute_recent_activity(
        warehouse.accounts, warehouse.usage, settings
    )
