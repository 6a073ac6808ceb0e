"""The customer dimension.

A company's *current* churn status comes from the snapshot, not from the event log. A reactivated
company keeps its churn date, but counts as a paying customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from seatwise.functions.dates import days_between, months_spanned
from seatwise.models.lifecycle import (
    CHURN,
    CONVERSION,
    LAST_BILL,
    TRIAL,
    aggregate_milestones,
)
from seatwise.settings import Settings
from seatwise.vocabulary import CHURN_TYPES, LIVE_STATUSES

DAYS_PER_MONTH = 30.44

_ATTRIBUTE_COLUMNS = (
    "company_id",
    "company_name",
    "industry",
    "region",
    "organisation_size_band",
    "sales_channel",
    "customer_success_owner",
    "has_cs_owner",
    "subscription_status",
    "current_plan_name",
    "current_seat_count",
    "trial_start_date",
)


def is_live() -> Column:
    """Return whether the company still has access, regardless of payment status."""
    return col("subscription_status").isin(*LIVE_STATUSES)


def paid_period_end(settings: Settings) -> Column:
    """Return the company's latest churn date, even if it has since reactivated, or ``as_of`` if it has none."""
    return coalesce("churn_date", lit(settings.as_of))


def months_subscribed(settings: Settings) -> Column:
    """Return the number of calendar months spanned by the company's paid period."""
    return months_spanned("first_paid_date", paid_period_end(settings))


def accounts(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Return each customer's attributes, trial end, conversion, churn and current MRR.

    This is the customer dimension without trial usage. Downstream models that do not need usage
    build on it to avoid scanning the largest table.
    """
    ever_converted = isnotnull("conversion")
    has_churned = col("subscription_status").isin(*CHURN_TYPES)
    paid_days = days_between("conversion.first_paid_date", "churn.churn_date")
    milestones = aggregate_milestones(events, TRIAL, CONVERSION, CHURN, LAST_BILL)
    return customers.join(milestones, "company_id", "left").select(
        *_ATTRIBUTE_COLUMNS,
        "trial.trial_end_date",
        ever_converted.alias("ever_converted"),
        "conversion.first_paid_date",
        "conversion.first_paid_plan",
        "conversion.first_billing_period",
        days_between("trial_start_date", "conversion.first_paid_date").alias(
            "days_to_convert"
        ),
        has_churned.alias("has_churned"),
        "churn.churn_type",
        "churn.churn_date",
        when(has_churned, F.round(paid_days / DAYS_PER_MONTH, 1)).alias(
            "tenure_months_at_churn"
        ),
        when(ever_converted & ~has_churned, col("last_bill.current_mrr"))
        .otherwise(0)
        .alias("current_mrr"),
        "last_bill.current_billing_period",
    )


def build_customer_dimension(
    accounts_df: DataFrame, trial_usage: DataFrame
) -> DataFrame:
    """Left-join trial usage onto ``accounts``. Usage columns are null for companies that had no trial."""
    columns = accounts_df.columns
    insert_index = columns.index("trial_end_date") + 1
    columns[insert_index:insert_index] = [
        name for name in trial_usage.columns if name != "company_id"
    ]
    return accounts_df.join(trial_usage, "company_id", "left").select(*columns)
