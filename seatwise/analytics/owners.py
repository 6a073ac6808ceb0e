"""Account portfolios by customer-success owner. Unassigned accounts are grouped into one portfolio."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    isnotnull,
    lit,
    row_number,
    to_date,
    when,
)

from seatwise.functions.columns import is_true
from seatwise.functions.dates import days_between
from seatwise.functions.numbers import safe_divide, total
from seatwise.models.lifecycle import event_date, is_event_type
from seatwise.models.staging import EVENT_RECORDED_ORDER
from seatwise.operators.picks import latest
from seatwise.settings import DEFAULT_SETTINGS, Settings
from seatwise.vocabulary import BILLING_TYPES


def is_at_risk() -> Column:
    """Return whether a health report row has any warning flag set. The result is never null."""
    return is_true(
        col("flag_past_due")
        | col("flag_no_recent_engagement")
        | col("flag_low_sustained_engagement")
    )


def summarise_owner_portfolios(health: DataFrame) -> DataFrame:
    """Aggregate total MRR, MRR under each warning flag and expansion-ready MRR by owner."""
    at_risk = is_at_risk()
    return health.groupBy("customer_success_owner").agg(
        count("*").alias("accounts"),
        total("current_mrr").alias("total_mrr"),
        total("current_mrr", col("flag_past_due")).alias("past_due_mrr"),
        total("current_mrr", col("flag_no_recent_engagement")).alias("silent_mrr"),
        total("current_mrr", col("flag_low_sustained_engagement")).alias(
            "low_engagement_mrr"
        ),
        total("current_mrr", col("flag_expansion_ready")).alias("expansion_ready_mrr"),
        count_if(at_risk).alias("at_risk_accounts"),
        total("current_mrr", at_risk).alias("at_risk_mrr"),
        safe_divide(total("current_mrr", at_risk), total("current_mrr")).alias(
            "at_risk_share"
        ),
    )


def get_top_expansion_accounts(
    candidates: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each owner's ``top_n`` expansion-ready accounts, ranked by MRR."""
    owners = customers.select("company_id", "customer_success_owner")
    ready_accounts = candidates.filter("flag_expansion_ready").join(
        owners, "company_id"
    )
    rank_window = Window.partitionBy("customer_success_owner").orderBy(
        desc_nulls_last("current_mrr"), "company_id"
    )
    # Spark pushes a filter on an unmodified row_number below the shuffle, so each task shuffles
    # at most ``top_n`` rows per owner, even for the largest portfolio.
    top_accounts = ready_accounts.withColumn(
        "priority", row_number().over(rank_window)
    ).filter(col("priority") <= top_n)
    return top_accounts.select(
        "customer_success_owner",
        col("priority").cast("long"),
        "company_id",
        "company_name",
        "current_plan_name",
        "current_mrr",
        "plan_capacity_utilisation",
        "events_30d",
    )


def get_upcoming_renewals(
    health: DataFrame,
    events: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    horizon_days: int = 90,
) -> DataFrame:
    """Return active accounts whose billed period ends within ``horizon_days`` of ``as_of``, with their risk flags.

    ``paid_until`` comes from the latest billing event, by effective date, that has an end date.
    ``has_given_notice`` means that a cancellation was scheduled, and that no renewal or reactivation
    took effect on a later day.
    """
    is_bill_with_end_date = is_event_type(*BILLING_TYPES) & isnotnull("sub_end_date")
    latest_bill = latest(
        ["effective_date", *EVENT_RECORDED_ORDER],
        ["sub_end_date"],
        is_bill_with_end_date,
    )
    last_notice_date = F.max(
        when(is_event_type("cancellation_scheduled"), to_date("created_at"))
    )
    last_renewal_date = F.max(
        when(is_event_type("renewal", "reactivation"), col("effective_date"))
    )
    relevant_events = events.filter(
        is_event_type(*BILLING_TYPES, "cancellation_scheduled")
    )
    terms = (
        relevant_events.withColumn("effective_date", event_date())
        .groupBy("company_id")
        .agg(
            latest_bill["sub_end_date"].alias("paid_until"),
            (
                last_notice_date.isNotNull()
                & ~is_true(last_renewal_date > last_notice_date)
            ).alias("has_given_notice"),
        )
    )
    days_left = days_between(lit(settings.as_of), "paid_until")
    return health.join(
        terms.filter(days_left.between(0, horizon_days)), "company_id"
    ).select(
        "customer_success_owner",
        "company_id",
        "company_name",
        "current_billing_period",
        "current_mrr",
        "paid_until",
        days_left.alias("days_left"),
        "has_given_notice",
        is_at_risk().alias("is_at_risk"),
    )
