"""Cash collection: failed and late payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    isnull,
    percentile,
    struct,
    when,
)

from seatwise.functions.dates import days_between, month_start
from seatwise.functions.numbers import safe_divide, total
from seatwise.models.lifecycle import is_event_type, with_company_history
from seatwise.models.staging import EVENT_RECORDED_ORDER
from seatwise.operators.picks import earliest


def find_failed_payment_streaks(events: DataFrame) -> DataFrame:
    """Return each streak of consecutive failed payments with its outcome: recovered, churned or open."""
    dunning_events = events.filter(
        is_event_type("payment_failed", "payment_recovered", "delinquent_churn")
        & isnotnull("company_id")
        & isnotnull("created_at")
    ).select("company_id", *EVENT_RECORDED_ORDER, "event_type", "invoice_amount_gbp")

    # Backward-fill the next recovery or churn event onto each failure and use it as the streak's grouping key.
    is_failure = is_event_type("payment_failed")
    resolution = {
        "ending": when(~is_failure, struct(*EVENT_RECORDED_ORDER, "event_type"))
    }
    failures = with_company_history(
        dunning_events, [desc(name) for name in EVENT_RECORDED_ORDER], resolution
    ).filter(is_failure)
    streaks = failures.groupBy("company_id", "ending").agg(
        earliest(EVENT_RECORDED_ORDER, ["invoice_amount_gbp"]).alias("first"),
        count("*").alias("attempts"),
    )

    outcome = when(isnull("ending"), "open").when(
        col("ending.event_type") == "payment_recovered", "recovered"
    )
    return streaks.select(
        col("first.subscription_event_id").alias("first_failure_id"),
        "company_id",
        col("first.created_at").alias("failed_at"),
        "attempts",
        col("first.invoice_amount_gbp").alias("invoice_gbp"),
        outcome.otherwise("churned").alias("outcome"),
        col("ending.created_at").alias("resolved_at"),
        days_between("first.created_at", "ending.created_at").alias("days_to_resolve"),
    )


def aggregate_collections_by_month(events: DataFrame) -> DataFrame:
    """Aggregate cash collected and payment delay (days since the period started) by month and billing period."""
    payments = (
        events.filter((col("payment_status") == "paid") & isnotnull("payment_date"))
        .select(
            "subscription_event_id",
            month_start("payment_date").alias("payment_month"),
            "billing_period",
            days_between("subscription_start_date", "payment_date").alias("delay"),
            "invoice_amount_gbp",
        )
        .distinct()
    )
    # Delays are whole days, so this histogram is small and still gives the exact median.
    histogram = payments.groupBy("payment_month", "billing_period", "delay").agg(
        count("*").alias("count"), F.sum("invoice_amount_gbp").alias("amount")
    )
    delay = col("delay")
    return histogram.groupBy("payment_month", "billing_period").agg(
        F.sum("count").alias("payments"),
        total("amount").alias("collected_gbp"),
        total("count", delay > 0).alias("late_payments"),
        safe_divide(
            F.sum(delay * col("count")), total("count", delay.isNotNull())
        ).alias("mean_delay_days"),
        percentile(delay, 0.5, col("count")).alias("median_delay_days"),
        F.max(delay).alias("max_delay_days"),
    )
