"""Monthly recurring revenue (MRR) movements, segment breakdowns and plan changes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lag,
    lit,
    struct,
    when,
)

from seatwise.functions.dates import month_number, month_start_of
from seatwise.functions.numbers import zero_if_null, safe_divide, total
from seatwise.models.lifecycle import event_date, is_event_type, with_company_history
from seatwise.models.mrr import is_paying, build_mrr_spans
from seatwise.models.staging import EVENT_RECORDED_ORDER
from seatwise.operators.spans import (
    explode_months,
    build_month_end_spine,
    aggregate_spans_by_month,
)
from seatwise.settings import DEFAULT_SETTINGS, Settings
from seatwise.vocabulary import BILLING_TYPES

MOVEMENTS = (
    "new_mrr",
    "reactivation_mrr",
    "expansion_mrr",
    "contraction_mrr",
    "churned_mrr",
)
SEGMENT_DIMENSIONS = ("industry", "region", "organisation_size_band", "sales_channel")


def aggregate_monthly_movements(spans: DataFrame) -> DataFrame:
    """Sum the MRR change (``step``) and count ``companies`` by month number and movement type."""
    company_window = Window.partitionBy("company_id").orderBy("from_month")
    mrr = zero_if_null("mrr")
    prev_mrr = zero_if_null(lag("mrr").over(company_window))
    has_paid = (
        F.max(mrr).over(company_window.rowsBetween(Window.unboundedPreceding, -1)) > 0
    )
    movement = (
        when(
            (mrr > 0) & (prev_mrr <= 0),
            when(has_paid, "reactivation_mrr").otherwise("new_mrr"),
        )
        .when((mrr <= 0) & (prev_mrr > 0), "churned_mrr")
        .when(mrr > prev_mrr, "expansion_mrr")
        .otherwise("contraction_mrr")
    )
    deltas = spans.select(
        "from_month", movement.alias("movement"), (mrr - prev_mrr).alias("step")
    )
    return deltas.groupBy("from_month", "movement").agg(
        F.sum("step").alias("step"), count("*").alias("companies")
    )


def build_mrr_bridge(
    events: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the monthly MRR bridge: opening MRR, the five signed movements and closing MRR."""
    # Start one month early to get the first month's opening balance.
    spans = build_mrr_spans(
        events, replace(settings, first_month=month_start_of(settings.first_month, -1))
    )
    # An MRR change is a movement in its own month and part of the opening balance in every later month.
    carried_forward = explode_months(
        aggregate_monthly_movements(spans).withColumn(
            "to_month", month_number(lit(settings.as_of))
        )
    )
    is_this_month = col("from_month") == month_number("month_end")
    month_spine = build_month_end_spine(
        events.sparkSession, settings.first_month, settings.as_of
    )
    return (
        month_spine.join(carried_forward, "month_end", "left")
        .groupBy("month_end")
        .agg(
            total("step", ~is_this_month).alias("opening_mrr"),
            *(
                total("step", is_this_month & (col("movement") == name)).alias(name)
                for name in MOVEMENTS
            ),
            total("step").alias("closing_mrr"),
        )
    )


def aggregate_mrr_by_segment(
    spans: DataFrame,
    customers: DataFrame,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
) -> DataFrame:
    """Aggregate month-end MRR, active customers and ARPA by each current customer attribute.

    Companies missing from the snapshot go in the null segment, so every dimension sums to
    the monthly total.
    """
    enriched_spans = spans.join(
        customers.select("company_id", *dimensions), "company_id", "left"
    )
    by_dimension = enriched_spans.unpivot(
        ["from_month", "to_month", "mrr"], list(dimensions), "dimension", "segment"
    )
    measures = {
        "mrr": zero_if_null("mrr"),
        "active_customers": is_paying().cast("long"),
    }
    totals = aggregate_spans_by_month(
        by_dimension, measures, by=["dimension", "segment"]
    )
    return totals.withColumn("arpa", safe_divide("mrr", "active_customers"))


def summarise_plan_changes(events: DataFrame) -> DataFrame:
    """Count upgrades and downgrades by plan transition, with the MRR change from the previous billing event."""
    billing_events = events.filter(is_event_type(*BILLING_TYPES)).select(
        "company_id",
        event_date().alias("event_date"),
        *EVENT_RECORDED_ORDER,
        "event_type",
        "previous_plan_name",
        "plan_name",
        col("monthly_recurring_revenue_gbp").alias("mrr"),
    )
    with_previous_bill = with_company_history(
        billing_events.filter(isnotnull("company_id") & isnotnull("event_date")),
        ["event_date", *EVENT_RECORDED_ORDER],
        {"bill_before": struct("mrr")},
    )
    mrr_delta = col("mrr") - col("bill_before.mrr")
    plan_changes = with_previous_bill.filter(is_event_type("upgrade", "downgrade"))
    return plan_changes.groupBy("event_type", "previous_plan_name", "plan_name").agg(
        count("*").alias("moves"),
        count_distinct("company_id").alias("companies"),
        count(mrr_delta).alias("priced_moves"),
        total(mrr_delta).alias("mrr_change"),
    )
