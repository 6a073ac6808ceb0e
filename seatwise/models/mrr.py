"""Monthly recurring revenue (MRR), reconstructed from the subscription log.

A company's MRR is a step function: it stays constant until the next conversion, reactivation,
upgrade, downgrade or churn. All amounts are in GBP.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, to_date, when

from seatwise.functions.columns import is_true
from seatwise.functions.dates import month_end_of
from seatwise.functions.numbers import safe_divide
from seatwise.models.lifecycle import is_event_type
from seatwise.models.staging import EVENT_RECORDED_ORDER
from seatwise.operators.picks import get_latest_per_key
from seatwise.operators.spans import (
    get_last_change_per_month,
    explode_months,
    aggregate_spans_by_month,
    with_span_ends,
)
from seatwise.settings import DEFAULT_SETTINGS, Settings
from seatwise.vocabulary import CHURN_TYPES, MRR_CHANGE_TYPES

# Tie-breakers for a company's same-day changes; the highest-ranked is kept. Zero ranks above non-zero
# amounts, which rank above null, so a churn and a reactivation on the same day result in zero MRR.
SAME_DAY_PRECEDENCE = ("amount_rank", *EVENT_RECORDED_ORDER)


def get_mrr_changes(events: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return the MRR change events, each with its ``effective_date`` and new ``mrr``.

    ``extra_columns`` lists additional event columns to include.
    """
    is_churn = is_event_type(*CHURN_TYPES)
    stated_date = when(is_churn, col("sub_end_date")).otherwise(
        col("subscription_start_date")
    )
    new_mrr = when(is_churn, 0).otherwise(col("monthly_recurring_revenue_gbp"))
    return events.filter(is_event_type(*MRR_CHANGE_TYPES, *CHURN_TYPES)).select(
        "company_id",
        coalesce(stated_date, to_date("created_at")).alias("effective_date"),
        new_mrr.alias("mrr"),
        (new_mrr == 0).alias("amount_rank"),
        *EVENT_RECORDED_ORDER,
        *extra_columns,
    )


def build_mrr_change_log(events: DataFrame) -> DataFrame:
    """Return every MRR change with its event type, including duplicates and rows with null dates."""
    changes = get_mrr_changes(events, ["event_type"])
    return changes.select(
        "company_id", "effective_date", col("mrr").alias("new_mrr"), "event_type"
    )


def get_daily_closing_mrr(
    events: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the closing MRR change per company and effective date, excluding null keys."""
    valid_changes = get_mrr_changes(events, extra_columns).filter(
        isnotnull("company_id") & isnotnull("effective_date")
    )
    return get_latest_per_key(
        valid_changes, ["company_id", "effective_date"], SAME_DAY_PRECEDENCE
    ).drop(*SAME_DAY_PRECEDENCE)


def get_monthly_closing_changes(
    changes: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the closing change per company and month from the output of ``get_mrr_changes``."""
    return get_last_change_per_month(
        changes,
        "company_id",
        "effective_date",
        SAME_DAY_PRECEDENCE,
        settings.first_month,
        settings.as_of,
    )


def build_mrr_spans(
    events: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return each company's month-end MRR values with the range of months each was in effect."""
    closing_changes = get_monthly_closing_changes(
        get_mrr_changes(events, extra_columns), settings
    )
    return with_span_ends(closing_changes, "company_id", settings.as_of)


def get_closing_mrr(
    events: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the MRR change in effect for each company at the end of the ``as_of`` month."""
    effective_changes = get_mrr_changes(events, extra_columns).filter(
        col("effective_date") <= month_end_of(settings.as_of)
    )
    return get_latest_per_key(
        effective_changes, ["company_id"], ["effective_date", *SAME_DAY_PRECEDENCE]
    )


def build_month_end_state(spans: DataFrame) -> DataFrame:
    """Return each company's MRR at every month-end since its first change, with the event that set it."""
    return explode_months(spans).select(
        "month_end", "company_id", "mrr", "effective_date", "subscription_event_id"
    )


def is_paying() -> Column:
    """Return whether ``mrr`` is positive, treating null as false."""
    return is_true(col("mrr") > 0)


def aggregate_monthly_mrr(spans: DataFrame) -> DataFrame:
    """Compute total MRR, active customers and average revenue per account at each month-end."""
    return with_arpa(
        aggregate_spans_by_month(
            spans, {"mrr": col("mrr"), "active_customers": is_paying().cast("long")}
        )
    )


def with_arpa(monthly_totals: DataFrame) -> DataFrame:
    """Add average revenue per active account (ARPA), rounded to whole pounds, and sort by month."""
    totals_with_arpa = monthly_totals.withColumn(
        "arpa", F.round(safe_divide("mrr", "active_customers"))
    )
    # There is only one row per month, so sort in a single partition to avoid a range shuffle and its sampling pass.
    return totals_with_arpa.coalesce(1).sortWithinPartitions("month_end")
