"""Reconciliations that compute a metric in two ways and report the discrepancies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lit,
    when,
)

from seatwise.functions.columns import is_true
from seatwise.functions.dates import start_of_next_day, month_end_of
from seatwise.functions.numbers import map_lookup, zero_if_null, safe_divide, total
from seatwise.models.lifecycle import Milestone, is_event_type, aggregate_milestones
from seatwise.models.mrr import get_closing_mrr, get_mrr_changes
from seatwise.models.staging import EVENT_RECORDED_ORDER
from seatwise.models.usage import is_within_trial, filter_usage_in_periods
from seatwise.operators.joins import union_all
from seatwise.operators.picks import latest
from seatwise.settings import DEFAULT_SETTINGS, Settings
from seatwise.vocabulary import BILLING_TYPES, CHURN_TYPES

# Expected subscription status, keyed by the type of a company's latest event.
IMPLIED_STATUS = {
    "trial_start": "trial",
    **dict.fromkeys((*BILLING_TYPES, "payment_recovered"), "active"),
    "payment_failed": "past_due",
    **{churn_type: churn_type for churn_type in CHURN_TYPES},
}

_LAST_STATUS_EVENT = Milestone(
    "last_event",
    list(IMPLIED_STATUS),
    latest,
    EVENT_RECORDED_ORDER,
    {"last_event_type": "event_type", "last_event_at": "created_at"},
)


def compute_headline_metrics(
    monthly_mrr: DataFrame,
    activation: DataFrame,
    churn_signals: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return exactly one row with closing revenue, trial conversion, activation and voluntary churn metrics."""
    metrics = _combine_metrics(
        monthly_mrr.filter(col("month_end") == month_end_of(settings.as_of)).drop(
            "month_end"
        ),
        activation.agg(
            count("*").alias("trials"),
            count_if("ever_converted").alias("converted_trials"),
            count_if("is_activated").alias("activated_trials"),
        ),
        churn_signals.agg(count_if("is_voluntary_churn").alias("voluntary_churners")),
    )
    return metrics.select(
        "active_customers",
        "mrr",
        "arpa",
        "trials",
        "converted_trials",
        safe_divide("converted_trials", "trials").alias("conversion_rate"),
        "activated_trials",
        safe_divide("activated_trials", "trials").alias("activation_rate"),
        "voluntary_churners",
    )


def row_count_balance(raw: DataFrame, staged: DataFrame, mart: DataFrame) -> DataFrame:
    """Return one row reconciling a source's raw, staging and mart row counts."""
    is_duplicate = (
        col("is_probable_duplicate")
        if "is_probable_duplicate" in staged.columns
        else lit(False)
    )
    counts = _combine_metrics(
        raw.agg(
            count("*").alias("raw_rows"),
            count_distinct(raw.columns[0]).alias("distinct_ids"),
        ),
        staged.agg(
            count("*").alias("staged_rows"),
            count_if(is_duplicate).alias("duplicates_removed"),
        ),
        mart.agg(count("*").alias("mart_rows")),
    )
    return counts.withColumn(
        "is_balanced",
        expr("raw_rows = staged_rows AND staged_rows = mart_rows + duplicates_removed"),
    )


def find_trial_window_discrepancies(
    trials: DataFrame, customers: DataFrame, usage: DataFrame
) -> DataFrame:
    """Return customers with usage exactly at their trial's closing midnight, with inclusive and exclusive totals.

    The customer dimension includes that boundary and the activation report excludes it. Both sets of
    totals are computed in one pass over the inclusive window.
    """
    customer_trials = trials.join(customers, "company_id", "left_semi")
    inclusive_usage = filter_usage_in_periods(
        usage, customer_trials, is_within_trial(include_closing_midnight=True)
    )
    is_before_boundary = col("usage_at") < start_of_next_day("trial_end_date")
    by_category = inclusive_usage.groupBy("company_id", "usage_category").agg(
        count("*").alias("closed_events"),
        count_if(is_before_boundary).alias("open_events"),
        total("credit_amount").alias("closed_credits"),
        total("credit_amount", is_before_boundary).alias("open_credits"),
    )
    by_company = by_category.groupBy("company_id").agg(
        F.sum("closed_events").alias("closed_events"),
        F.sum("open_events").alias("open_events"),
        (F.sum("closed_events") - F.sum("open_events")).alias("boundary_events"),
        F.round(F.sum("closed_credits"), 1).alias("closed_credits"),
        F.round(F.sum("open_credits"), 1).alias("open_credits"),
        count("usage_category").alias("closed_categories"),
        count_if(isnotnull("usage_category") & (col("open_events") > 0)).alias(
            "open_categories"
        ),
    )
    return by_company.filter(col("boundary_events") > 0)


def find_returning_customers(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Return customers that are no longer churned, flagging whether a reactivation event explains it."""
    reactivations = get_mrr_changes(events.filter(is_event_type("reactivation")))
    latest_reactivations = reactivations.groupBy("company_id").agg(
        F.max("effective_date").alias("reactivation_date")
    )
    returning_customers = accounts.filter(isnotnull("churn_type") & ~col("has_churned"))
    return returning_customers.join(latest_reactivations, "company_id", "left").select(
        "company_id",
        "subscription_status",
        "churn_type",
        "churn_date",
        "current_mrr",
        "reactivation_date",
        is_true(col("reactivation_date") >= col("churn_date")).alias("is_explained"),
    )


def find_mrr_discrepancies(
    accounts: DataFrame, events: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return companies whose current MRR differs from their MRR at the last month-end.

    Current MRR uses the latest bill (including renewals) and the snapshot status. Month-end MRR
    uses effective dates and ignores renewals. A company missing from one side counts as 0 on that side.
    """
    current = accounts.select(
        "company_id", "current_mrr", lit(True).alias("is_known_customer")
    )
    closing = get_closing_mrr(events, settings).select(
        "company_id", "mrr", lit(True).alias("has_level")
    )
    joined = current.join(closing, "company_id", "full").fillna(
        False, ["is_known_customer", "has_level"]
    )
    current_mrr = when(col("is_known_customer"), col("current_mrr")).otherwise(0)
    month_end_mrr = when(col("has_level"), col("mrr")).otherwise(0)
    return joined.filter(~current_mrr.eqNullSafe(month_end_mrr)).select(
        "company_id",
        current_mrr.alias("current_mrr"),
        month_end_mrr.alias("month_end_mrr"),
        (zero_if_null(current_mrr) - zero_if_null(month_end_mrr)).alias("difference"),
        "is_known_customer",
    )


def aggregate_by_currency(
    events: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate invoice amounts and closing MRR by currency, in both the billing currency and GBP."""
    invoiced = events.groupBy("currency").agg(
        count("*").alias("event_rows"),
        count_distinct("company_id").alias("companies"),
        F.sum("invoice_amount").alias("invoiced_native"),
        F.sum("invoice_amount_gbp").alias("invoiced_gbp"),
    )
    closing = get_closing_mrr(
        events, settings, ["currency", "event_type", "monthly_recurring_revenue"]
    ).select(
        "currency",
        when(~is_event_type(*CHURN_TYPES), col("monthly_recurring_revenue")).alias(
            "closing_mrr_native"
        ),
        col("mrr").alias("closing_mrr_gbp"),
    )
    unioned = union_all([invoiced, closing])
    return unioned.groupBy("currency").agg(
        *(total(name).alias(name) for name in unioned.columns[1:])
    )


def find_status_conflicts(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Return customers whose status differs from the one implied by their latest lifecycle event.

    Pausing emits no event, so ``paused`` matches an implied ``active``.
    """
    joined = customers.join(
        aggregate_milestones(events, _LAST_STATUS_EVENT), "company_id", "left"
    )
    status = col("subscription_status")
    implied_status = map_lookup("last_event.last_event_type", IMPLIED_STATUS)
    normalized_status = when(status == "paused", "active").otherwise(status)
    return joined.filter(~normalized_status.eqNullSafe(implied_status)).select(
        "company_id", status, implied_status.alias("implied_status"), "last_event.*"
    )


def _combine_metrics(*metric_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several DataFrames, each with at most one row, into a single row."""
    unioned = union_all(metric_dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))
