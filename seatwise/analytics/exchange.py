"""Currency conversion to GBP at point-in-time exchange rates instead of a static rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from seatwise.functions.numbers import map_lookup, zero_if_null, total
from seatwise.models.lifecycle import event_date, is_event_type
from seatwise.models.mrr import build_mrr_spans
from seatwise.operators.ordered import as_of_join
from seatwise.operators.picks import get_latest_per_key
from seatwise.operators.spans import aggregate_spans_by_month
from seatwise.settings import DEFAULT_SETTINGS, Settings
from seatwise.vocabulary import CHURN_TYPES, REPORTING_CURRENCY

# Enough for 25 years of daily rates in 50 currencies, at a few dozen bytes a row.
MAX_BROADCAST_RATE_DAYS = 500_000


def with_as_of_fx_rate(
    df: DataFrame,
    fx_rates: DataFrame,
    date_col: str,
    settings: Settings = DEFAULT_SETTINGS,
    max_broadcast_days: int = MAX_BROADCAST_RATE_DAYS,
) -> DataFrame:
    """Add ``rate_date`` and ``gbp_rate`` from the latest quote for the row's currency on or before ``date_col``.

    A corrected quote supersedes the original. If there is no quote, ``rate_date`` is null and the
    static rate is used as a fallback.

    If the forward-filled daily rate table is small enough, it is broadcast to avoid shuffling
    ``df``. Otherwise the quotes are matched with an as-of join.
    """
    valid_rates = fx_rates.filter(
        isnotnull("gbp_rate") & (col("currency") != REPORTING_CURRENCY)
    )
    quotes = get_latest_per_key(
        valid_rates, ["currency", "rate_date"], ["published_at"]
    ).drop("published_at")
    date_ranges = valid_rates.groupBy("currency").agg(
        F.min("rate_date").alias("first_day"), F.max("rate_date").alias("last_day")
    )
    (calendar_days,) = date_ranges.agg(
        total(datediff("last_day", "first_day") + 1)
    ).first()

    if calendar_days <= max_broadcast_days:
        joined = (
            df.join(broadcast(date_ranges), "currency", "left")
            .withColumn(
                "quoted_day", when(isnotnull(date_col), least(date_col, "last_day"))
            )
            .join(
                broadcast(_forward_fill_daily_quotes(quotes)),
                ["currency", "quoted_day"],
                "left",
            )
        )
    else:
        joined = as_of_join(
            df,
            quotes.withColumn(date_col, col("rate_date")),
            "currency",
            date_col,
            "quote",
        )
    rate = coalesce(
        "quote.gbp_rate", map_lookup("currency", settings.gbp_rates), lit(1)
    )
    return joined.select(*df.columns, "quote.rate_date", rate.alias("gbp_rate"))


def convert_events_at_historical_rates(
    events: DataFrame, fx_rates: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate subscription events and convert their MRR and invoice amounts to GBP at the event-date rate."""
    key_cols = ["subscription_event_id", "company_id", "currency", "event_date"]
    dated_events = events.withColumn("event_date", event_date())
    deduplicated = dated_events.select(
        *key_cols, "monthly_recurring_revenue", "invoice_amount"
    ).distinct()
    return with_as_of_fx_rate(deduplicated, fx_rates, "event_date", settings).select(
        *key_cols,
        "rate_date",
        "gbp_rate",
        _convert_to_gbp("monthly_recurring_revenue").alias("mrr_gbp"),
        _convert_to_gbp("invoice_amount").alias("invoice_gbp"),
    )


def compute_mrr_at_historical_rates(
    events: DataFrame, fx_rates: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute month-end MRR at both the static rate and the rate on each MRR change's effective date."""
    spans = build_mrr_spans(
        events, settings, ["event_type", "currency", "monthly_recurring_revenue"]
    )
    spans_with_rates = with_as_of_fx_rate(spans, fx_rates, "effective_date", settings)
    historical_mrr = when(is_event_type(*CHURN_TYPES), 0).otherwise(
        _convert_to_gbp("monthly_recurring_revenue")
    )
    return aggregate_spans_by_month(
        spans_with_rates,
        {
            "mrr_static": zero_if_null("mrr"),
            "mrr_dated": zero_if_null(historical_mrr),
            "fx_difference": zero_if_null(historical_mrr - col("mrr")),
            "companies_affected": zero_if_null(
                (historical_mrr != col("mrr")).cast("long")
            ),
        },
    )


def _forward_fill_daily_quotes(quotes: DataFrame) -> DataFrame:
    """Forward-fill ``quote`` for every ``quoted_day`` from each currency's first quote to its last."""
    next_rate_date = lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    quote_spans = quotes.withColumn(
        "extra_days", zero_if_null(datediff(next_rate_date, "rate_date") - 1)
    )
    return quote_spans.withColumn(
        "age", explode(sequence(lit(0), "extra_days"))
    ).select(
        "currency",
        date_add("rate_date", "age").alias("quoted_day"),
        struct("rate_date", "gbp_rate").alias("quote"),
    )


def _convert_to_gbp(amount_col: str) -> Column:
    return F.round(col(amount_col) * col("gbp_rate"), 2)
