"""The four account reports: activation, churn signals, expansion and health.

Every join has at most one row per company on one side, and at most one row per company and day
on the other. Bands and thresholds are applied to unrounded ratios; only the output is rounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    struct,
    to_date,
    when,
)

from seatwise.functions.columns import is_true, alias_columns
from seatwise.functions.dates import days_between
from seatwise.functions.numbers import (
    assign_band,
    map_lookup,
    zero_if_null,
    safe_divide,
    round_double,
)
from seatwise.models.customers import is_live, months_subscribed, paid_period_end
from seatwise.models.lifecycle import (
    CHURN,
    CONVERSION,
    is_event_type,
    aggregate_milestones,
    get_trial_outcomes,
    count_upgrades,
)
from seatwise.models.usage import (
    aggregate_daily_usage,
    period_aggregates,
    aggregates_30d,
    aggregates_180d,
    aggregate_trailing_usage,
    compute_trial_engagement,
    aggregate_usage_30d,
    aggregate_usage_180d,
)
from seatwise.operators.skew import HotKeys
from seatwise.settings import DEFAULT_SETTINGS, Settings

_COMPANY_COLUMNS = ("company_id", "company_name", "industry", "sales_channel")


def build_trial_activation(
    customers: DataFrame,
    events: DataFrame,
    usage_rows: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return trial usage with activation and conversion flags for each customer that had a trial."""
    trials = compute_trial_engagement(
        get_trial_outcomes(events), usage_rows, hot=hot_keys
    )
    is_activated = (col("trial_active_days") >= settings.activation_min_days) & (
        col("trial_categories_touched") >= settings.activation_min_categories
    )
    return trials.join(customers, "company_id").select(
        "company_id",
        "sales_channel",
        "has_cs_owner",
        "trial_usage_events",
        "trial_credits",
        "trial_categories_touched",
        "trial_active_days",
        assign_band(col("trial_usage_events"), settings.trial_usage_bands).alias(
            "trial_usage_band"
        ),
        is_activated.alias("is_activated"),
        "ever_converted",
    )


def aggregate_post_conversion_usage(
    accounts: DataFrame,
    usage: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Count events and active days in each company's paid period (inclusive), omitting companies with none.

    If ``hot_keys`` is given, daily usage for non-skewed companies is aggregated and joined in one shuffle.
    """
    paid_periods = accounts.select("company_id", "first_paid_date", "churn_date")

    def aggregate_paid_usage(events: DataFrame) -> DataFrame:
        paid_days = (
            aggregate_daily_usage(events)
            .join(paid_periods, "company_id")
            .filter(_is_paid_day(settings))
        )
        return paid_days.groupBy("company_id").agg(
            F.sum("events").alias("events_post_conversion"),
            count("*").alias("active_days_post_conversion"),
        )

    if hot_keys is None:
        return aggregate_paid_usage(usage)
    totals = aggregate_paid_usage(
        usage.filter(~hot_keys.is_hot()).repartition("company_id")
    )
    return (
        totals.unionByName(aggregate_paid_usage(usage.filter(hot_keys.is_hot())))
        if hot_keys.found
        else totals
    )


def with_cancellation_notice(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Add a voluntary churn flag, the latest cancellation notice date up to churn, and the notice period in days."""
    # The set size is bounded by the date range, and partial aggregation leaves one row per company and task to shuffle.
    notices = events.filter(is_event_type("cancellation_scheduled")).groupBy(
        "company_id"
    )
    notice_dates = notices.agg(collect_set(to_date("created_at")).alias("notice_days"))
    dates_up_to_churn = F.filter(
        "notice_days", lambda day: day <= coalesce("churn_date", day)
    )
    with_notice = accounts.join(notice_dates, "company_id", "left").withColumn(
        "cancellation_scheduled_date", array_max(dates_up_to_churn)
    )
    is_voluntary = col("churn_type") == "voluntary_churn"
    return with_notice.drop("notice_days").withColumns(
        {
            "is_voluntary_churn": is_true(col("has_churned") & is_voluntary),
            "days_cancellation_to_churn": when(
                is_voluntary, days_between("cancellation_scheduled_date", "churn_date")
            ),
        }
    )


def build_churn_signals(
    accounts: DataFrame,
    events: DataFrame,
    usage: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return paid-period engagement, churn status and notice period for each converted company."""
    converted_accounts = accounts.filter("ever_converted")
    joined = with_cancellation_notice(converted_accounts, events).join(
        aggregate_post_conversion_usage(converted_accounts, usage, settings, hot_keys),
        "company_id",
        "left",
    )
    return joined.select(
        "company_id",
        "first_paid_date",
        months_subscribed(settings).alias("months_subscribed"),
        *_zero_filled("events_post_conversion", "active_days_post_conversion"),
        *_engagement_signals(settings),
        "has_churned",
        "churn_type",
        "is_voluntary_churn",
        "churn_date",
        "cancellation_scheduled_date",
        "days_cancellation_to_churn",
    )


def plan_seat_cap(plan_column: str, settings: Settings) -> Column:
    """Look up the seat cap for the plan in ``plan_column``; null if the plan has no cap."""
    return map_lookup(plan_column, settings.plan_seat_caps).cast("long")


def build_expansion_candidates(
    accounts: DataFrame,
    events: DataFrame,
    usage: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Flag live paying companies that are near their seat cap, are recently active and have never upgraded."""
    joined = (
        accounts.filter(col("ever_converted") & is_live())
        .join(aggregate_usage_30d(usage, settings.as_of), "company_id", "left")
        .join(count_upgrades(events), "company_id", "left")
    )
    return joined.select(
        *_COMPANY_COLUMNS,
        "current_plan_name",
        "current_billing_period",
        "current_seat_count",
        plan_seat_cap("current_plan_name", settings).alias("plan_seat_cap"),
        "current_mrr",
        *_expansion_signals(settings),
    )


def build_customer_health(
    accounts: DataFrame,
    events: DataFrame,
    usage: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return recency, engagement, payment-risk and expansion flags for each live company, paying or not.

    The paid period and both trailing windows are aggregated in a single pass over usage.
    """
    paid_periods = aggregate_milestones(events, CONVERSION, CHURN).select(
        "company_id", "conversion.*", "churn.*"
    )
    aggregates = {
        **period_aggregates("post_conversion", _is_paid_day(settings)),
        **aggregates_30d(settings.as_of),
        **aggregates_180d(settings.as_of),
    }
    usage_totals = (
        aggregate_daily_usage(usage)
        .join(paid_periods, "company_id", "left")
        .groupBy("company_id")
        .agg(*alias_columns(aggregates))
    )
    joined = accounts.join(usage_totals, "company_id", "left").join(
        count_upgrades(events), "company_id", "left"
    )
    converted_only_columns = {
        "signals": when(col("ever_converted"), struct(*_engagement_signals(settings))),
        "expansion": when(col("ever_converted"), struct(*_expansion_signals(settings))),
    }
    return _build_health_report(joined.withColumns(converted_only_columns), settings)


def build_customer_health_from_reports(
    accounts: DataFrame,
    usage: DataFrame,
    churn_signals: DataFrame,
    expansion: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Like ``build_customer_health``, but reuse the churn and expansion reports so only recent usage is read."""
    joined = accounts.join(
        aggregate_usage_180d(usage, settings.as_of), "company_id", "left"
    )
    for name, report in (("signals", churn_signals), ("expansion", expansion)):
        joined = joined.join(
            report.select("company_id", struct("*").alias(name)), "company_id", "left"
        )
    return _build_health_report(joined, settings)


def compute_recent_activity(
    accounts: DataFrame, usage: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the recency and seat utilisation columns of ``build_customer_health`` from only 180 days of usage."""
    joined = accounts.filter(is_live()).join(
        aggregate_trailing_usage(usage, settings.as_of), "company_id", "left"
    )
    utilisation_30d = when(
        col("ever_converted"), _seat_utilisation("max_concurrent_users_30d")
    )
    return joined.select(
        "company_id",
        *_recency_signals(settings),
        utilisation_30d.alias("seat_utilisation_30d"),
    )


def _recency_signals(settings: Settings) -> list[Column]:
    inactive_days = days_between("last_usage_at", lit(settings.as_of))
    return [
        col("last_usage_at"),
        inactive_days.alias("days_since_last_usage"),
        _seat_utilisation("max_concurrent_users_180d").alias(
            "peak_user_utilisation_180d"
        ),
        (~is_true(inactive_days <= settings.silent_after_days)).alias(
            "flag_no_recent_engagement"
        ),
    ]


def _build_health_report(accounts: DataFrame, settings: Settings) -> DataFrame:
    """Build the health report from accounts with 180-day totals and the ``signals`` and ``expansion`` structs."""
    lowest_band = settings.engagement_bands.labels[0]
    return accounts.filter(is_live()).select(
        *_COMPANY_COLUMNS,
        "subscription_status",
        "current_plan_name",
        "current_seat_count",
        "current_mrr",
        "current_billing_period",
        "customer_success_owner",
        *_zero_filled("events_180d", "credits_180d"),
        *_recency_signals(settings),
        "signals.events_per_month",
        "signals.engagement_band",
        (col("signals.engagement_band") == lowest_band).alias(
            "flag_low_sustained_engagement"
        ),
        (col("subscription_status") == "past_due").alias("flag_past_due"),
        "expansion.seat_utilisation_30d",
        "expansion.events_30d",
        "expansion.active_days_30d",
        is_true("expansion.flag_expansion_ready").alias("flag_expansion_ready"),
    )


def _is_paid_day(settings: Settings) -> Column:
    return col("usage_date").between(col("first_paid_date"), paid_period_end(settings))


def _engagement_signals(settings: Settings) -> list[Column]:
    events_per_month = zero_if_null("events_post_conversion") / months_subscribed(
        settings
    )
    return alias_columns(
        {
            "events_per_month": round_double(events_per_month, 2),
            "engagement_band": assign_band(events_per_month, settings.engagement_bands),
        }
    )


def _expansion_signals(settings: Settings) -> list[Column]:
    capacity_utilisation = safe_divide(
        "current_seat_count", plan_seat_cap("current_plan_name", settings)
    )
    is_ready = (
        (capacity_utilisation >= settings.expansion_min_capacity)
        & (zero_if_null("events_30d") >= settings.expansion_min_events)
        & (zero_if_null("active_days_30d") >= settings.expansion_min_active_days)
        & (zero_if_null("previous_upgrades") == 0)
    )
    return [
        round_double(capacity_utilisation, 3).alias("plan_capacity_utilisation"),
        *_zero_filled(
            "events_30d", "active_days_30d", "credits_30d", "max_concurrent_users_30d"
        ),
        _seat_utilisation("max_concurrent_users_30d").alias("seat_utilisation_30d"),
        *_zero_filled("previous_upgrades"),
        is_true(is_ready).alias("flag_expansion_ready"),
    ]


def _seat_utilisation(peak_users_column: str) -> Column:
    return round_double(
        safe_divide(zero_if_null(peak_users_column), "current_seat_count"), 3
    )


def _zero_filled(*column_names: str) -> list[Column]:
    return [zero_if_null(name).alias(name) for name in column_names]
