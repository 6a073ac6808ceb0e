"""Job entry points for each analysis. ``data_dir`` is either a source data directory or a built warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatwise.analytics import (
    activity,
    churn,
    exchange,
    owners,
    payments,
    retention,
    revenue,
    sketches,
    trials,
)
from seatwise.analytics.recognition import build_revenue_schedule
from seatwise.models.mrr import build_mrr_spans
from seatwise.models.staging import deduplicate_usage_with_prefilter
from seatwise.operators.skew import HotKeys
from seatwise.plans.stored import open_warehouse
from seatwise.results import with_float_amounts
from seatwise.session import new_run_dir
from seatwise.settings import DEFAULT_SETTINGS, Settings
from seatwise.sources.schemas import FX_RATES
from seatwise.sources.tables import Table


def mrr_movements(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the monthly opening-to-closing MRR bridge: new, reactivation, expansion, contraction and churn."""
    events = open_warehouse(spark, data_dir, settings).events
    return with_float_amounts(revenue.build_mrr_bridge(events, settings))


def mrr_by_segment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate month-end MRR by industry, region, size band and sales channel."""
    warehouse = open_warehouse(spark, data_dir, settings)
    return with_float_amounts(
        revenue.aggregate_mrr_by_segment(
            build_mrr_spans(warehouse.events, settings), warehouse.stg_customers
        )
    )


def plan_migrations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise migrations between plans and the MRR gained or lost by each type of migration."""
    return with_float_amounts(
        revenue.summarise_plan_changes(open_warehouse(spark, data_dir, settings).events)
    )


def dated_fx_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Convert subscription events to GBP at the exchange rate on each event date."""
    warehouse = open_warehouse(spark, data_dir, settings)
    return with_float_amounts(
        exchange.convert_events_at_historical_rates(
            warehouse.events, warehouse.raw(FX_RATES), settings
        )
    )


def dated_fx_mrr_monthly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute month-end MRR at point-in-time exchange rates and its difference from static-rate MRR."""
    warehouse = open_warehouse(spark, data_dir, settings)
    return with_float_amounts(
        exchange.compute_mrr_at_historical_rates(
            warehouse.events, warehouse.raw(FX_RATES), settings
        )
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute customer and revenue retention for each monthly cohort of new paying customers."""
    events = open_warehouse(spark, data_dir, settings).events
    return with_float_amounts(
        retention.compute_cohort_retention(build_mrr_spans(events, settings))
    )


def net_revenue_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute twelve-month net and gross revenue retention at each month-end."""
    events = open_warehouse(spark, data_dir, settings).events
    return with_float_amounts(
        retention.compute_revenue_retention(build_mrr_spans(events, settings))
    )


def subscription_spells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each company's continuous paying periods, for measuring churn and win-back across reactivations."""
    events = open_warehouse(spark, data_dir, settings).events
    return with_float_amounts(retention.find_paying_periods(events, settings))


def paid_survival_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the share of customers still subscribed after each month, by first paid plan."""
    return retention.estimate_survival_by_first_plan(
        open_warehouse(spark, data_dir, settings).accounts, settings
    )


def payment_recovery(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each streak of failed payments with its invoice amount, outcome and time to resolution."""
    return with_float_amounts(
        payments.find_failed_payment_streaks(
            open_warehouse(spark, data_dir, settings).events
        )
    )


def payment_delay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate cash collected and payment delays by month."""
    return with_float_amounts(
        payments.aggregate_collections_by_month(
            open_warehouse(spark, data_dir, settings).events
        )
    )


def deferred_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly billed, recognised and deferred revenue by billing period."""
    return with_float_amounts(
        build_revenue_schedule(
            open_warehouse(spark, data_dir, settings).events, settings
        )
    )


def lifecycle_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the monthly trial funnel: usage, activation, conversion, retention and expansion."""
    warehouse = open_warehouse(spark, data_dir, settings)
    funnel = trials.build_monthly_trial_funnel(
        warehouse.rpt_trial_activation, warehouse.accounts, warehouse.events
    )
    return with_float_amounts(funnel)


def conversion_by_activation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute trial conversion for every combination of activation, usage band, sales channel and ownership."""
    return trials.build_conversion_cube(
        open_warehouse(spark, data_dir, settings).rpt_trial_activation
    )


def activation_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well alternative activation thresholds predict trial conversion."""
    return trials.evaluate_activation_thresholds(
        open_warehouse(spark, data_dir).rpt_trial_activation
    )


def churn_by_engagement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate voluntary churn and cancellation notices by engagement band, to check whether the bands predict churn."""
    return churn.aggregate_churn_by_engagement_band(
        open_warehouse(spark, data_dir, settings).rpt_churn_signals
    )


def usage_before_churn(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the weekly usage trend over the 26 weeks before churn."""
    warehouse = open_warehouse(spark, data_dir, settings)
    return with_float_amounts(
        churn.aggregate_weekly_usage_before_churn(
            warehouse.events, warehouse.usage_rows, settings
        )
    )


def revenue_at_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate total, at-risk and expansion-ready MRR by customer-success owner."""
    health = open_warehouse(spark, data_dir, settings).rpt_customer_health
    return with_float_amounts(owners.summarise_owner_portfolios(health))


def expansion_shortlist(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top ten expansion candidates for each customer-success owner."""
    warehouse = open_warehouse(spark, data_dir, settings)
    shortlist = owners.get_top_expansion_accounts(
        warehouse.rpt_expansion_candidates, warehouse.stg_customers
    )
    return with_float_amounts(shortlist)


def renewals_due(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return accounts due for renewal in the next 90 days, with risk flags for prioritising outreach."""
    warehouse = open_warehouse(spark, data_dir, settings)
    return with_float_amounts(
        owners.get_upcoming_renewals(
            warehouse.rpt_customer_health, warehouse.events, settings
        )
    )


def usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage by academic period, category and subcategory, with subtotals."""
    warehouse = open_warehouse(spark, data_dir)
    usage_rows = warehouse.usage_rows
    usage = (
        usage_rows
        if warehouse.is_stored("fct_usage_events")
        else deduplicate_usage_with_prefilter(usage_rows)
    )
    return with_float_amounts(
        activity.aggregate_usage_rollup(
            usage, HotKeys.of(usage_rows, ["company_id"]), usage_rows.count()
        )
    )


def rolling_active_companies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count daily, weekly and monthly active companies for each day."""
    return activity.count_rolling_active_companies(
        open_warehouse(spark, data_dir, settings).usage_rows, settings
    )


def usage_against_billed_seats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join usage to the subscription in effect on the usage date to identify unbilled usage."""
    warehouse = open_warehouse(spark, data_dir, settings)
    return activity.aggregate_usage_by_billing_state(warehouse.usage, warehouse.events)


def approx_active_companies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sketch per month and category, then estimate active companies using only the stored sketches."""
    table = Table(
        spark, f"{output_dir or new_run_dir(spark, 'sketches')}/active_company_sketches"
    )
    table.replace(
        sketches.build_company_sketches(open_warehouse(spark, data_dir).usage_rows)
    )
    return sketches.estimate_active_companies(table.read())


def approx_credit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of credits per event, by month and category."""
    return sketches.estimate_credit_quantiles(open_warehouse(spark, data_dir).usage)


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that generate at least 1% of a month's usage traffic, including retries."""
    return sketches.find_heavy_hitters(open_warehouse(spark, data_dir).cleaned_usage)
