"""Data quality checks, audits and reconciliations over ``data_dir`` (source directory or built warehouse).

Each ``check_*`` job returns its violations, so an empty result means the check passed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from seatwise.models.staging import STANDARDIZATION_RULES
from seatwise.models.usage import (
    UNPAID_ACCESS_FLAG,
    get_unconverted_trials,
    get_unpaid_usage,
)
from seatwise.operators.joins import salted_lookup_join, union_all
from seatwise.plans.relations import MART_BY_SOURCE, STAGING_BY_SOURCE
from seatwise.plans.stored import open_warehouse
from seatwise.quality import audits, profile, reconcile, suite
from seatwise.quality.quarantine import Quarantine
from seatwise.results import with_float_amounts
from seatwise.session import new_run_dir
from seatwise.settings import DEFAULT_SETTINGS, Settings
from seatwise.sources.schemas import EXTRACTS, Source


def quality_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Run all 35 checks and write one result row per check.

    With ``strict``, a failed error-level check raises ``ChecksFailedError`` after the report is written.
    """
    report = suite.check_warehouse(open_warehouse(spark, data_dir, settings))
    report_df = report.store(spark, output_dir or new_run_dir(spark, "quality_report"))
    if strict:
        report.raise_on_failure()
    return report_df


def check_unique(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return duplicate keys in the staging relations and marts."""
    return suite.list_violations(
        open_warehouse(spark, data_dir, settings), suite.Unique
    )


def check_not_null(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return staging and mart rows with a null in a required column."""
    return suite.list_violations(
        open_warehouse(spark, data_dir, settings), suite.NotNull
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category values that are not in the accepted list after cleaning."""
    return suite.list_violations(open_warehouse(spark, data_dir), suite.AcceptedValues)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscription and usage rows whose company is missing from the customer snapshot."""
    return suite.list_violations(open_warehouse(spark, data_dir), suite.KnownCompany)


def check_post_trial_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post-trial usage events from companies that never paid."""
    warehouse = open_warehouse(spark, data_dir)
    if warehouse.is_stored("fct_usage_events"):
        flagged = warehouse.usage.filter(UNPAID_ACCESS_FLAG)
        unpaid = salted_lookup_join(
            flagged,
            warehouse.int_trial_periods,
            "company_id",
            "left",
            spread_by="usage_id",
        )
    else:
        unpaid = get_unpaid_usage(
            warehouse.cleaned_usage, get_unconverted_trials(warehouse.events)
        )
    return with_float_amounts(
        unpaid.select(
            "usage_id",
            "company_id",
            "usage_at",
            "credit_amount",
            "usage_category",
            "trial_end_date",
        )
    )


def check_single_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies billed in more than one currency."""
    violations = suite.list_violations(
        open_warehouse(spark, data_dir), suite.SingleCurrency
    )
    return violations.select("company_id", "currencies")


def check_lifecycle_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscription events that are invalid lifecycle transitions, such as a renewal after a churn."""
    return audits.find_lifecycle_order_violations(
        open_warehouse(spark, data_dir).events
    )


def quarantine_invalid_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each source's valid and invalid rows separately, and return the quarantined ids with reasons."""
    quarantine = Quarantine(spark, output_dir or new_run_dir(spark, "quarantine"))
    return quarantine.screen(open_warehouse(spark, data_dir)).summary()


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null, blank, padded and distinct values of every raw column."""
    warehouse = open_warehouse(spark, data_dir)
    return _union_source_reports(
        lambda source: profile.profile_columns(warehouse.raw(source))
    )


def duplicate_usage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the retained row and the dropped duplicates for each duplicated usage event."""
    return with_float_amounts(
        audits.find_duplicate_usage_groups(
            open_warehouse(spark, data_dir).cleaned_usage
        )
    )


def duplicate_usage_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each usage id dropped by deduplication to the id retained in the usage fact table."""
    return audits.find_dropped_usage_ids(open_warehouse(spark, data_dir).cleaned_usage)


def headline_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row of KPIs: customers, revenue, conversion, activation and voluntary churners."""
    warehouse = open_warehouse(spark, data_dir, settings)
    marts = (
        warehouse.fct_mrr_monthly,
        warehouse.rpt_trial_activation,
        warehouse.rpt_churn_signals,
    )
    return with_float_amounts(reconcile.compute_headline_metrics(*marts, settings))


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source's row count with its staging relation and mart."""
    warehouse = open_warehouse(spark, data_dir)

    def reconcile_source(source: Source) -> DataFrame:
        staged = warehouse[STAGING_BY_SOURCE[source.name]]
        mart = warehouse[MART_BY_SOURCE[source.name]]
        return reconcile.row_count_balance(warehouse.raw(source), staged, mart)

    return _union_source_reports(reconcile_source)


def reconcile_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw variants and row counts for each standardized category value."""
    warehouse = open_warehouse(spark, data_dir)

    def profile_variants(source: Source) -> DataFrame:
        return profile.profile_category_variants(
            warehouse.raw(source), STANDARDIZATION_RULES[source.name]
        )

    return _union_source_reports(profile_variants)


def reconcile_trial_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies whose trial usage differs between the customer dimension and the activation report."""
    warehouse = open_warehouse(spark, data_dir)
    diffs = reconcile.find_trial_window_discrepancies(
        warehouse.int_trial_periods, warehouse.stg_customers, warehouse.usage_rows
    )
    return with_float_amounts(diffs)


def reconcile_reactivations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List companies that returned after churning, flagging whether a matching reactivation event exists."""
    warehouse = open_warehouse(spark, data_dir, settings)
    return with_float_amounts(
        reconcile.find_returning_customers(warehouse.accounts, warehouse.events)
    )


def reconcile_mrr(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return companies whose current MRR differs from their MRR at the last month-end."""
    warehouse = open_warehouse(spark, data_dir, settings)
    return with_float_amounts(
        reconcile.find_mrr_discrepancies(warehouse.accounts, warehouse.events, settings)
    )


def reconcile_currency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile GBP invoice totals and closing MRR with the amounts billed in each currency."""
    events = open_warehouse(spark, data_dir, settings).fct_subscription_events
    return with_float_amounts(reconcile.aggregate_by_currency(events, settings))


def reconcile_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose snapshot status conflicts with their subscription events."""
    warehouse = open_warehouse(spark, data_dir)
    return reconcile.find_status_conflicts(warehouse.stg_customers, warehouse.events)


def _union_source_reports(report_fn: Callable[[Source], DataFrame]) -> DataFrame:
    return union_all(
        report_fn(source).select(lit(source.name).alias("source_name"), "*")
        for source in EXTRACTS
    )
