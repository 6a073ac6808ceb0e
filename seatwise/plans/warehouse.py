"""Compose the models into a warehouse over one set of sources."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from functools import cache, wraps

from pyspark.sql import DataFrame, SparkSession

from seatwise.models import customers, lifecycle, mrr, reports, staging, usage
from seatwise.operators.skew import HotKeys
from seatwise.plans.relations import RELATIONS
from seatwise.session import checkpoint
from seatwise.settings import DEFAULT_SETTINGS, Settings
from seatwise.sources.parquet import read_parquet
from seatwise.sources.schemas import CUSTOMERS, SUBSCRIPTION_EVENTS, USAGE, Source

# Temp view names are session-scoped, and two warehouses may publish concurrently.
_PUBLISH_LOCK = threading.Lock()


def _locked_cached_property(define: Callable) -> property:
    """Create a thread-safe ``cached_property``, so concurrent build threads share one plan and its scans."""

    @wraps(define)
    def getter(self: Warehouse):
        with self._defining:
            if define not in self._defined:
                self._defined[define] = define(self)
            return self._defined[define]

    return property(getter)


class Warehouse:
    """Exposes every relation as a DataFrame, defined lazily on first access.

    A source is opened only when a relation needs it. Once a mart has been materialized and passed to
    ``use_stored``, relations defined afterwards read it from storage instead of recomputing it.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_source: Callable[[Source], DataFrame],
        settings: Settings = DEFAULT_SETTINGS,
    ):
        self.spark = spark
        self.settings = settings
        self.raw = cache(read_source)
        self._stored: dict[str, DataFrame] = {}
        self._shared_accounts: DataFrame | None = None
        self._defined: dict[Callable, object] = {}
        self._defining = threading.RLock()

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> Warehouse:
        """Create a warehouse from the Parquet sources in ``data_dir``."""
        return cls(
            spark, lambda source: read_parquet(spark, data_dir, source), settings
        )

    @classmethod
    def from_frames(
        cls, source_dfs: Mapping[str, DataFrame], settings: Settings = DEFAULT_SETTINGS
    ) -> Warehouse:
        """Create a warehouse from raw DataFrames keyed by source name."""
        spark = next(iter(source_dfs.values())).sparkSession
        return cls(spark, lambda source: source_dfs[source.name], settings)

    def __getitem__(self, name: str) -> DataFrame:
        """Return the published relation with the given name."""
        return self._stored_or(name, RELATIONS[name].name)

    def use_stored(self, mart: str, df: DataFrame) -> None:
        """Use ``df``, read back from storage, for subsequent lookups of this mart."""
        self._stored[mart] = df

    def is_stored(self, mart: str) -> bool:
        """Return whether this mart is read from storage."""
        return mart in self._stored

    def publish(self, name: str) -> DataFrame:
        """Register a relation as a Spark SQL temp view under its own name, and return the view."""
        df = self[name]
        with _PUBLISH_LOCK:
            df.createOrReplaceTempView(name)
            return self.spark.table(name)

    def _stored_or(self, mart: str, fallback_attr: str) -> DataFrame:
        return (
            self._stored[mart] if mart in self._stored else getattr(self, fallback_attr)
        )

    # Report inputs: the materialized mart if available, otherwise the cheapest plan with the required data.

    @property
    def accounts(self) -> DataFrame:
        """One row per customer, with its lifecycle and current MRR."""
        return self._stored_or("dim_customers", "_accounts")

    @property
    def events(self) -> DataFrame:
        """Cleaned subscription events."""
        return self._stored_or("fct_subscription_events", "stg_subscription_events")

    @property
    def usage(self) -> DataFrame:
        """Deduplicated usage events, with day and month columns."""
        return self._stored_or("fct_usage_events", "_distinct_usage")

    @property
    def usage_rows(self) -> DataFrame:
        """Cleaned usage rows that may still include duplicates from retries."""
        return self._stored_or("fct_usage_events", "cleaned_usage")

    @_locked_cached_property
    def busy_companies(self) -> HotKeys:
        """Hot company keys whose usage must be spread across tasks to avoid skew; computed once for all joins."""
        return HotKeys.of(self.raw(USAGE), ["company_id"])

    @_locked_cached_property
    def _much_repeated_events(self) -> HotKeys:
        return self.busy_companies.narrowed(self.cleaned_usage, staging.USAGE_EVENT_KEY)

    def share_accounts(self) -> None:
        """Eagerly checkpoint ``accounts`` so that multiple downstream queries can reuse it."""
        if not self.is_stored("dim_customers"):
            self._shared_accounts = checkpoint(self._accounts)

    @property
    def _accounts(self) -> DataFrame:
        return (
            self._derived_accounts
            if self._shared_accounts is None
            else self._shared_accounts
        )

    @_locked_cached_property
    def _derived_accounts(self) -> DataFrame:
        return customers.accounts(self.stg_customers, self.stg_subscription_events)

    @_locked_cached_property
    def cleaned_usage(self) -> DataFrame:
        """All cleaned usage rows: the staging relation before duplicates are flagged."""
        return staging.clean_usage(self.raw(USAGE))

    @_locked_cached_property
    def _distinct_usage(self) -> DataFrame:
        return usage.with_usage_calendar(staging.deduplicate_usage(self.cleaned_usage))

    # Staging

    @_locked_cached_property
    def stg_customers(self) -> DataFrame:
        return staging.clean_customers(self.raw(CUSTOMERS))

    @_locked_cached_property
    def stg_subscription_events(self) -> DataFrame:
        return staging.clean_subscription_events(
            self.raw(SUBSCRIPTION_EVENTS), self.settings
        )

    @_locked_cached_property
    def stg_usage_events(self) -> DataFrame:
        return staging.flag_duplicate_usage(
            self.cleaned_usage, self._much_repeated_events
        )

    # Intermediate

    @_locked_cached_property
    def int_trial_periods(self) -> DataFrame:
        return lifecycle.get_trial_periods(self.stg_subscription_events)

    @_locked_cached_property
    def int_trial_usage(self) -> DataFrame:
        return usage.aggregate_trial_usage(
            self.int_trial_periods, self.cleaned_usage, self.busy_companies
        )

    @_locked_cached_property
    def int_conversions(self) -> DataFrame:
        return lifecycle.get_first_conversions(self.stg_subscription_events)

    @_locked_cached_property
    def int_churns(self) -> DataFrame:
        return lifecycle.get_latest_churns(self.stg_subscription_events)

    @_locked_cached_property
    def int_mrr_change_events(self) -> DataFrame:
        return mrr.build_mrr_change_log(self.stg_subscription_events)

    @_locked_cached_property
    def int_latest_mrr(self) -> DataFrame:
        return lifecycle.get_last_bills(self.stg_subscription_events).drop(
            "subscription_event_id"
        )

    # Marts

    @_locked_cached_property
    def dim_customers(self) -> DataFrame:
        return customers.build_customer_dimension(self._accounts, self.int_trial_usage)

    @_locked_cached_property
    def fct_subscription_events(self) -> DataFrame:
        return lifecycle.build_subscription_event_fact(self.stg_subscription_events)

    @_locked_cached_property
    def fct_usage_events(self) -> DataFrame:
        return usage.build_usage_fact(
            self.cleaned_usage,
            self.stg_subscription_events,
            self.busy_companies,
            self._much_repeated_events,
        )

    @_locked_cached_property
    def fct_mrr_monthly(self) -> DataFrame:
        return mrr.aggregate_monthly_mrr(
            mrr.build_mrr_spans(self.stg_subscription_events, self.settings)
        )

    @_locked_cached_property
    def rpt_trial_activation(self) -> DataFrame:
        return reports.build_trial_activation(
            self.stg_customers,
            self.stg_subscription_events,
            self.usage_rows,
            self.settings,
            self.busy_companies,
        )

    @_locked_cached_property
    def rpt_churn_signals(self) -> DataFrame:
        hot_keys = self.busy_companies if self.is_stored("fct_usage_events") else None
        return reports.build_churn_signals(
            self.accounts, self.events, self.usage, self.settings, hot_keys
        )

    @_locked_cached_property
    def rpt_expansion_candidates(self) -> DataFrame:
        return reports.build_expansion_candidates(
            self.accounts, self.events, self.usage, self.settings
        )

    @_locked_cached_property
    def rpt_customer_health(self) -> DataFrame:
        signals_df = self._stored.get("rpt_churn_signals")
        expansion_df = self._stored.get("rpt_expansion_candidates")
        if signals_df is None or expansion_df is None:
            return reports.build_customer_health(
                self.accounts, self.events, self.usage, self.settings
            )
        return reports.build_customer_health_from_reports(
            self.accounts, self.usage, signals_df, expansion_df, self.settings
        )
