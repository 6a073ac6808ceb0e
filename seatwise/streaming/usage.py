"""Streaming jobs that consume usage events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    to_date,
    when,
)

from seatwise.functions.columns import is_true
from seatwise.functions.dates import days_between, month_start
from seatwise.functions.numbers import zero_if_null
from seatwise.incremental.usage import DeduplicatedUsageTable
from seatwise.models.staging import USAGE_EVENT_KEY, clean_usage
from seatwise.models.usage import (
    is_after_trial,
    get_unconverted_trials,
    filter_usage_in_periods,
)
from seatwise.operators.joins import prefilter_by_keys, union_all
from seatwise.session import checkpoint
from seatwise.settings import DEFAULT_SETTINGS, Settings
from seatwise.sources.schemas import USAGE
from seatwise.sources.tables import KeyedTable, Table
from seatwise.streaming.base import (
    RunningAggregate,
    StreamJob,
    upsert_running_aggregates,
)


class UsageDedupState:
    """Stores processed usage events so that retries are deduplicated however late they arrive."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, partition_by="usage_month")

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Record and return the distinct events in a batch that have not been seen before.

        Idempotent: replaying a batch returns the same result.
        """
        if not self.table.is_replay(batch_id):
            self.table.compact()
            self.table.append(
                self._unseen(
                    batch_df.withColumn("usage_month", month_start("usage_at"))
                ),
                batch_id,
            )
        return self.table.read_folders(self.table.commit_of(batch_id).added)

    def _unseen(self, df: DataFrame) -> DataFrame:
        row_counts = self.table.count_by_partition(df) if self.table.exists else {}
        overlap = self.table.partitions() & row_counts.keys()
        if not overlap:
            return df.distinct()

        candidates = df.filter(self.table.belongs_in(overlap))
        candidate_count = sum(row_counts[month] for month in overlap)
        seen = prefilter_by_keys(
            self.table.read(overlap), candidates, USAGE_EVENT_KEY, candidate_count
        )
        combined = union_all(
            [df, seen.select(*USAGE_EVENT_KEY, lit(True).alias("was_seen"))]
        )
        agg_exprs = [
            F.max(name).alias(name)
            for name in combined.columns
            if name not in USAGE_EVENT_KEY
        ]
        return (
            combined.groupBy(*USAGE_EVENT_KEY)
            .agg(*agg_exprs)
            .filter(isnull("was_seen"))
            .select(*df.columns)
        )


def _usage_aggregates() -> dict[str, RunningAggregate]:
    return {
        "events": (F.sum, lit(1)),
        "credits": (F.sum, zero_if_null("credit_amount")),
    }


class DistinctUsageStream(StreamJob):
    """Deduplicates usage events, keeping the original row even if it arrives after its retry."""

    name = "distinct_usage"
    sources = (USAGE,)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        super().__init__(spark, output_dir, settings)
        self.events = DeduplicatedUsageTable(spark, f"{self.folder}/events")

    def transform(self, usage: DataFrame) -> DataFrame:
        return clean_usage(usage)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.events.apply(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.events.read()


class DailyUsageStream(StreamJob):
    """Aggregates deduplicated usage into event counts, credits and peak users per day and category."""

    name = "daily_usage"
    sources = (USAGE,)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        super().__init__(spark, output_dir, settings)
        self.seen = UsageDedupState(spark, f"{self.folder}/seen_events")
        self.totals = KeyedTable(
            spark, f"{self.folder}/totals", ["usage_date", "usage_category"]
        )

    def transform(self, usage: DataFrame) -> DataFrame:
        return clean_usage(usage).filter(isnotnull("usage_at")).select(*USAGE_EVENT_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events = self.seen.admit(batch_df, batch_id).withColumn(
            "usage_date", to_date("usage_at")
        )
        aggregates = {
            **_usage_aggregates(),
            "peak_users": (F.max, "user_count_in_event"),
        }
        upsert_running_aggregates(self.totals, new_events, aggregates, batch_id)

    def read(self) -> DataFrame:
        return self.totals.read()


class UnpaidAccessStream(StreamJob):
    """Maintains one alert per company with usage after the end of an unconverted trial.

    Trials and conversions are snapshotted from the cleaned ``events`` log when the job is created.
    """

    name = "unpaid_access"
    sources = (USAGE,)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        events: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        super().__init__(spark, output_dir, settings)
        self.lapsed_trials = checkpoint(get_unconverted_trials(events))
        self.seen = UsageDedupState(spark, f"{self.folder}/seen_events")
        self.alerts = KeyedTable(spark, f"{self.folder}/alerts", ["company_id"])

    def transform(self, usage: DataFrame) -> DataFrame:
        return clean_usage(usage).select(*USAGE_EVENT_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        unpaid_usage = checkpoint(
            filter_usage_in_periods(batch_df, self.lapsed_trials, is_after_trial())
        )
        aggregates = {
            "trial_end_date": (F.max, "trial_end_date"),
            **_usage_aggregates(),
            "first_usage_at": (F.min, "usage_at"),
            "last_usage_at": (F.max, "usage_at"),
        }
        upsert_running_aggregates(
            self.alerts, self.seen.admit(unpaid_usage, batch_id), aggregates, batch_id
        )

    def read(self) -> DataFrame:
        """Return the alerts, excluding companies that converted after their alert was raised."""
        return self.alerts.read().join(self.lapsed_trials, "company_id", "left_semi")


class SilentAccountsStream(StreamJob):
    """Detects usage gaps longer than ``silent_after_days``.

    The state per company is its set of active dates, so it grows by at most one entry per day. Each
    state change overwrites the company's gaps, so late-arriving usage can shorten or remove them.
    """

    name = "silent_accounts"
    sources = (USAGE,)
    fixed_settings = ("silent_after_days",)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        super().__init__(spark, output_dir, settings)
        self.silences = KeyedTable(spark, f"{self.folder}/silences", ["company_id"])

    def transform(self, usage: DataFrame) -> DataFrame:
        valid_usage = usage.filter(
            isnotnull("company_id") & isnotnull("usage_datetime")
        )
        active_days = sort_array(collect_set(to_date("usage_datetime")))
        activity = valid_usage.groupBy("company_id").agg(active_days.alias("days"))

        def build_gap(day: Column, index: Column) -> Column:
            return struct(
                day.alias("last_active_date"),
                get("days", index + 1).alias("returned_date"),
            )

        def is_long_or_open(gap: Column) -> Column:
            return ~is_true(
                days_between(gap.last_active_date, gap.returned_date)
                <= self.settings.silent_after_days
            )

        return activity.select(
            "company_id",
            F.filter(F.transform("days", build_gap), is_long_or_open).alias("silences"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.silences.upsert(batch_df)

    def read(self) -> DataFrame:
        """Return the usage gaps at the ``as_of`` date. Gaps still open then have a null ``returned_date``."""
        as_of = lit(self.settings.as_of)
        returned_date = when(col("returned_date") <= as_of, col("returned_date"))
        silent_days = days_between("last_active_date", coalesce(returned_date, as_of))
        gaps = self.silences.read().select("company_id", inline("silences"))
        return gaps.filter(silent_days > self.settings.silent_after_days).withColumns(
            {"returned_date": returned_date, "silent_days": silent_days}
        )
