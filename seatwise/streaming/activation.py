"""Trial activation detection from the usage and subscription event streams."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    to_date,
    when,
)

from seatwise.functions.dates import month_number, month_number_of, month_start
from seatwise.functions.numbers import map_lookup
from seatwise.models.lifecycle import TRIAL, is_event_type
from seatwise.models.staging import clean_subscription_events, clean_usage
from seatwise.models.usage import is_within_trial
from seatwise.operators.joins import union_all
from seatwise.operators.picks import get_earliest_per_key
from seatwise.session import checkpoint
from seatwise.settings import DEFAULT_SETTINGS, Settings
from seatwise.sources.schemas import SUBSCRIPTION_EVENTS, USAGE
from seatwise.sources.tables import KeyedTable, Table
from seatwise.streaming.base import StreamJob

_TRIAL_COLUMNS = (
    "company_id",
    "trial_started_at",
    "subscription_event_id",
    "trial_end_date",
)


def with_activation_time(
    trials: DataFrame, first_uses: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``activated_at``, the time the trial met both the distinct-day and distinct-category thresholds.

    ``first_uses`` only needs the earliest ``usage_at`` per company, day and ``usage_category``, which
    bounds the row count per company regardless of usage volume.
    """
    thresholds = {
        "day": settings.activation_min_days,
        "category": settings.activation_min_categories,
    }
    trial_usage = first_uses.join(trials, "company_id").filter(is_within_trial())
    first_seen = (
        trial_usage.withColumns(
            {
                "day": to_date("usage_at").cast("string"),
                "category": col("usage_category"),
            }
        )
        .unpivot(["company_id", "usage_at"], list(thresholds), "threshold", "value")
        .filter(isnotnull("value"))
        .repartition("company_id")
        .groupBy("company_id", "threshold", "value")
        .agg(F.min("usage_at").alias("usage_at"))
    )
    row_num = row_number().over(
        Window.partitionBy("company_id", "threshold").orderBy("usage_at")
    )
    crossings = first_seen.withColumn("reached", row_num).filter(
        col("reached") == map_lookup("threshold", thresholds)
    )
    activations = crossings.groupBy("company_id").agg(
        when(count("*") == len(thresholds), F.max("usage_at")).alias("activated_at")
    )
    return trials.join(activations, "company_id", "left")


class TrialActivationStream(StreamJob):
    """Track the activation time of each company's trial.

    Usage can arrive before its trial event, and an earlier trial can arrive late, so the first use
    per company, day and category is retained. Each micro-batch recomputes only the trials that it
    contains or adds usage to, and reads only the month partitions those trials overlap.
    """

    name = "trial_activation"
    sources = (USAGE, SUBSCRIPTION_EVENTS)
    fixed_settings = ("activation_min_days", "activation_min_categories")

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        super().__init__(spark, output_dir, settings)
        self.first_uses = Table(
            spark, f"{self.folder}/first_uses", partition_by="usage_month"
        )
        self.trials = KeyedTable(spark, f"{self.folder}/trials", ["company_id"])

    def transform(self, raw_usage: DataFrame, events: DataFrame) -> DataFrame:
        usage = (
            clean_usage(raw_usage)
            .filter(isnotnull("usage_at"))
            .select("company_id", "usage_at", "usage_category")
        )
        trial_events = clean_subscription_events(events, self.settings).filter(
            is_event_type(*TRIAL.event_types)
        )
        trials = trial_events.withColumnRenamed(
            "created_at", "trial_started_at"
        ).select(*_TRIAL_COLUMNS)
        return union_all([usage, trials]).filter(isnotnull("company_id"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.trials.is_replay(batch_id):
            return
        new_usage = self._record_first_uses(
            batch_df.filter(isnotnull("usage_at")), batch_id
        )
        candidates = self._first_trials(batch_df.filter(isnull("usage_at")))
        if self.trials.exists:
            incoming = union_all([new_usage, candidates.select("company_id")])
            existing_trials = self.trials.rows_for(incoming).join(
                incoming, "company_id"
            )
            stale_trials = existing_trials.filter(
                isnull("usage_at") | is_within_trial()
            )
            candidates = self._first_trials(union_all([candidates, stale_trials]))
        affected_trials = checkpoint(candidates)
        relevant_usage = self.first_uses.read(self._months_covered_by(affected_trials))
        self.trials.upsert(
            with_activation_time(affected_trials, relevant_usage, self.settings),
            batch_id,
        )

    def read(self) -> DataFrame:
        activated = self.trials.read().filter(isnotnull("activated_at"))
        return activated.select(
            "company_id",
            "trial_started_at",
            "activated_at",
            datediff("activated_at", "trial_started_at")
            .cast("long")
            .alias("trial_day"),
        )

    def _record_first_uses(self, usage: DataFrame, batch_id: int) -> DataFrame:
        if not self.first_uses.is_replay(batch_id):
            self.first_uses.compact()
            grouped = usage.groupBy(
                "company_id", to_date("usage_at").alias("usage_date"), "usage_category"
            )
            first_uses = grouped.agg(F.min("usage_at").alias("usage_at")).drop(
                "usage_date"
            )
            self.first_uses.append(
                first_uses.withColumn("usage_month", month_start("usage_at")), batch_id
            )
        return self.first_uses.read_folders(self.first_uses.commit_of(batch_id).added)

    @staticmethod
    def _first_trials(trials: DataFrame) -> DataFrame:
        order_by = ["trial_started_at", "subscription_event_id"]
        return get_earliest_per_key(
            trials.select(*_TRIAL_COLUMNS), ["company_id"], order_by
        )

    def _months_covered_by(self, trials: DataFrame) -> set[str]:
        """Return the existing usage month partitions that overlap any of ``trials``."""
        partitions = {
            month_number_of(date.fromisoformat(month)): month
            for month in self.first_uses.partitions()
        }
        first_month = greatest(
            month_number("trial_started_at"), lit(min(partitions, default=1))
        )
        last_month = least(
            month_number("trial_end_date"), lit(max(partitions, default=0))
        )
        overlapping = trials.dropna(
            subset=["trial_started_at", "trial_end_date"]
        ).filter(first_month <= last_month)
        month_numbers = (
            overlapping.select(explode(sequence(first_month, last_month)))
            .distinct()
            .collect()
        )
        return {
            partitions[number] for (number,) in month_numbers if number in partitions
        }
