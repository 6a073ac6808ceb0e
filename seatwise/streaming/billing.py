"""Streaming jobs that consume subscription events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull, to_date, unix_date

from seatwise.functions.columns import is_true
from seatwise.functions.dates import start_of_day
from seatwise.models.lifecycle import is_event_type, get_last_bills
from seatwise.models.staging import clean_subscription_events
from seatwise.operators.joins import salted_lookup_join, union_all
from seatwise.session import checkpoint
from seatwise.settings import DEFAULT_SETTINGS, Settings
from seatwise.sources.schemas import SUBSCRIPTION_EVENTS
from seatwise.sources.tables import KeyedTable
from seatwise.streaming.base import StreamJob


class LastBillStream(StreamJob):
    """Track each company's last billed MRR, plan and billing period. Older events never overwrite newer ones."""

    name = "last_bill"
    sources = (SUBSCRIPTION_EVENTS,)
    fixed_settings = ("eur_gbp_rate",)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        super().__init__(spark, output_dir, settings)
        self.bills = KeyedTable(spark, f"{self.folder}/bills", ["company_id"])

    def transform(self, events: DataFrame) -> DataFrame:
        return get_last_bills(clean_subscription_events(events, self.settings))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.bills.upsert(batch_df)

    def read(self) -> DataFrame:
        return self.bills.read()


class UnrecoveredPaymentsStream(StreamJob):
    """Alert on each failed payment that is not recovered within ``payment_recovery_days``.

    Events are bucketed into periods of that length, so a failure's grace window spans the rest of its
    period and the start of the next. A failure is cleared if and only if the last recovery in its period
    is at or after the failure, or the first recovery in the next period is at or before the deadline.
    Only those two recovery timestamps are stored per company and period, which avoids join fan-out.
    """

    name = "unrecovered_payments"
    sources = (SUBSCRIPTION_EVENTS,)
    fixed_settings = ("eur_gbp_rate", "payment_recovery_days")

    _PERIOD = ("period", "company_id")

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        super().__init__(spark, output_dir, settings)
        self.recoveries = KeyedTable(spark, f"{self.folder}/recoveries", self._PERIOD)
        self.alerts = KeyedTable(
            spark, f"{self.folder}/alerts", [*self._PERIOD, "subscription_event_id"]
        )

    def transform(self, events: DataFrame) -> DataFrame:
        payments = clean_subscription_events(events, self.settings).filter(
            is_event_type("payment_failed", "payment_recovered")
            & isnotnull("company_id")
            & isnotnull("created_at")
        )
        period = floor(
            unix_date(to_date("created_at")) / self.settings.payment_recovery_days
        )
        return payments.withColumn("period", period).select(
            "subscription_event_id",
            *self._PERIOD,
            "event_type",
            "created_at",
            "invoice_amount_gbp",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.alerts.is_replay(batch_id):
            return
        payments = checkpoint(batch_df.distinct())
        recoveries = self._recoveries_by_period(payments)
        failures = self._failures_with_deadlines(payments)

        # Merging with min and max is idempotent, so replaying a batch is safe.
        combined = self.recoveries.with_stored(
            union_all([recoveries, failures.select(*self._PERIOD)])
        )
        aggs = F.max("last_in_period").alias("last_in_period"), F.min(
            "first_in_next"
        ).alias("first_in_next")
        bounds = (
            combined.groupBy(*self._PERIOD)
            .agg(*aggs)
            .filter("coalesce(last_in_period, first_in_next) IS NOT NULL")
        )
        bounds = checkpoint(bounds)
        self.recoveries.upsert(bounds, batch_id)

        if self.alerts.exists:
            open_alerts = self.alerts.rows_for(recoveries).filter("is_open")
            failures = checkpoint(
                failures.unionByName(open_alerts.drop("is_open")).distinct()
            )
        joined = salted_lookup_join(
            failures, bounds, self._PERIOD, "left", spread_by="subscription_event_id"
        )
        is_cleared = (col("last_in_period") >= col("failed_at")) | (
            col("first_in_next") <= col("deadline_at")
        )
        self.alerts.upsert(
            joined.select(*failures.columns, (~is_true(is_cleared)).alias("is_open")),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the open alerts whose grace window expired by the end of ``as_of``."""
        is_overdue = col("deadline_at") < start_of_day(
            self.settings.as_of + timedelta(days=1)
        )
        return (
            self.alerts.read()
            .filter(col("is_open") & is_overdue)
            .drop("period", "is_open")
        )

    def _recoveries_by_period(self, payments: DataFrame) -> DataFrame:
        """Emit each recovery twice, keyed by its own period and by the previous period."""
        recoveries = payments.filter(is_event_type("payment_recovered"))
        return union_all(
            [
                recoveries.selectExpr(
                    "company_id", "period", "created_at AS last_in_period"
                ),
                recoveries.selectExpr(
                    "company_id", "period - 1 AS period", "created_at AS first_in_next"
                ),
            ]
        )

    def _failures_with_deadlines(self, payments: DataFrame) -> DataFrame:
        return payments.filter(is_event_type("payment_failed")).select(
            "subscription_event_id",
            *self._PERIOD,
            col("created_at").alias("failed_at"),
            (
                col("created_at") + timedelta(days=self.settings.payment_recovery_days)
            ).alias("deadline_at"),
            col("invoice_amount_gbp").alias("invoice_gbp"),
        )
