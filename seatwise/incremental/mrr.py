"""Incrementally maintained month-end MRR."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from seatwise.functions.numbers import total
from seatwise.incremental.loads import IncrementalTables
from seatwise.models.mrr import (
    SAME_DAY_PRECEDENCE,
    is_paying,
    get_monthly_closing_changes,
    get_mrr_changes,
    with_arpa,
)
from seatwise.operators.joins import union_all
from seatwise.operators.picks import get_latest_per_key
from seatwise.operators.spans import aggregate_spans_by_month, with_span_ends
from seatwise.session import checkpoint
from seatwise.settings import DEFAULT_SETTINGS, Settings
from seatwise.sources.tables import KeyedTable, Table

_STATE_KEY = ("company_id", "from_month")
_TOTAL_TYPE = "decimal(38,2)"


class MonthlyMrrTable(IncrementalTables):
    """The monthly MRR table, its state table and a log of restatements per batch.

    The state holds each company's last MRR change per month, including future months. A batch
    recomputes only the companies it contains: their old MRR is subtracted from the monthly
    totals and their new MRR is added. Earlier batches are never reread, even when ``as_of``
    advances to a new month.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        self.settings = settings
        self.state = KeyedTable(spark, f"{output_dir}/mrr_closing_changes", _STATE_KEY)
        self.monthly = Table(spark, f"{output_dir}/incremental_mrr_monthly")
        self.log = Table(spark, f"{output_dir}/mrr_restatements")
        self._basis = {
            "first_month": f"{settings.first_month:%Y-%m}",
            "eur_gbp_rate": float(settings.eur_gbp_rate),
        }
        self._calendar = {"last_month": f"{settings.as_of:%Y-%m}"}
        if _has_loads(self.log):
            # A partially committed batch must be resumed with the same ``as_of`` month.
            is_fully_committed = self.state.has_batch(self.log.current.last_batch)
            required_settings = (
                self._basis if is_fully_committed else self._basis | self._calendar
            )
            if not required_settings.items() <= self.log.current.note.items():
                raise ValueError(
                    f"{output_dir} has the settings {self.log.current.note}; use a new folder"
                )

    @property
    def _tables(self) -> list[Table]:
        return [self.log, self.monthly, self.state]

    def _note(self, events: DataFrame) -> dict:
        return super()._note(get_mrr_changes(events)) | self._basis | self._calendar

    def _merge(self, events: DataFrame, batch: int, metadata: dict) -> None:
        """Advance the monthly table to the ``as_of`` month, then merge a batch of cleaned events.

        The three tables are committed in order. Each depends only on the log or on tables
        committed after it, so a run that fails between commits is safe to retry.
        """
        if _has_loads(self.state) and self.monthly.current.note != self._calendar:
            sums = self._signed_sums([(self.state.read(), 1)])
            self.monthly.replace(
                with_arpa(sums.groupBy("month_end").agg(*_monthly_total_exprs())),
                note=self._calendar,
            )
        if self.state.has_batch(batch):
            return

        incoming_changes = get_mrr_changes(events)
        closing_changes = get_monthly_closing_changes(
            incoming_changes, replace(self.settings, as_of=date.max)
        )
        candidates = closing_changes.withColumn("is_stored", lit(False))
        if _has_loads(self.state):
            stored_state = self.state.rows_for(incoming_changes.select("company_id"))
            candidates = candidates.unionByName(
                stored_state.withColumn("is_stored", lit(True))
            )
        candidates = checkpoint(candidates)
        new_state = get_latest_per_key(
            candidates,
            _STATE_KEY,
            ["effective_date", *SAME_DAY_PRECEDENCE, "is_stored"],
        )

        if not self.log.has_batch(batch):
            self.log.append(
                self._restated(candidates.filter("is_stored"), new_state, batch),
                batch,
                metadata,
            )
        if not self.monthly.has_batch(batch):
            log_rows = self.log.read_folders(self.log.commit_of(batch).added)
            monthly_totals = log_rows.select(
                "month_end", "mrr", "active_customers", "priced_customers"
            )
            self.monthly.replace(with_arpa(monthly_totals), batch, self._calendar)
        self.state.upsert(new_state.filter(~col("is_stored")).drop("is_stored"), batch)

    def read(self) -> DataFrame:
        """Return the ``fct_mrr_monthly`` rows for all batches loaded so far."""
        return self.monthly.read().drop("priced_customers")

    def restatements(self) -> DataFrame:
        """Return the monthly totals after each batch, with their change from the previous batch."""
        return self.log.read().drop("priced_customers")

    def _restated(
        self, old_state: DataFrame, new_state: DataFrame, batch: int
    ) -> DataFrame:
        """Return the stored monthly totals, adjusted by the delta between ``old_state`` and ``new_state``."""
        contributions = self._signed_sums([(old_state, -1), (new_state, 1)]).withColumn(
            "is_change", lit(True)
        )
        if _has_loads(self.monthly):
            contributions = union_all([contributions, self.monthly.read()])

        has_earlier_batch = lit(_has_loads(self.monthly))
        is_change = col("is_change")
        restated = contributions.groupBy(
            lit(batch).cast("long").alias("batch_number"), "month_end"
        ).agg(
            *_monthly_total_exprs(),
            when(has_earlier_batch, total("mrr", is_change))
            .cast(_TOTAL_TYPE)
            .alias("mrr_change"),
            when(has_earlier_batch, total("active_customers", is_change)).alias(
                "customers_change"
            ),
        )
        # There is one row per month, so one file is enough.
        return restated.coalesce(1)

    def _signed_sums(self, signed_changes: list[tuple[DataFrame, int]]) -> DataFrame:
        """Aggregate sets of closing changes by month-end, adding those with sign 1 and subtracting those with -1."""
        spans = union_all(
            with_span_ends(changes, "company_id", self.settings.as_of).withColumn(
                "sign", lit(sign)
            )
            for changes, sign in signed_changes
        )
        sign = col("sign")
        return aggregate_spans_by_month(
            spans,
            {
                "mrr": sign * col("mrr"),
                "active_customers": when(is_paying(), sign),
                "priced_customers": when(isnotnull("mrr"), sign),
            },
        )


def _has_loads(table: Table) -> bool:
    return table.exists and table.current.last_batch is not None


def _monthly_total_exprs() -> list[Column]:
    """Return the monthly aggregates. Companies with non-null MRR are counted so a month with none is null, not 0."""
    return [
        when(total("priced_customers") > 0, total("mrr"))
        .cast(_TOTAL_TYPE)
        .alias("mrr"),
        total("active_customers").alias("active_customers"),
        total("priced_customers").alias("priced_customers"),
    ]
