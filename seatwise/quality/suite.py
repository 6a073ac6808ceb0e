"""The 35 data quality checks for the staging relations and marts."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    posexplode,
)

from seatwise import vocabulary
from seatwise.functions.columns import alias_columns
from seatwise.functions.numbers import total
from seatwise.operators import violations
from seatwise.operators.joins import union_all
from seatwise.operators.skew import HotKeys
from seatwise.plans.warehouse import Warehouse
from seatwise.results import create_summary_df
from seatwise.session import run_concurrently
from seatwise.sources.tables import Table

logger = logging.getLogger(__name__)

ERROR, WARN = "error", "warn"
PASS, FAIL = "pass", "fail"

# Primary key column of each checked relation.
ROW_KEYS = {
    "stg_customers": "company_id",
    "stg_subscription_events": "subscription_event_id",
    "stg_usage_events": "usage_id",
    "dim_customers": "company_id",
    "fct_subscription_events": "subscription_event_id",
    "fct_usage_events": "usage_id",
    "fct_mrr_monthly": "month_end",
    "rpt_trial_activation": "company_id",
    "rpt_churn_signals": "company_id",
    "rpt_expansion_candidates": "company_id",
    "rpt_customer_health": "company_id",
}


@dataclass(frozen=True)
class Check(ABC):
    """A data quality check on one column of a relation."""

    name: ClassVar[str]
    severity: ClassVar[str] = ERROR

    relation: str
    column: str

    @abstractmethod
    def violations(self, warehouse: Warehouse) -> DataFrame:
        """Return one row per failure."""

    def failures(self, warehouse: Warehouse) -> DataFrame:
        """Return the failure count as a single-value DataFrame."""
        return self.violations(warehouse).agg(F.count("*"))

    def rows(self, warehouse: Warehouse) -> DataFrame:
        """Return the rows to check. Staged usage is read before duplicate ranking, which no check needs."""
        return (
            warehouse.cleaned_usage
            if self.relation == "stg_usage_events"
            else warehouse[self.relation]
        )


class Unique(Check):
    """Check that values are unique. Each duplicated value counts as one failure."""

    name = "unique"

    def violations(self, warehouse: Warehouse) -> DataFrame:
        duplicates = violations.find_duplicate_values(self.rows(warehouse), self.column)
        return duplicates.selectExpr(
            "CAST(value AS string) AS key_value", "occurrences"
        )


class RowCheck(Check):
    """A check evaluated independently on each row."""

    @abstractmethod
    def is_broken(self) -> Column:
        """Return a predicate that is true for failing rows."""


class NotNull(RowCheck):
    """Check that the column has no nulls. Each row with a null counts as one failure."""

    name = "not_null"

    def is_broken(self) -> Column:
        return isnull(self.column)

    def violations(self, warehouse: Warehouse) -> DataFrame:
        null_rows = violations.find_null_rows(self.rows(warehouse), self.column)
        return null_rows.selectExpr(
            f"CAST({ROW_KEYS[self.relation]} AS string) AS row_key"
        )


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Check that values are in ``accepted``. Each distinct invalid value counts as one failure."""

    name = "accepted_values"

    accepted: tuple[str, ...]

    def violations(self, warehouse: Warehouse) -> DataFrame:
        invalid_values = violations.find_unaccepted_values(
            self.rows(warehouse), self.column, self.accepted
        )
        return invalid_values.withColumnRenamed("value", "bad_value")


class KnownCompany(Check):
    """Check referential integrity against the customer snapshot. Each orphan row counts as one failure."""

    name = "relationships"

    def violations(self, warehouse: Warehouse) -> DataFrame:
        df = self.rows(warehouse).selectExpr(
            f"{ROW_KEYS[self.relation]} AS row_id", self.column
        )
        hot_keys = (
            warehouse.busy_companies if self.relation == "stg_usage_events" else None
        )
        return violations.find_orphan_rows(
            df, warehouse["stg_customers"], self.column, hot_keys
        )

    def failures(self, warehouse: Warehouse) -> DataFrame:
        """Count orphan rows, pre-aggregating by company so that only the counts are shuffled."""
        counts = self.rows(warehouse).groupBy(self.column).count()
        orphans = violations.find_orphan_rows(
            counts, warehouse["stg_customers"], self.column, HotKeys((self.column,))
        )
        return orphans.agg(total("count"))


class NoUnpaidAccess(RowCheck):
    """Check for post-trial usage by companies that never paid. Each such event counts as one failure."""

    name = "post_trial_usage"

    def is_broken(self) -> Column:
        return col(self.column)

    def violations(self, warehouse: Warehouse) -> DataFrame:
        return self.rows(warehouse).filter(self.is_broken())


class SingleCurrency(Check):
    """Check that each company is billed in one currency. Each multi-currency company is a warning."""

    name = "single_currency"
    severity = WARN

    def violations(self, warehouse: Warehouse) -> DataFrame:
        multi_currency = violations.find_keys_with_multiple_values(
            self.rows(warehouse), "company_id", self.column
        )
        return multi_currency.withColumnRenamed("variants", "currencies")


CHECKS = (
    *(Unique(relation, key) for relation, key in ROW_KEYS.items()),
    *(NotNull(relation, key) for relation, key in ROW_KEYS.items()),
    NotNull("stg_subscription_events", "company_id"),
    NotNull("stg_usage_events", "company_id"),
    NotNull("dim_customers", "current_mrr"),
    NotNull("fct_mrr_monthly", "mrr"),
    AcceptedValues("stg_customers", "industry", vocabulary.INDUSTRIES),
    AcceptedValues("stg_customers", "subscription_status", vocabulary.STATUSES),
    AcceptedValues("stg_customers", "current_plan_name", vocabulary.PLANS),
    AcceptedValues("stg_subscription_events", "event_type", vocabulary.EVENT_TYPES),
    AcceptedValues("stg_usage_events", "usage_category", vocabulary.USAGE_CATEGORIES),
    KnownCompany("stg_subscription_events", "company_id"),
    KnownCompany("stg_usage_events", "company_id"),
    NoUnpaidAccess("fct_usage_events", "is_post_trial_unconverted_usage"),
    SingleCurrency("fct_subscription_events", "currency"),
)


@dataclass(frozen=True)
class CheckResult:
    """The result of a single check."""

    check: Check
    failures: int

    @property
    def status(self) -> str:
        if not self.failures:
            return PASS
        return WARN if self.check.severity == WARN else FAIL

    def __str__(self) -> str:
        return f"{self.check.name} on {self.check.relation}.{self.check.column}: {self.failures} found"


class ChecksFailedError(RuntimeError):
    """Raised when at least one error-level check fails."""


@dataclass(frozen=True)
class QualityReport:
    """The results of a set of checks."""

    results: Sequence[CheckResult] = ()

    @classmethod
    def merged(cls, reports: Iterable[QualityReport]) -> QualityReport:
        return cls([result for report in reports for result in report.results])

    @property
    def failed(self) -> list[CheckResult]:
        return [result for result in self.results if result.status == FAIL]

    @property
    def warned(self) -> list[CheckResult]:
        return [result for result in self.results if result.status == WARN]

    @property
    def ok(self) -> bool:
        """Whether all error-level checks passed. Warnings are ignored."""
        return not self.failed

    def raise_on_failure(self) -> None:
        """Raise ``ChecksFailedError`` listing the failed error-level checks, if there are any."""
        if self.failed:
            raise ChecksFailedError("; ".join(map(str, self.failed)))

    def store(
        self,
        spark: SparkSession,
        output_dir: str,
        name: str = "quality_report",
        keep_other_relations: bool = False,
    ) -> DataFrame:
        """Write one row per check to the table ``name`` and return the stored table.

        With ``keep_other_relations``, existing rows for relations outside this report are preserved.
        """
        rows = [
            (
                r.check.name,
                r.check.relation,
                r.check.column,
                r.check.severity,
                r.failures,
                r.status,
            )
            for r in self.results
        ]
        schema_ddl = "check_name string, relation string, column_name string, severity string, failures bigint, status string"
        table = Table(spark, f"{output_dir}/{name}")
        if keep_other_relations and table.exists:
            checked_relations = {result.check.relation for result in self.results}
            rows += [
                row
                for row in table.read().collect()
                if row.relation not in checked_relations
            ]
        table.replace(create_summary_df(spark, rows, schema_ddl).coalesce(1))
        return table.read()


def check_relation(warehouse: Warehouse, relation: str) -> QualityReport:
    """Run a relation's checks as a single query and log any failures and warnings."""
    checks = [check for check in CHECKS if check.relation == relation]
    if not checks:
        return QualityReport()
    single_scan_checks = [
        check for check in checks if isinstance(check, (Unique, RowCheck))
    ]
    standalone_checks = [check for check in checks if check not in single_scan_checks]
    counts = _count_failures_in_one_scan(checks[0].rows(warehouse), single_scan_checks)
    for index, check in enumerate(standalone_checks, len(single_scan_checks)):
        counts = counts.union(check.failures(warehouse).select(lit(index), "*"))
    failures_by_check = {
        (single_scan_checks + standalone_checks)[index]: count
        for index, count in counts.collect()
    }
    report = QualityReport(
        [CheckResult(check, failures_by_check[check]) for check in checks]
    )
    for result in (*report.failed, *report.warned):
        logger.warning("%s: %s", result.status, result)
    return report


def _count_failures_in_one_scan(
    df: DataFrame, checks: Sequence[Unique | RowCheck]
) -> DataFrame:
    """Return each check's index and failure count. Row checks share the primary key uniqueness aggregation."""
    key = ROW_KEYS[checks[0].relation]
    is_duplicate = (isnotnull(key) & (F.count("*") > 1)).cast("long")
    agg_exprs = {
        f"check_{index}": (
            is_duplicate if isinstance(check, Unique) else count_if(check.is_broken())
        )
        for index, check in enumerate(checks)
    }
    totals = (
        df.groupBy(key)
        .agg(*alias_columns(agg_exprs))
        .agg(array(*map(total, agg_exprs)).alias("failures"))
    )
    return totals.select(posexplode("failures"))


def check_warehouse(warehouse: Warehouse) -> QualityReport:
    """Run all checks without stopping on failed ones."""
    warehouse.share_accounts()
    return QualityReport.merged(
        run_concurrently(
            warehouse.spark, lambda name: check_relation(warehouse, name), ROW_KEYS
        )
    )


def list_violations(warehouse: Warehouse, check_type: type[Check]) -> DataFrame:
    """Return the violations of all checks of ``check_type``, labelled with their relation and column."""
    return union_all(
        check.violations(warehouse).selectExpr(
            f"'{check.relation}' AS relation", f"'{check.column}' AS column_name", "*"
        )
        for check in CHECKS
        if isinstance(check, check_type)
    )
