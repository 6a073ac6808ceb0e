"""Reopen a warehouse in a later session using only its directory path."""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from seatwise.incremental.sources import SourceTable
from seatwise.plans.build import (
    CSV,
    MERGED,
    PARQUET,
    open_build_journal,
    get_extract_metadata,
    open_landing_table,
    mart_table,
)
from seatwise.plans.relations import RELATIONS
from seatwise.plans.warehouse import Warehouse
from seatwise.settings import DEFAULT_SETTINGS, Settings
from seatwise.sources.csv_files import read_csv
from seatwise.sources.files import Folder
from seatwise.sources.parquet import read_parquet
from seatwise.sources.schemas import EXTRACTS, Source
from seatwise.sources.tables import TableNotBuiltError


def _stored_mart_property(name: str) -> property:
    return property(lambda warehouse: warehouse.mart(name))


class StoredWarehouse(Warehouse):
    """A read-only warehouse that uses the settings and source locations of its last build.

    Marts are read from storage and never recomputed. Views are not materialized, so they reflect the
    sources at the time the warehouse is opened and may include data that is newer than the marts.
    """

    dim_customers = _stored_mart_property("dim_customers")
    fct_subscription_events = _stored_mart_property("fct_subscription_events")
    fct_usage_events = _stored_mart_property("fct_usage_events")
    fct_mrr_monthly = _stored_mart_property("fct_mrr_monthly")
    rpt_trial_activation = _stored_mart_property("rpt_trial_activation")
    rpt_churn_signals = _stored_mart_property("rpt_churn_signals")
    rpt_expansion_candidates = _stored_mart_property("rpt_expansion_candidates")
    rpt_customer_health = _stored_mart_property("rpt_customer_health")

    accounts = dim_customers
    usage = usage_rows = fct_usage_events

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = str(folder)
        self._runs = open_build_journal(spark, self.folder)
        self._last_run = self._runs.last_number()
        if not self._last_run:
            raise TableNotBuiltError(f"no warehouse has been built at {folder}")
        run_record = self._runs.read(self._last_run)
        self.sources = run_record["sources"]
        self.mart = cache(self._read_mart)
        super().__init__(
            spark, self._read_source, Settings.from_record(run_record["settings"])
        )

    def publish_all(self) -> StoredWarehouse:
        """Register all 17 relations as Spark SQL temp views under their own names."""
        for name in RELATIONS:
            self.publish(name)
        return self

    def is_stored(self, mart: str) -> bool:
        return True

    def _read_mart(self, name: str) -> DataFrame:
        """Read a mart. Raise unless the last run that targeted it completed it with the current settings."""
        table = mart_table(self.spark, self.folder, name)
        runs = (
            (run_number, self._runs.read(run_number))
            for run_number in range(self._last_run, 0, -1)
        )
        run_number, run = next(
            ((run_number, run) for run_number, run in runs if name in run["relations"]),
            (0, None),
        )
        if (
            run
            and table.exists
            and Settings.from_record(run["settings"]) == self.settings
        ):
            metadata = table.current.note
            fingerprint_matches = (
                run["fingerprint"] and metadata.get("fingerprint") == run["fingerprint"]
            )
            if fingerprint_matches or metadata.get("run", run_number) >= run_number:
                return table.read()
        raise TableNotBuiltError(
            f"the mart {name} is missing or unfinished at {self.folder}; build it first"
        )

    def _read_source(self, source: Source) -> DataFrame:
        if not self.sources:
            raise LookupError(
                f"{self.folder} was built from DataFrames, so it does not know where {source.name} is"
            )
        source_format = self.sources["format"]
        data_dir = self.sources["folder"]
        options = self.sources["options"]
        if source not in EXTRACTS or source_format == PARQUET:
            return _read_csv_or_parquet(self.spark, data_dir, source)
        if source_format == MERGED:
            return SourceTable(self.spark, self.folder, source).read()
        table = open_landing_table(self.spark, self.folder, source)
        is_current = table.exists and table.current.note == get_extract_metadata(
            self.spark, data_dir, source, options
        )
        return (
            table.read()
            if is_current
            else read_csv(self.spark, data_dir, source, **options)
        )


def open_warehouse(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> Warehouse:
    """Open the warehouse in ``folder``, which contains either build output or Parquet or CSV sources.

    For build output, any ``settings`` passed must match those it was built with.
    """
    if not open_build_journal(spark, folder).last_number():
        return Warehouse(
            spark,
            partial(_read_csv_or_parquet, spark, folder),
            settings or DEFAULT_SETTINGS,
        )
    warehouse = StoredWarehouse(spark, folder)
    if settings not in (None, warehouse.settings):
        raise ValueError(
            f"{folder} was built with {warehouse.settings}; pass those, or use seatwise.jobs.run_job"
        )
    return warehouse


def _read_csv_or_parquet(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    source_dir = Folder(spark, folder)
    is_csv = not source_dir.has(f"{source.name}.{PARQUET}") and source_dir.has(
        f"{source.name}.{CSV}"
    )
    return (read_csv if is_csv else read_parquet)(spark, folder, source)
