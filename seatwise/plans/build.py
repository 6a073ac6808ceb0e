"""Build the warehouse: publish the views, materialize the marts and run the data quality checks."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from seatwise.plans.relations import (
    BUILD_STEPS,
    LAYERS,
    MARTS,
    RELATIONS,
    Relation,
    list_relations_in_layers,
    with_upstream,
)
from seatwise.plans.warehouse import Warehouse
from seatwise.quality.suite import QualityReport, check_relation
from seatwise.results import create_summary_df
from seatwise.session import run_concurrently
from seatwise.settings import DEFAULT_SETTINGS, Settings
from seatwise.sources.csv_files import csv_path, read_csv
from seatwise.sources.files import Folder, Journal, fingerprint_files
from seatwise.sources.parquet import parquet_path
from seatwise.sources.schemas import EXTRACTS, Source
from seatwise.sources.tables import Table

PASSED = "passed"
WARNED = "warned"
FAILED = "failed"
SKIPPED = "skipped"
# Source formats a build can read. Merged sources are stored in the warehouse itself.
PARQUET, CSV, MERGED = "parquet", "csv", "merged"


def mart_table(spark: SparkSession, output_dir: str, name: str) -> Table:
    """Return the table for the named mart. Reading it fails until a build has finished writing it."""
    # The usage fact is already balanced by its shuffle on company, and each task writes to every month partition.
    return Table(
        spark, f"{output_dir}/{name}", RELATIONS[name].partition_by, regroup=False
    )


def open_build_journal(spark: SparkSession, output_dir: str) -> Journal:
    """Return the journal of each build's target relations, sources and settings for this directory."""
    return Journal(spark, f"{output_dir}/_runs")


def open_landing_table(spark: SparkSession, output_dir: str, source: Source) -> Table:
    """Return the typed landing table for a CSV extract. Its note holds ``get_extract_metadata`` as of load time."""
    return Table(spark, f"{output_dir}/raw_{source.name}")


def get_extract_metadata(
    spark: SparkSession, data_dir: str, source: Source, csv_options: Mapping
) -> dict:
    """Return the file fingerprint and read options that identify the current version of a CSV extract."""
    return {
        "files": fingerprint_files(spark, [csv_path(data_dir, source)]),
        "options": csv_options,
    }


def materialize_mart(warehouse: Warehouse, name: str, output_dir: str) -> QualityReport:
    """Overwrite one mart, run its checks and write the results alongside it as ``<name>_quality``.

    The warehouse reads the materialized table from then on.
    """
    table = mart_table(warehouse.spark, output_dir, name)
    table.replace(warehouse[name])
    warehouse.use_stored(name, table.read())
    report = check_relation(warehouse, name)
    report.store(warehouse.spark, output_dir, f"{name}_quality")
    return report


def register_marts(spark: SparkSession, output_dir: str, database: str) -> None:
    """Register a permanent view in ``database`` for each completed mart, for SQL tools and other sessions.

    Replacing a view is atomic, so readers switch from one build to the next when this is called.
    """
    for name in list_relations_in_layers(MARTS):
        table = mart_table(spark, output_dir, name)
        if table.exists:
            spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {table.as_sql()}")


@dataclass(frozen=True)
class RelationOutcome:
    """The result of a run for one relation. A skipped relation has no counts or check results."""

    relation: Relation
    row_count: int | None = None
    checks: QualityReport | None = None
    written_by_run: int | None = None

    @property
    def status(self) -> str:
        """The most severe status among the relation's checks, or ``skipped`` if it was not built."""
        if self.checks is None:
            return SKIPPED
        return (
            FAILED if self.checks.failed else WARNED if self.checks.warned else PASSED
        )


@dataclass(frozen=True)
class BuildResult:
    """The outcomes of one run, keyed by relation name."""

    spark: SparkSession
    outcomes: Mapping[str, RelationOutcome]

    @property
    def quality(self) -> QualityReport:
        """The combined report of all checks that were run."""
        return QualityReport.merged(
            outcome.checks for outcome in self.outcomes.values() if outcome.checks
        )

    @property
    def ok(self) -> bool:
        """Whether no error-level check failed."""
        return self.quality.ok

    def summary(self) -> DataFrame:
        """Return a build summary with one row per relation."""
        rows = [
            (
                name,
                outcome.relation.layer,
                "table" if outcome.relation.is_stored else "view",
                outcome.status,
                outcome.written_by_run,
                outcome.row_count,
                len(outcome.checks.failed) if outcome.checks else None,
                len(outcome.checks.warned) if outcome.checks else None,
            )
            for name, outcome in self.outcomes.items()
        ]
        return create_summary_df(
            self.spark,
            rows,
            "relation string, layer string, stored_as string, status string, written_by_run bigint, "
            "row_count bigint, failed_checks bigint, warned_checks bigint",
        )


class Build:
    """Builds a warehouse and writes its marts to an output directory.

    ``input_id`` is any string that changes whenever the input does. Each completed mart records it,
    together with the settings, so that a resumed build knows which marts it can reuse. Without it,
    nothing is reused. ``sources`` records the input location, so that a later session can recreate
    the views.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        output_dir: str,
        input_id: str | None = None,
        sources: dict | None = None,
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.output_dir = output_dir
        self.sources = sources
        self.fingerprint = (
            {"input": input_id, "settings": repr(warehouse.settings)}
            if input_id
            else None
        )

    @classmethod
    def from_parquet(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> Build:
        """Create a build from the three Parquet sources in ``data_dir``."""
        input_id = fingerprint_files(
            spark, [parquet_path(data_dir, source) for source in EXTRACTS]
        )
        sources = {
            "format": PARQUET,
            "folder": Folder(spark, data_dir).qualified_path,
            "options": {},
        }
        return cls(
            Warehouse.from_parquet(spark, data_dir, settings),
            output_dir,
            input_id,
            sources,
        )

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
        **csv_options: bool,
    ) -> Build:
        """Create a build from the three CSV extracts in ``data_dir``; see ``read_csv`` for the options.

        Each extract is parsed once, eagerly, into a typed landing table under ``output_dir``, unless that
        table is already up to date. This gives views, marts and checks columnar scans.
        """

        def load_landing_table(source: Source) -> Table:
            table = open_landing_table(spark, output_dir, source)
            metadata = get_extract_metadata(spark, data_dir, source, csv_options)
            if not table.exists or table.current.note != metadata:
                table.replace(
                    read_csv(spark, data_dir, source, **csv_options), note=metadata
                )
            return table

        tables = run_concurrently(spark, load_landing_table, EXTRACTS)
        source_dfs = {
            source.name: table.read() for source, table in zip(EXTRACTS, tables)
        }
        input_id = repr([table.current.note for table in tables])
        sources = {
            "format": CSV,
            "folder": Folder(spark, data_dir).qualified_path,
            "options": csv_options,
        }
        return cls(
            Warehouse.from_frames(source_dfs, settings), output_dir, input_id, sources
        )

    def run(
        self,
        only: Collection[str] = LAYERS,
        *,
        checks: bool = True,
        gated: bool = False,
        resume: bool = False,
    ) -> BuildResult:
        """Build the layers or relations named in ``only``. ``BuildResult.ok`` indicates success.

        With ``checks``, each relation is validated before its dependents are built, and the results replace
        that relation's rows in the ``quality_report`` table. With ``gated``, upstream dependencies are built
        too, and a relation is skipped, leaving its stored version unchanged, if any of them failed.
        With ``resume``, marts already completed for the same input and settings are reused.
        """
        unknown_names = set(only) - {*LAYERS, *RELATIONS}
        if unknown_names:
            raise ValueError(
                f"neither a layer nor a relation: {', '.join(sorted(unknown_names))}"
            )
        if gated and not checks:
            raise ValueError("a gated build needs its checks")
        targets = {*only, *list_relations_in_layers(*only)}
        if gated:
            targets = with_upstream(targets)

        journal = open_build_journal(self.spark, self.output_dir)
        run_number = journal.last_number() + 1
        run_config = {
            "sources": self.sources,
            "settings": self.warehouse.settings.to_record(),
        }
        journal.add(
            run_number,
            {
                **run_config,
                "fingerprint": self.fingerprint,
                "relations": sorted(targets - set(LAYERS)),
            },
        )

        outcomes: dict[str, RelationOutcome] = {}

        def build_relation(relation: Relation) -> RelationOutcome:
            upstream_statuses = {
                outcomes[name].status for name in relation.rests_on if name in outcomes
            }
            if gated and upstream_statuses & {FAILED, SKIPPED}:
                return RelationOutcome(relation)
            written_by_run = (
                self._store(relation, run_number, resume)
                if relation.is_stored
                else None
            )
            row_count = self.warehouse.publish(relation.name).count()
            report = (
                check_relation(self.warehouse, relation.name)
                if checks
                else QualityReport()
            )
            return RelationOutcome(relation, row_count, report, written_by_run)

        for step in BUILD_STEPS:
            for relation in step:
                if relation.is_stored and relation.name not in targets:
                    self._reuse_if_current(relation)
            results = run_concurrently(
                self.spark,
                build_relation,
                [relation for relation in step if relation.name in targets],
            )
            outcomes.update({outcome.relation.name: outcome for outcome in results})

        build_result = BuildResult(self.spark, outcomes)
        if checks:
            build_result.quality.store(
                self.spark, self.output_dir, keep_other_relations=True
            )
        return build_result

    def _is_current(self, table: Table) -> bool:
        return (
            bool(self.fingerprint)
            and table.exists
            and table.current.note.get("fingerprint") == self.fingerprint
        )

    def _reuse_if_current(self, mart: Relation) -> None:
        table = mart_table(self.spark, self.output_dir, mart.name)
        if self._is_current(table):
            self.warehouse.use_stored(mart.name, table.read())

    def _store(self, mart: Relation, run_number: int, resume: bool) -> int:
        """Ensure the mart is materialized, and return the number of the run that wrote it."""
        table = mart_table(self.spark, self.output_dir, mart.name)
        if not (resume and self._is_current(table)):
            self._write(
                mart, table, {"run": run_number, "fingerprint": self.fingerprint}
            )
        self.warehouse.use_stored(mart.name, table.read())
        return table.current.note["run"]

    def _write(self, mart: Relation, table: Table, note: dict) -> None:
        table.replace(self.warehouse[mart.name], note=note)
