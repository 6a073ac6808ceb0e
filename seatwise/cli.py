"""Command-line interface. See ``python -m seatwise --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seatwise.jobs import JOBS, call_job
from seatwise.plans.build import Build, register_marts
from seatwise.plans.refresh import refresh_warehouse
from seatwise.plans.relations import LAYERS, RELATIONS
from seatwise.plans.stored import StoredWarehouse, open_warehouse
from seatwise.quality.suite import CHECKS, check_warehouse
from seatwise.session import build_session
from seatwise.settings import DEFAULT_SETTINGS, Settings
from seatwise.sources.parquet import read_parquet
from seatwise.sources.schemas import EXTRACT_LINES
from seatwise.sources.tables import Table

# A crash exits with 1 and a usage error with 2, so a scheduler can distinguish data quality failures from both.
EXIT_CHECKS_FAILED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status, which is 3 if an error-level check failed."""
    options = _build_parser().parse_args(argv)
    return options.command(options) or 0


def _build(options: argparse.Namespace) -> int:
    build_args = (
        build_session(),
        options.data_dir,
        options.output_dir,
        _resolve_settings(options),
    )
    if options.format == "csv":
        build = Build.from_csv(
            *build_args,
            multi_line=False if options.single_line else None,
            text_ids=options.text_ids,
        )
    else:
        build = Build.from_parquet(*build_args)
    result = build.run(
        options.only,
        checks=not options.no_checks,
        gated=options.gated,
        resume=options.resume,
    )
    if options.database:
        register_marts(build.spark, options.output_dir, options.database)
    result.summary().show(len(RELATIONS), truncate=False)
    return 0 if result.ok else EXIT_CHECKS_FAILED


def _check(options: argparse.Namespace) -> int:
    spark = build_session()
    report = check_warehouse(
        open_warehouse(spark, options.data_dir, _resolve_read_settings(spark, options))
    )
    report.store(spark, options.output_dir).show(len(CHECKS), truncate=False)
    return 0 if report.ok else EXIT_CHECKS_FAILED


def _run(options: argparse.Namespace) -> None:
    spark = build_session()
    settings = _resolve_read_settings(spark, options)
    _save_or_show(
        call_job(
            options.job,
            spark,
            options.data_dir,
            settings=settings,
            output_dir=options.output_dir,
        ),
        options,
    )


def _refresh(options: argparse.Namespace) -> None:
    spark = build_session()
    delivery = read_parquet(spark, options.delivery_dir, EXTRACT_LINES)
    refresh_warehouse(spark, options.warehouse_dir, delivery, options.as_of).show(
        truncate=False
    )


def _sql(options: argparse.Namespace) -> None:
    spark = build_session()
    StoredWarehouse(spark, options.warehouse_dir).publish_all()
    _save_or_show(spark.sql(options.query), options)


def _save_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=40)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _list_superseded(options: argparse.Namespace) -> None:
    spark = build_session()
    for path in options.tables:
        for folder in Table(spark, path).superseded_folders():
            print(folder)


def _resolve_settings(
    options: argparse.Namespace, defaults: Settings = DEFAULT_SETTINGS
) -> Settings:
    overrides = {
        name: getattr(options, name)
        for name in ("as_of", "first_month", "eur_gbp_rate")
    }
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _resolve_read_settings(
    spark: SparkSession, options: argparse.Namespace
) -> Settings:
    """Resolve settings from the CLI options, falling back to those of a built warehouse."""
    return _resolve_settings(options, open_warehouse(spark, options.data_dir).settings)


def _build_parser() -> argparse.ArgumentParser:
    settings_parser = argparse.ArgumentParser(add_help=False)
    settings_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="the reporting date"
    )
    settings_parser.add_argument(
        "--first-month",
        type=date.fromisoformat,
        help="a day in the first month reported",
    )
    settings_parser.add_argument("--eur-gbp-rate", type=float, help="GBP for one EUR")
    save_parser = argparse.ArgumentParser(add_help=False)
    save_parser.add_argument(
        "--save", metavar="PATH", help="write the result to this new Parquet folder"
    )

    parser = argparse.ArgumentParser(
        prog="seatwise", description="Subscription analytics on Apache Spark."
    )
    commands = parser.add_subparsers(required=True)

    build = commands.add_parser(
        "build",
        parents=[settings_parser],
        help="publish the views, store the marts and check them",
    )
    build.add_argument("data_dir", help="the folder with the three extracts")
    build.add_argument("output_dir", help="the folder for the marts")
    build.add_argument(
        "--format",
        choices=["csv", "parquet"],
        default="csv",
        help="the format of the extracts",
    )
    build.add_argument(
        "--text-ids",
        action="store_true",
        help="the ids in the CSV extracts are not numbers",
    )
    build.add_argument(
        "--single-line",
        action="store_true",
        help="no CSV field holds a line break, so skip the scan for them",
    )
    build.add_argument(
        "--only",
        nargs="+",
        choices=[*LAYERS, *RELATIONS],
        default=LAYERS,
        metavar="NAME",
        help="layers or relations",
    )
    build.add_argument(
        "--resume",
        action="store_true",
        help="keep the marts already finished for this input",
    )
    build.add_argument(
        "--database",
        help="an existing catalog database in which to list the marts as views",
    )
    checks_group = build.add_mutually_exclusive_group()
    checks_group.add_argument(
        "--gated",
        action="store_true",
        help="skip whatever rests on a relation that fails a check",
    )
    checks_group.add_argument("--no-checks", action="store_true", help="run no checks")
    build.set_defaults(command=_build)

    check = commands.add_parser(
        "check",
        parents=[settings_parser],
        help="run all checks without storing any mart",
    )
    check.add_argument(
        "data_dir", help="a folder of Parquet or CSV sources, or a built warehouse"
    )
    check.add_argument("output_dir", help="the folder for the report")
    check.set_defaults(command=_check)

    run = commands.add_parser(
        "run",
        parents=[settings_parser, save_parser],
        help="run one job and show or save its result",
    )
    run.add_argument(
        "job", choices=list(JOBS), metavar="job", help="a name from the list command"
    )
    run.add_argument(
        "data_dir", help="a folder of Parquet or CSV sources, or a built warehouse"
    )
    run.add_argument(
        "--output-dir", help="the folder for the tables that the job maintains"
    )
    run.set_defaults(command=_run)

    refresh = commands.add_parser(
        "refresh",
        help="merge a CSV delivery into a built warehouse and update its marts",
    )
    refresh.add_argument("warehouse_dir", help="the folder of a built warehouse")
    refresh.add_argument("delivery_dir", help="the folder with the delivery's lines")
    refresh.add_argument(
        "--as-of", type=date.fromisoformat, required=True, help="the new reporting date"
    )
    refresh.set_defaults(command=_refresh)

    sql = commands.add_parser(
        "sql",
        parents=[save_parser],
        help="query the views and marts of a built warehouse by name",
    )
    sql.add_argument("warehouse_dir", help="the folder of a built warehouse")
    sql.add_argument("query", help="a Spark SQL query")
    sql.set_defaults(command=_sql)

    commands.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    superseded = commands.add_parser(
        "superseded", help="list the folders that stored tables no longer use"
    )
    superseded.add_argument("tables", nargs="+", help="paths of stored tables")
    superseded.set_defaults(command=_list_superseded)
    return parser
