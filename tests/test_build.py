from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import concat, lit

from seatwise import Build, Settings, cli, mart_table
from seatwise.models.queries import dim_customers
from seatwise.plans.build import register_marts
from seatwise.plans.queries import gated_build
from seatwise.plans.relations import RELATIONS
from seatwise.quality.queries import quality_report
from seatwise.quality.suite import ChecksFailedError
from seatwise.sources.csv_files import write_csv
from seatwise.sources.schemas import EXTRACTS
from seatwise.sources.tables import Table
from tests.comparison import assert_same_rows
from tests.rows import (
    collect_by_key,
    make_conversion,
    customer,
    event,
    make_trial,
    use,
    make_warehouse,
    write_sources,
)

CUSTOMERS = [customer(1), customer(2, "trial")]
EVENTS = [
    make_trial(1, "2026-01-01", "2026-01-08"),
    make_conversion(1, "2026-01-05"),
    make_trial(2, "2026-02-01", "2026-02-08"),
]
USAGE = [use(1, "2026-06-01"), use(2, "2026-02-02")]
REPORTS = {name for name in RELATIONS if name.startswith("rpt_")}


def get_relations_with_status(result, status: str) -> set[str]:
    return {
        name for name, outcome in result.outcomes.items() if outcome.status == status
    }


def test_gated_build_continues_on_warning_and_skips_downstream_marts_on_failure(
    spark, tmp_path
):
    eur_event = event(1, "renewal", "2026-02-05", 100, currency="EUR")
    warning_result = Build(
        make_warehouse(spark, CUSTOMERS, [*EVENTS, eur_event], USAGE), str(tmp_path)
    ).run(gated=True)
    assert warning_result.ok and get_relations_with_status(
        warning_result, "warned"
    ) == {"fct_subscription_events"}
    assert (
        len(get_relations_with_status(warning_result, "passed")) == 16
        and len(warning_result.quality.results) == 35
    )

    post_trial_usage = use(2, "2026-03-01")
    failed_result = Build(
        make_warehouse(spark, CUSTOMERS, EVENTS, [*USAGE, post_trial_usage]),
        str(tmp_path),
    ).run(gated=True)
    assert (
        get_relations_with_status(failed_result, "failed") == {"fct_usage_events"}
        and get_relations_with_status(failed_result, "skipped") == REPORTS
    )
    with pytest.raises(ChecksFailedError, match="post_trial_usage"):
        failed_result.quality.raise_on_failure()
    assert collect_by_key(
        mart_table(spark, tmp_path, "dim_customers").read(), "company_id", "current_mrr"
    ) == {1: 100, 2: 0}
    assert collect_by_key(
        mart_table(spark, tmp_path, "rpt_customer_health").read(),
        "company_id",
        "current_mrr",
    ) == {1: 86}


def test_gated_build_of_single_mart_checks_upstream_dependencies(spark, tmp_path):
    result = Build(make_warehouse(spark, CUSTOMERS, EVENTS * 2), str(tmp_path)).run(
        ["fct_mrr_monthly"], gated=True
    )
    statuses = {name: outcome.status for name, outcome in result.outcomes.items()}
    assert statuses == {
        "stg_subscription_events": "failed",
        "fct_mrr_monthly": "skipped",
    }


def test_changed_input_or_settings_force_a_rebuild(spark, tmp_path):
    data_dir = write_sources(tmp_path / "data", CUSTOMERS, EVENTS, USAGE)
    output_dir = str(tmp_path / "output")

    def resume_build(settings: Settings) -> int:
        result = Build.from_parquet(spark, data_dir, output_dir, settings).run(
            ["fct_mrr_monthly"], checks=False, resume=True
        )
        return result.outcomes["fct_mrr_monthly"].written_by_run

    march_settings = Settings(as_of=date(2026, 3, 31))
    assert [
        resume_build(settings) for settings in (Settings(), Settings(), march_settings)
    ] == [1, 1, 3]
    write_sources(
        tmp_path / "data", CUSTOMERS, [*EVENTS, make_conversion(2, "2026-02-09")], USAGE
    )
    assert resume_build(march_settings) == 4


def test_mart_job_writes_mart_and_reports_failed_checks(spark, tmp_path, caplog):
    data_dir = write_sources(
        tmp_path / "data", CUSTOMERS, [make_conversion(1, "2026-01-05", mrr=None)]
    )
    dim_customers(spark, data_dir, output_dir=str(tmp_path))
    assert mart_table(spark, tmp_path, "dim_customers").read().count() == 2
    failed_checks_df = (
        Table(spark, tmp_path / "dim_customers_quality")
        .read()
        .filter("status = 'fail'")
    )
    assert collect_by_key(failed_checks_df, "column_name", "failures") == {
        "current_mrr": 1
    }
    assert "not_null on dim_customers.current_mrr" in caplog.text


def test_catalog_views_reflect_latest_registered_build(spark, tmp_path):
    reader_session = spark.newSession()
    for usage in ([], [*USAGE, use(None, None)]):
        build = Build(make_warehouse(spark, CUSTOMERS, EVENTS, usage), str(tmp_path))
        build.run(["fct_usage_events"], checks=False)
        register_marts(spark, str(tmp_path), "default")
        view_df = reader_session.table("default.fct_usage_events")
        mart_df = build.warehouse["fct_usage_events"]
        assert view_df.dtypes == mart_df.dtypes and view_df.count() == len(usage)
        assert_same_rows(view_df.collect(), mart_df.collect())


def test_build_rejects_unknown_relation_names(spark, tmp_path):
    with pytest.raises(ValueError, match="reports"):
        Build(make_warehouse(spark), str(tmp_path)).run(["reports"])


def test_strict_quality_report_is_written_before_raising(spark, tmp_path):
    data_dir = write_sources(tmp_path / "data", [customer(1, industry="Museum")])
    with pytest.raises(ChecksFailedError, match="stg_customers.industry"):
        quality_report(spark, data_dir, output_dir=str(tmp_path), strict=True)
    assert (
        Table(spark, tmp_path / "quality_report")
        .read()
        .filter("status = 'pass'")
        .count()
        == 34
    )


def test_cli_exit_code_reports_failed_checks(spark, tmp_path):
    for exit_code, customers in ((0, CUSTOMERS), (3, [customer(1, "suspended")])):
        data_dir = write_sources(tmp_path / f"data{exit_code}", customers)
        command = [
            "build",
            data_dir,
            str(tmp_path / "output"),
            "--format",
            "parquet",
            "--only",
            "stg_customers",
        ]
        assert cli.main(command) == exit_code


def test_cli_builds_from_csv_with_text_ids(spark, tmp_path):
    extracts_dir = str(tmp_path / "extracts")
    output_dir = str(tmp_path / "output")
    warehouse = make_warehouse(spark, CUSTOMERS, EVENTS, USAGE)
    for source in EXTRACTS:
        write_csv(
            warehouse.raw(source).withColumn(
                "company_id", concat(lit("C-"), "company_id")
            ),
            extracts_dir,
            source,
        )
    assert (
        cli.main(
            [
                "build",
                extracts_dir,
                output_dir,
                "--text-ids",
                "--single-line",
                "--only",
                "dim_customers",
            ]
        )
        == 0
    )
    mart_df = mart_table(spark, output_dir, "dim_customers").read()
    assert collect_by_key(
        mart_df, "company_id", "current_mrr", "trial_usage_events"
    ) == {"C-1": (100, 0), "C-2": (0, 1)}


def test_cli_lists_and_runs_jobs(spark, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "int_conversions" in capsys.readouterr().out

    data_dir = write_sources(
        tmp_path / "data", events=[make_conversion(1, "2026-01-05", currency="EUR")]
    )
    output_dir = str(tmp_path / "saved")
    assert (
        cli.main(
            [
                "run",
                "int_conversions",
                data_dir,
                "--eur-gbp-rate",
                "0.5",
                "--save",
                output_dir,
            ]
        )
        == 0
    )
    assert collect_by_key(
        spark.read.parquet(output_dir), "company_id", "first_mrr"
    ) == {1: 50}
