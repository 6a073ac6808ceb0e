"""Tests for reopening a built warehouse in a new session: views, downstream jobs and refreshes."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from seatwise import Bands, Build, Settings, StoredWarehouse, cli, mart_table
from seatwise.jobs import JOBS, call_job, run_job
from seatwise.plans.relations import MARTS, list_relations_in_layers
from seatwise.session import run_concurrently
from seatwise.sources import schemas
from seatwise.sources.csv_files import write_csv
from seatwise.sources.schemas import EXTRACT_LINES, EXTRACTS
from seatwise.sources.tables import Table, TableNotBuiltError
from tests.comparison import assert_same_rows
from tests.rows import (
    collect_by_key,
    make_conversion,
    customer,
    event,
    make_file_lines,
    make_df,
    make_trial,
    use,
    write_sources,
)

SETTINGS = Settings(
    as_of=date(2026, 5, 31),
    eur_gbp_rate=0.5,
    engagement_bands=Bands(("low", "high"), (0.3,)),
)
CUSTOMERS = [
    customer(1, company_name="Two\nlines"),
    customer(2, "trial"),
    customer(3, "voluntary_churn"),
]
EVENTS = [
    make_conversion(1, "2026-01-05", currency="EUR"),
    make_trial(2, "2026-02-01", "2026-02-08"),
    make_conversion(3, "2026-01-01"),
    event(3, "voluntary_churn", "2026-03-01"),
]
USAGE = [
    use(1, "2026-05-01"),
    use(1, "2026-05-01"),
    use(2, "2026-03-02"),
    use(3, "2026-02-27"),
]
USAGE += [use(3, "2026-01-20"), use(None, None)]


def build_from_csv(spark, base_dir: Path, *targets: str) -> str:
    for source, rows in zip(EXTRACTS, (CUSTOMERS, EVENTS, USAGE)):
        write_csv(make_df(spark, source, rows), str(base_dir / "extracts"), source)
    build = Build.from_csv(
        spark, str(base_dir / "extracts"), str(base_dir / "warehouse"), SETTINGS
    )
    build.run(targets or [MARTS], checks=False)
    return build.output_dir


def get_mart_versions(spark, warehouse_dir: str) -> list[int]:
    return [
        mart_table(spark, warehouse_dir, name).current.version
        for name in list_relations_in_layers(MARTS)
    ]


def build_source_file_lines(source, rows) -> list[dict]:
    lines = (
        ",".join(str(row.get(name) or "") for name in source.columns) for row in rows
    )
    return make_file_lines(source, "delivered.csv", [",".join(source.columns), *lines])


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> str:
    return build_from_csv(spark, tmp_path_factory.mktemp("built"))


def test_jobs_return_same_rows_from_warehouse_and_sources(spark, built, tmp_path):
    source_dir = write_sources(tmp_path, CUSTOMERS, EVENTS, USAGE)
    initial_versions = get_mart_versions(spark, built)

    def assert_results_match(job: str) -> None:
        warehouse_rows = run_job(spark.newSession(), job, built).collect()
        assert warehouse_rows and Table(spark, f"{built}/results/{job}").exists
        assert_same_rows(
            warehouse_rows,
            call_job(job, spark, source_dir, settings=SETTINGS).collect(),
        )

    jobs = [
        "quality_report",
        "revenue_at_risk",
        "usage_before_churn",
        "check_post_trial_usage",
        "duplicate_usage_ids",
    ]
    run_concurrently(spark, assert_results_match, jobs)
    assert get_mart_versions(spark, built) == initial_versions


def test_jobs_read_stored_marts_instead_of_raw_usage(spark, built):
    def get_input_tables(job: str) -> set[str]:
        files = call_job(job, spark, built, settings=SETTINGS).inputFiles()
        return {Path(file.split("/write=")[0]).name for file in files}

    assert get_input_tables("revenue_at_risk") == {"rpt_customer_health"}
    assert get_input_tables("usage_before_churn") == {
        "fct_usage_events",
        "raw_subscription_events",
    }


def test_rejects_settings_that_differ_from_build(spark, built):
    assert StoredWarehouse(spark, built).settings == SETTINGS
    with pytest.raises(ValueError, match="was built with"):
        JOBS["revenue_at_risk"](spark, built)


def test_cli_queries_warehouse_and_runs_jobs_on_warehouse_or_csv(
    spark, built, tmp_path
):
    query = "SELECT count_if(is_probable_duplicate) AS retries FROM stg_usage_events"
    assert cli.main(["sql", built, query, "--save", f"{tmp_path}/queried"]) == 0
    assert spark.read.parquet(f"{tmp_path}/queried").collect() == [(1,)]
    for data_dir, expected_mrr in (
        (built, 50),
        (str(Path(built).with_name("extracts")), 86),
    ):
        assert (
            cli.main(
                [
                    "run",
                    "int_conversions",
                    data_dir,
                    "--save",
                    f"{tmp_path}/{expected_mrr}",
                ]
            )
            == 0
        )
        assert collect_by_key(
            spark.read.parquet(f"{tmp_path}/{expected_mrr}"), "company_id", "first_mrr"
        ) == {1: expected_mrr, 3: 100}


def test_views_read_latest_extracts_and_jobs_read_stored_marts(spark, tmp_path):
    warehouse_dir = build_from_csv(
        spark, tmp_path, "fct_subscription_events", "rpt_customer_health"
    )
    late_events_df = make_df(
        spark,
        schemas.SUBSCRIPTION_EVENTS,
        [make_conversion(2, "2026-06-09", currency="EUR")],
    )
    write_csv(
        late_events_df,
        str(tmp_path / "extracts"),
        schemas.SUBSCRIPTION_EVENTS,
        append=True,
    )
    health_table = mart_table(spark, warehouse_dir, "rpt_customer_health")
    health_table.replace(health_table.read().withColumn("current_mrr", lit(7)))

    reopened = StoredWarehouse(spark.newSession(), warehouse_dir)
    assert collect_by_key(
        reopened.publish("int_conversions"), "company_id", "first_mrr"
    ) == {1: 50, 2: 50, 3: 100}
    assert reopened["fct_subscription_events"].count() == len(EVENTS)
    assert run_job(spark, "revenue_at_risk", warehouse_dir).first().total_mrr == 7
    with pytest.raises(TableNotBuiltError, match="rpt_churn_signals"):
        run_job(spark, "churn_by_engagement", warehouse_dir)


def test_reading_mart_left_incomplete_by_last_build_raises(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    for events in (EVENTS, EVENTS * 2):
        data_dir = write_sources(tmp_path / "data", CUSTOMERS, events)
        Build.from_parquet(spark, data_dir, warehouse_dir).run(
            ["fct_mrr_monthly"], gated=True
        )
    with pytest.raises(
        TableNotBuiltError, match="fct_mrr_monthly is missing or unfinished"
    ):
        StoredWarehouse(spark, warehouse_dir)["fct_mrr_monthly"]
