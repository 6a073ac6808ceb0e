"""Tests for physical plan properties that determine whether a job scales to large data."""

from __future__ import annotations

import contextlib
import io
import re
from datetime import date

import pytest

from seatwise import Warehouse
from seatwise.jobs import JOBS
from seatwise.models.staging import USAGE_EVENT_KEY
from seatwise.models.usage import build_usage_fact, aggregate_usage_30d
from seatwise.operators.skew import HotKeys
from seatwise.plans.build import materialize_mart
from seatwise.plans.relations import RELATIONS


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@pytest.fixture(scope="module")
def large_scale(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 2_000)
    return session


@pytest.fixture(scope="module")
def warehouse(large_scale, small_dir) -> Warehouse:
    return Warehouse.from_parquet(large_scale, small_dir)


@pytest.mark.parametrize("relation", RELATIONS)
def test_relation_has_no_broadcast_cross_join_python_udf_or_single_partition(
    warehouse, relation
):
    assert not re.search(
        "Broadcast|Cartesian|Python|Pandas|SinglePartition",
        get_query_plan(warehouse[relation]),
    )


def test_account_milestones_use_single_scan(warehouse):
    plan = get_query_plan(warehouse.accounts)
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Window")) == (
        2,
        2,
        0,
    )


def test_customer_health_scans_usage_once(warehouse):
    assert (
        get_query_plan(warehouse.rpt_customer_health).count("usage_data.parquet") == 1
    )


def test_monthly_mrr_uses_single_scan_and_no_join(warehouse):
    plan = get_query_plan(warehouse.fct_mrr_monthly)
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_trailing_window_pushes_down_filter_and_reads_only_event_key(
    large_scale, small_dir
):
    plan = get_query_plan(JOBS["usage_30d"](large_scale, small_dir))
    assert (
        "GreaterThanOrEqual(usage_datetime,2026-06-01T00:00), LessThan(usage_datetime,2026-07-01T00:00)"
        in plan
    )
    assert "usage_id" not in plan and "SortAggregate" not in plan


def test_trailing_window_prunes_month_partitions_of_materialized_fact(
    large_scale, small_dir, tmp_path
):
    materialized_warehouse = Warehouse.from_parquet(large_scale, small_dir)
    materialize_mart(materialized_warehouse, "fct_usage_events", str(tmp_path))
    plan = get_query_plan(
        aggregate_usage_30d(materialized_warehouse.usage, date(2026, 6, 30))
    )
    assert re.search(r"PartitionFilters: \[[^]]*usage_month#\d+ >= 2026-06-01", plan)


def test_expansion_shortlist_applies_group_limit_before_shuffle(large_scale, small_dir):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_query_plan(JOBS["expansion_shortlist"](large_scale, small_dir)),
    )


def test_measure_does_not_scan_unused_sources(large_scale, small_dir):
    assert "usage_data" not in get_query_plan(
        JOBS["plan_capacity"](large_scale, small_dir)
    )


@pytest.mark.parametrize("busy_companies", [{}, {12345: 8}], ids=["even", "skewed"])
def test_usage_fact_shuffles_and_sorts_usage_once(warehouse, busy_companies):
    hot_keys = HotKeys(("company_id",), busy_companies)
    plan = get_query_plan(
        build_usage_fact(
            warehouse.cleaned_usage,
            warehouse.events,
            hot_keys,
            HotKeys(USAGE_EVENT_KEY),
        )
    )
    plan_above_scan = plan[: plan.index("usage_data.parquet")]
    assert (
        plan_above_scan.count("Exchange"),
        plan_above_scan.count("Sort ["),
        plan_above_scan.count("Aggregate"),
    ) == (1, 1, 0)


def test_usage_is_aggregated_before_matching_to_bills(large_scale, small_dir):
    plan_below_window = get_query_plan(
        JOBS["usage_against_billed_seats"](large_scale, small_dir)
    ).partition("Window")[2]
    partial_count_pattern = r"keys=\[company_id#\w+, usage_date#\w+, user_count_in_event#\w+\], functions=\[partial_count"
    assert re.search(partial_count_pattern, plan_below_window)


@pytest.mark.parametrize("job", ["usage_recency", "seat_utilisation"])
def test_recent_activity_scans_only_lookback_window(large_scale, small_dir, job):
    plan = get_query_plan(JOBS[job](large_scale, small_dir))
    assert (
        plan.count("usage_data.parquet") == 1
        and "GreaterThanOrEqual(usage_datetime,2026-01-01T00:00)" in plan
    )
