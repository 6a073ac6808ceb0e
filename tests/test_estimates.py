"""Tests comparing sketch estimates with exact results, and broadcast with non-broadcast FX rate lookups."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from seatwise import Warehouse
from seatwise.analytics import queries
from seatwise.analytics.exchange import with_as_of_fx_rate
from seatwise.sources.schemas import FX_RATES
from tests.comparison import assert_same_rows, query_rows


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_company_estimates_are_within_five_percent(spark, data_dir):
    exact_counts = query_rows(
        data_dir,
        """
        SELECT period, usage_category, count(DISTINCT company_id)
        FROM (SELECT *, unnest([strftime(usage_at, '%Y-%m'), strftime(usage_at, '%Y'), 'all']) AS period
              FROM stg_usage_events)
        WHERE company_id IS NOT NULL AND usage_at IS NOT NULL AND usage_category IS NOT NULL
        GROUP BY period, ROLLUP (usage_category)
        """,
    )
    estimates = {
        row[:2]: row.active_companies
        for row in queries.approx_active_companies(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_counts)
    for period, category, exact_count in exact_counts:
        assert estimates[period, category] == pytest.approx(
            exact_count, rel=0.05, abs=2
        )


def test_credit_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = query_rows(
        data_dir,
        """
        SELECT usage_month::DATE, usage_category, list(credit_amount::DOUBLE ORDER BY credit_amount)
        FROM fct_usage_events WHERE usage_at IS NOT NULL AND credit_amount IS NOT NULL GROUP BY ALL
        """,
    )
    estimates = {
        row[:2]: row
        for row in queries.approx_credit_quantiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(groups)
    for month, category, sorted_credits in groups:
        row = estimates[month, category]
        assert row.events == len(sorted_credits) and row.p50 <= row.p90 <= row.p99
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in sorted_credits
            assert bisect_left(sorted_credits, value) / row.events <= quantile + 0.005
            assert bisect_right(sorted_credits, value) / row.events >= quantile - 0.005


def test_heavy_hitters_include_all_above_one_percent_and_none_below_half_percent(
    spark, data_dir
):
    exact_counts = query_rows(
        data_dir,
        """
        SELECT *, sum(sent) OVER (PARTITION BY month)
        FROM (SELECT date_trunc('month', usage_datetime)::DATE AS month, company_id, count(*) AS sent
              FROM usage_data WHERE company_id IS NOT NULL AND usage_datetime IS NOT NULL GROUP BY ALL)
        """,
    )
    estimates = {
        row[:2]: row for row in queries.approx_heavy_accounts(spark, data_dir).collect()
    }
    for month, company_id, exact_count, month_rows in exact_counts:
        row = estimates.pop((month, company_id), None)
        if row is None:
            assert exact_count < 0.01 * month_rows
        else:
            assert exact_count >= 0.005 * month_rows and row.month_rows == month_rows
            assert row.estimated_rows == pytest.approx(
                exact_count, abs=0.005 * month_rows
            )
    assert not estimates


def test_non_broadcast_fx_lookup_matches_broadcast_lookup(
    spark, awkward_dir, split_small_groups
):
    warehouse = Warehouse.from_parquet(spark, awkward_dir)
    inputs = (warehouse.events, warehouse.raw(FX_RATES), "payment_date")
    assert_same_rows(
        with_as_of_fx_rate(*inputs, max_broadcast_days=0).collect(),
        with_as_of_fx_rate(*inputs).collect(),
    )
