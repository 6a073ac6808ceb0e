"""Tests that usage is prefiltered to each company's date range without shuffling the full usage log."""

from __future__ import annotations

import pytest

from seatwise.analytics.churn import aggregate_weekly_usage_before_churn
from seatwise.models.staging import USAGE_EVENT_KEY, clean_usage
from seatwise.models.usage import aggregate_trial_usage
from seatwise.operators.sieve import prefilter_by_periods
from tests.rows import make_conversion, event, make_trial, make_warehouse
from tests.traffic import NUM_COMPANIES, measure_shuffle_ratio, generate_raw_usage


def test_shuffles_only_usage_near_trial_or_churn(spark):
    events = []
    for company in range(NUM_COMPANIES):
        events += [
            make_trial(company, "2025-01-01", "2025-01-08"),
            make_conversion(company, "2025-01-09"),
        ]
        events += [event(company, "voluntary_churn", "2025-02-01")]
    warehouse = make_warehouse(spark, events=events)
    usage_df = clean_usage(generate_raw_usage(spark)).select(*USAGE_EVENT_KEY)
    assert (
        measure_shuffle_ratio(
            usage_df,
            aggregate_trial_usage(warehouse.int_trial_periods, usage_df).collect,
        )
        < 0.4
    )
    assert (
        measure_shuffle_ratio(
            usage_df,
            aggregate_weekly_usage_before_churn(warehouse.events, usage_df).collect,
        )
        < 0.4
    )


@pytest.mark.parametrize("step_days", [1, 7])
def test_prefilter_retains_all_matching_rows_for_any_period_length(spark, step_days):
    periods_df = spark.range(40).selectExpr(
        "id AS key",
        "date_from_unix_date(int(id - 30)) AS opens",
        "date_from_unix_date(int(id * id - 33)) AS closes",
    )
    input_df = spark.range(80_000).selectExpr(
        "id % 40 AS key", "date_from_unix_date(int(id DIV 40 - 99)) AS day"
    )
    prefiltered_df = prefilter_by_periods(
        input_df, periods_df, "key", "day", ("opens", "closes"), step_days
    )
    actual_count, expected_count = (
        df.join(periods_df, "key").filter("day BETWEEN opens AND closes").count()
        for df in (prefiltered_df, input_df)
    )
    assert actual_count == expected_count > 0
