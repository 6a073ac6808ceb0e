"""Edge-case tests for business rules, using hand-calculated expected values."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql.functions import col

from seatwise import Settings, Warehouse
from seatwise.sources.schemas import EXTRACTS
from tests.comparison import assert_same_rows
from tests.rows import (
    collect_by_key,
    make_conversion,
    customer,
    event,
    make_trial,
    use,
    make_warehouse,
)


def days_ago(days: int) -> date:
    return Settings().as_of - timedelta(days=days)


def test_blank_owner_is_normalised_to_null(spark):
    customers = [
        customer(i, customer_success_owner=owner)
        for i, owner in enumerate([None, " ", " Ann "])
    ]
    owners = collect_by_key(
        make_warehouse(spark, customers).stg_customers,
        "company_id",
        "customer_success_owner",
        "has_cs_owner",
    )
    assert owners == {0: (None, False), 1: (None, False), 2: ("Ann", True)}


def test_currency_conversion_applies_only_to_eur_and_rounds_half_away_from_zero(spark):
    amounts = [
        (" eur", 100),
        ("EUR", "-0.05"),
        ("GBP", 100),
        ("USD", 100),
        (None, 100),
        ("EUR", None),
    ]
    events = [
        event(i, "renewal", None, mrr, currency=currency)
        for i, (currency, mrr) in enumerate(amounts)
    ]
    staged_df = make_warehouse(
        spark, events=events, settings=Settings(eur_gbp_rate=0.9)
    ).stg_subscription_events
    mrr_gbp = collect_by_key(staged_df, "company_id", "monthly_recurring_revenue_gbp")
    assert mrr_gbp == {0: 90, 1: Decimal("-0.05"), 2: 100, 3: 100, 4: 100, 5: None}


def test_usage_deduplication_keeps_earliest_created_record(spark):
    usage = [
        use(1, "2026-01-05", usage_id=1, created_at=None),
        use(1, "2026-01-05", usage_id=2, category=" COGNITIVE"),
        use(1, "2026-01-05", usage_id=3),
        use(1, "2026-01-05", usage_id=4, credits=2),
    ]
    warehouse = make_warehouse(spark, usage=usage)
    assert collect_by_key(
        warehouse.stg_usage_events, "usage_id", "event_instance_number"
    ) == {1: 3, 2: 1, 3: 2, 4: 1}
    assert collect_by_key(
        warehouse.fct_usage_events, "usage_id", "is_post_trial_unconverted_usage"
    ) == {2: None, 4: None}


def test_usage_at_trial_end_midnight_boundary(spark):
    timestamps = [
        "2024-01-09 23:59:59",
        "2024-01-10",
        "2024-01-17 23:59:59",
        "2024-01-18",
        "2024-01-18 00:00:01",
    ]
    warehouse = make_warehouse(
        spark,
        [customer(1), customer(2), customer(3)],
        [
            make_trial(1, "2024-01-10 15:00", "2024-01-17"),
            make_trial(1, "2025-01-01", "2025-01-08"),
            make_trial(2, "2024-01-10", "2024-01-17"),
        ],
        [use(1, timestamp, usage_id=i) for i, timestamp in enumerate(timestamps)],
    )
    assert collect_by_key(
        warehouse.dim_customers, "company_id", "trial_usage_events"
    ) == {1: 3, 2: 0, 3: None}
    activation = collect_by_key(
        warehouse.rpt_trial_activation,
        "company_id",
        "trial_usage_events",
        "trial_usage_band",
    )
    assert activation == {1: (2, "1-3"), 2: (0, "0")}
    flags = collect_by_key(
        warehouse.fct_usage_events, "usage_id", "is_post_trial_unconverted_usage"
    )
    assert flags == {0: False, 1: False, 2: False, 3: False, 4: True}


def test_activation_requires_four_active_days_and_three_categories(spark):
    patterns = {1: ("1234", "abcc"), 2: ("1233", "abcc"), 3: ("1234", "abbb")}
    usage = [
        use(c, f"2024-01-1{day}", category=category)
        for c in patterns
        for day, category in zip(*patterns[c])
    ]
    warehouse = make_warehouse(
        spark,
        map(customer, patterns),
        [make_trial(c, "2024-01-10", "2024-01-17") for c in patterns],
        usage,
    )
    assert collect_by_key(
        warehouse.rpt_trial_activation, "company_id", "is_activated"
    ) == {1: True, 2: False, 3: False}


def test_mrr_tracks_changes_and_reactivated_customer_retains_churn_date(spark):
    events = [
        make_conversion(1, "2024-01-15"),
        event(1, "upgrade", "2024-03-01", 200),
        event(1, "renewal", "2024-03-15", 250),
        event(1, "voluntary_churn", "2024-04-02", 250, sub_end_date="2024-04-30"),
        event(1, "reactivation", "2024-06-20", 150),
        make_conversion(2, "2024-02-10", currency="EUR"),
    ]
    warehouse = make_warehouse(
        spark, [customer(1)], events, settings=Settings(as_of=date(2024, 6, 15))
    )
    assert [
        (row.month_end.month, *row[1:]) for row in warehouse.fct_mrr_monthly.collect()
    ] == [
        (1, 100, 1, 100),
        (2, 186, 2, 93),
        (3, 286, 2, 143),
        (4, 86, 1, 86),
        (5, 86, 1, 86),
        (6, 236, 2, 118),
    ]
    customer_state = collect_by_key(
        warehouse.dim_customers,
        "company_id",
        "has_churned",
        "current_mrr",
        "churn_date",
        "tenure_months_at_churn",
    )
    assert customer_state == {1: (False, 150, date(2024, 4, 30), None)}
    assert collect_by_key(
        warehouse.rpt_churn_signals, "company_id", "months_subscribed"
    ) == {1: 4}


def test_same_day_churn_and_reactivation_yield_zero_mrr(spark):
    events = [
        make_conversion(1, "2020-01-01"),
        event(1, "delinquent_churn", "2026-06-05"),
        event(1, "reactivation", "2026-06-05 18:00", 80),
    ]
    monthly_mrr_df = make_warehouse(
        spark, events=events, settings=Settings(first_month=date(2026, 5, 9))
    ).fct_mrr_monthly
    assert_same_rows(
        monthly_mrr_df.collect(),
        [(date(2026, 5, 31), 100, 1, 100.0), (date(2026, 6, 30), 0, 0, None)],
    )


def test_monthly_mrr_is_empty_when_as_of_date_precedes_first_month(spark):
    warehouse = make_warehouse(
        spark,
        events=[make_conversion(1, "2020-01-01")],
        settings=Settings(as_of=date(2023, 1, 1)),
    )
    assert warehouse.fct_mrr_monthly.isEmpty()


def test_churn_signals_round_usage_rate_and_use_latest_cancellation_before_churn(spark):
    cancellations = [
        event(1, "cancellation_scheduled", day)
        for day in ("2026-03-01", "2026-03-20 17:00", "2026-04-05")
    ]
    events = [
        make_conversion(1, "2022-12-31"),
        *cancellations,
        event(1, "voluntary_churn", "2026-03-31"),
    ]
    usage = [use(1, "2026-03-31 23:00", credits) for credits in range(23)] + [
        use(1, "2026-04-01"),
        use(1, "2022-12-30"),
    ]
    (row,) = make_warehouse(
        spark, [customer(1, "voluntary_churn")], events, usage
    ).rpt_churn_signals.collect()
    assert (
        row.events_post_conversion,
        row.months_subscribed,
        row.events_per_month,
    ) == (23, 40, 0.57)
    assert (row.cancellation_scheduled_date, row.days_cancellation_to_churn) == (
        date(2026, 3, 20),
        11,
    )
    assert row.is_voluntary_churn


def test_expansion_requires_plan_near_seat_limit_and_no_upgrade(spark):
    plans = {
        1: ("Small", 90),
        2: ("Small", 89),
        3: ("Bespoke", 5_000),
        4: ("Small", 90),
        5: ("Small", 0),
    }
    customers = [
        customer(c, current_plan_name=plan, current_seat_count=seats)
        for c, (plan, seats) in plans.items()
    ]
    events = [
        *(make_conversion(c, "2026-01-01") for c in plans),
        event(4, "upgrade", "2026-09-01"),
    ]
    usage = [use(c, days_ago(n % 3), credits=n) for c in plans for n in range(5)]
    report_df = make_warehouse(spark, customers, events, usage).rpt_expansion_candidates
    assert collect_by_key(
        report_df, "company_id", "flag_expansion_ready", "seat_utilisation_30d"
    ) == {
        1: (True, 0.011),
        2: (False, 0.011),
        3: (False, 0.0),
        4: (False, 0.011),
        5: (False, None),
    }


def test_customer_health_lookback_windows_and_flags(spark):
    day_offsets = {1: [30, 29, 0, -1], 2: [60], 3: [61], 4: [181], 5: [180]}
    customers = [
        *map(customer, (1, 2, 3, 4)),
        customer(5, "past_due"),
        customer(6, "trial"),
    ]
    events = [make_conversion(c, "2026-06-01") for c in (1, 2, 3, 4)]
    usage = [use(c, days_ago(offset)) for c in day_offsets for offset in day_offsets[c]]
    health_df = make_warehouse(spark, customers, events, usage).rpt_customer_health
    columns = (
        "events_30d",
        "events_180d",
        "days_since_last_usage",
        "flag_no_recent_engagement",
        "flag_low_sustained_engagement",
    )
    assert collect_by_key(health_df, "company_id", *columns) == {
        1: (2, 4, -1, False, False),
        2: (0, 1, 60, False, True),
        3: (0, 1, 61, True, True),
        4: (0, 0, None, True, True),
        5: (None, 1, 180, True, None),
    }


def test_supports_string_ids(spark, small_dir):
    numeric_warehouse = Warehouse.from_parquet(spark, small_dir)
    string_dfs = {
        source.name: numeric_warehouse.raw(source).select(
            [col(name).cast("string") for name in source.columns]
        )
        for source in EXTRACTS
    }
    expected_df = numeric_warehouse.rpt_customer_health.withColumn(
        "company_id", col("company_id").cast("string")
    )
    assert_same_rows(
        Warehouse.from_frames(string_dfs).rpt_customer_health.collect(),
        expected_df.collect(),
    )
