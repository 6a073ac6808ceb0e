"""Tests for analytics, audit and reconciliation jobs against manually calculated results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from seatwise import Settings
from seatwise.jobs import call_job
from tests.comparison import assert_same_rows
from tests.rows import (
    collect_by_key,
    make_conversion,
    customer,
    event,
    make_trial,
    update,
    use,
    write_sources,
)

MARCH = date(2026, 3, 31)
APRIL = date(2026, 4, 30)
MAY = date(2026, 5, 31)
JUNE = date(2026, 6, 30)

# Company 1 upgrades, 2 churns and reactivates, and 3 downgrades, then churns and reactivates on the same day.
LIFECYCLE_EVENTS = [
    make_conversion(1, "2026-01-10", 100, plan_name="Small"),
    event(
        1, "upgrade", "2026-04-05", 160, plan_name="Medium", previous_plan_name="Small"
    ),
    event(1, "renewal", "2026-05-05", 170, plan_name="Medium"),
    make_conversion(2, "2026-03-01", 50),
    event(2, "voluntary_churn", "2026-04-02", sub_end_date="2026-04-30"),
    event(2, "reactivation", "2026-06-10", 70),
    make_conversion(3, "2026-04-01", 40, plan_name="Medium"),
    event(
        3, "downgrade", "2026-05-01", 30, plan_name="Small", previous_plan_name="Medium"
    ),
    event(3, "delinquent_churn", "2026-06-15 08:00"),
    event(3, "reactivation", "2026-06-15 17:00", 30),
]

# Trials 1 and 3 activate, 2 has one usage event and 4 has none. Companies 1 and 2 convert; 1 upgrades and 2 churns.
TRIAL_SOURCES = {
    "customers": [
        customer(1, trial_start_date="2026-01-05"),
        customer(2, "voluntary_churn", trial_start_date="2026-01-05"),
        customer(3, "trial", trial_start_date="2026-01-05"),
        customer(4, "trial"),
    ],
    "events": [
        *(
            make_trial(company_id, "2026-01-05", "2026-01-12")
            for company_id in (1, 2, 3, 4)
        ),
        make_conversion(1, "2026-01-13", 100),
        event(1, "upgrade", "2026-02-01", 150),
        make_conversion(2, "2026-01-16", 50),
        event(2, "voluntary_churn", "2026-03-01"),
    ],
    "usage": [
        use(2, "2026-01-05"),
        *(
            use(company_id, f"2026-01-0{day}", category=category)
            for company_id in (1, 3)
            for day, category in enumerate(
                ["Cognitive", "Theoretical", "Technical", "Cognitive"], 5
            )
        ),
    ],
}


def make_june_usage(*company_ids: int) -> list[dict]:
    """Return one usage event per company per day for six days in June 2026."""
    return [
        use(company_id, f"2026-06-{day}")
        for company_id in company_ids
        for day in range(10, 16)
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given rows, reporting on March to June 2026 by default."""

    def run_job(job: str, first_month: date = date(2026, 3, 1), **rows):
        return call_job(
            job,
            spark,
            write_sources(tmp_path / job, **rows),
            settings=Settings(first_month=first_month),
        )

    return run_job


def test_mrr_movements_reconcile_opening_to_closing_mrr(run):
    assert_same_rows(
        run("mrr_movements", events=LIFECYCLE_EVENTS).collect(),
        [
            (MARCH, 100, 50, 0, 0, 0, 0, 150),
            (APRIL, 150, 40, 0, 60, 0, -50, 200),
            (MAY, 200, 0, 0, 0, -10, 0, 190),
            (JUNE, 190, 0, 70, 0, 0, -30, 230),
        ],
    )


def test_subscription_spells_end_on_churn_and_restart_on_later_reactivation(run):
    assert_same_rows(
        run("subscription_spells", events=LIFECYCLE_EVENTS).collect(),
        [
            (1, 1, date(2026, 1, 10), None, None, 171, 100, 160, None),
            (2, 1, date(2026, 3, 1), APRIL, "voluntary_churn", 60, 50, 50, None),
            (2, 2, date(2026, 6, 10), None, None, 20, 70, 70, 41),
            (
                3,
                1,
                date(2026, 4, 1),
                date(2026, 6, 15),
                "delinquent_churn",
                75,
                40,
                30,
                None,
            ),
        ],
    )


def test_cohort_retention_includes_reactivated_customers(run):
    cohort_df = run("cohort_retention", events=LIFECYCLE_EVENTS).filter(
        "cohort_month_end = '2026-03-31'"
    )
    retention_by_month = collect_by_key(
        cohort_df, "months_since", "cohort_mrr", "mrr", "customer_retention"
    )
    assert retention_by_month == {
        0: (150, 150, 1),
        1: (150, 160, 0.5),
        2: (150, 160, 0.5),
        3: (150, 230, 1),
    }


def test_expansion_counts_toward_net_but_not_gross_retention(run):
    events = [
        make_conversion(company_id, "2025-06-02", 100) for company_id in (1, 2, 3, 4)
    ] + [make_conversion(5, "2026-01-01")]
    events += [
        event(1, "upgrade", "2026-01-01", 300),
        event(2, "downgrade", "2026-01-01", 40),
    ]
    events += [event(3, "voluntary_churn", "2026-01-01")]
    assert run("net_revenue_retention", date(2025, 1, 1), events=events).collect() == [
        (JUNE, 4, 400, 3, 1.1, 0.6)
    ]


def test_plan_migrations_compare_mrr_to_previous_billing_event(run):
    assert_same_rows(
        run("plan_migrations", events=LIFECYCLE_EVENTS * 2).collect(),
        [
            ("upgrade", "Small", "Medium", 1, 1, 1, 60),
            ("downgrade", "Medium", "Small", 1, 1, 1, -10),
        ],
    )


def test_payment_failure_sequences_are_classified_as_recovered_churned_or_open(run):
    events = [
        event(1, "payment_recovered", "2026-01-01"),
        event(
            1, "payment_failed", "2026-02-01 23:00", invoice_amount=100, currency="EUR"
        ),
        event(1, "renewal", "2026-02-02"),
        event(1, "payment_failed", "2026-02-03", invoice_amount=5),
        event(1, "payment_recovered", "2026-02-04 01:00"),
        event(1, "payment_failed", "2026-03-01"),
        event(1, "delinquent_churn", "2026-04-01"),
        event(2, "payment_failed", "2026-02-02", invoice_amount=9),
    ]
    assert_same_rows(
        run("payment_recovery", events=events * 2).drop("first_failure_id").collect(),
        [
            (
                1,
                datetime(2026, 2, 1, 23),
                2,
                86,
                "recovered",
                datetime(2026, 2, 4, 1),
                3,
            ),
            (1, datetime(2026, 3, 1), 1, None, "churned", datetime(2026, 4, 1), 31),
            (2, datetime(2026, 2, 2), 1, 9, "open", None, None),
        ],
    )


def test_payment_delay_is_measured_from_billing_period_start(run):
    payment_fields = {
        "payment_status": "Paid",
        "payment_date": "2026-05-10",
        "invoice_amount": 10,
    }
    start_dates = ["2026-05-12", "2026-05-10", "2026-05-09", "2026-05-01", None]
    events = [
        event(
            1, "renewal", "2026-05-10", subscription_start_date=start, **payment_fields
        )
        for start in start_dates
    ]
    assert run("payment_delay", events=events * 2).collect() == [
        (date(2026, 5, 1), None, 5, 50, 2, 2, 0.5, 9)
    ]


def test_deferred_revenue_is_recognized_daily_and_includes_inactive_months(run):
    def make_invoice(period, amount, start, end=None, status="paid"):
        fields = {
            "billing_period": period,
            "invoice_amount": amount,
            "payment_status": status,
            "sub_end_date": end,
        }
        return event(None, "renewal", start, **fields)

    events = [
        make_invoice("annual", 365, "2026-01-01"),
        make_invoice("monthly", 100, "2026-03-22", "2026-03-01"),
        make_invoice("monthly", 999, "2026-05-01", status="failed"),
        make_invoice("monthly", 999, "2026-07-01"),
        make_invoice(None, "-0.05", "2026-05-31", "2026-06-01", "refunded"),
    ]
    annual_rows = [
        (MARCH, 0, 31, 275),
        (APRIL, 0, 30, 245),
        (MAY, 0, 31, 214),
        (JUNE, 0, 30, 184),
    ]
    monthly_rows = [
        (MARCH, 100, 33.33, 66.67),
        (APRIL, 0, 66.67, 0),
        (MAY, 0, 0, 0),
        (JUNE, 0, 0, 0),
    ]
    null_period_rows = [(MAY, -0.05, -0.03, -0.02), (JUNE, 0, -0.02, 0)]
    rows_by_period = {
        "annual": annual_rows,
        "monthly": monthly_rows,
        None: null_period_rows,
    }
    expected = [
        (month, period, *amounts)
        for period, rows in rows_by_period.items()
        for month, *amounts in rows
    ]
    assert_same_rows(run("deferred_revenue", events=events * 2).collect(), expected)


def test_renewals_due_uses_current_billing_period_and_only_later_period_clears_notice(
    run,
):
    def make_billing_event(company_id, event_type, created_at, start, end):
        return event(
            company_id,
            event_type,
            created_at,
            10,
            subscription_start_date=start,
            sub_end_date=end,
        )

    annual_then_monthly = [
        make_billing_event(1, "converted", "2026-01-01", "2026-01-01", "2026-12-31"),
        event(1, "voluntary_churn", "2026-03-01"),
        make_billing_event(1, "reactivation", "2026-06-15", "2026-06-15", "2026-07-14"),
    ]
    notice_events = [
        make_billing_event(
            company_id, "renewal", "2026-06-01", "2026-06-01", "2026-06-30"
        )
        for company_id in (2, 3, 4)
    ]
    notice_events += [
        event(company_id, "cancellation_scheduled", "2026-06-10")
        for company_id in (2, 3, 4)
    ]
    post_notice_events = [
        make_billing_event(2, "downgrade", "2026-06-20", "2026-05-15", "2026-05-31"),
        make_billing_event(3, "renewal", "2026-06-20", "2026-05-01", "2026-05-31"),
        make_billing_event(4, "renewal", "2026-06-29", "2026-07-01", "2026-07-31"),
    ]
    events = annual_then_monthly + notice_events + post_notice_events
    renewals_df = run(
        "renewals_due", customers=map(customer, range(1, 5)), events=events
    )
    expected = {1: (14, False), 2: (0, True), 3: (0, True), 4: (31, False)}
    assert (
        collect_by_key(renewals_df, "company_id", "days_left", "has_given_notice")
        == expected
    )


def test_lifecycle_check_reports_rule_name_for_each_violation(run):
    event_types = [
        "renewal",
        "voluntary_churn",
        "upgrade",
        "converted",
        "reactivation",
        "trial_start",
        "trial_start",
    ]
    invalid_events = [
        event(1, event_type, f"2026-01-0{day}")
        for day, event_type in enumerate([*event_types, "converted"], 1)
    ]
    event_types = [
        "trial_start",
        "converted",
        "renewal",
        "delinquent_churn",
        "reactivation",
        "renewal",
    ]
    valid_events = [event(2, event_type, "2026-01-01") for event_type in event_types]
    violations = run(
        "check_lifecycle_order", events=(invalid_events + valid_events) * 2
    ).collect()
    assert sorted((row.created_at.day, row.rule_name) for row in violations) == [
        (1, "before_conversion"),
        (2, "before_conversion"),
        (3, "before_conversion"),
        (3, "billed_after_churn"),
        (4, "conversion_without_trial"),
        (5, "reactivation_without_churn"),
        (7, "repeated_trial"),
        (8, "repeated_conversion"),
    ]


def test_duplicate_audits_report_kept_and_dropped_ids(run):
    def make_usage(usage_id, company_id, created_at):
        return use(
            company_id, "2026-01-01", 2, usage_id=usage_id, created_at=created_at
        )

    duplicates = [
        make_usage(30, 1, None),
        make_usage(20, 1, "2026-01-01 00:00:00"),
        make_usage(100, 1, "2026-01-01 00:01:30"),
    ]
    usage = [
        *duplicates,
        duplicates[0],
        make_usage(5, None, None),
        make_usage(4, None, None),
        *[make_usage(7, 2, None)] * 3,
        make_usage(8, 3, None),
    ]
    audit_df = run("duplicate_usage_audit", usage=usage).drop("company_id", "usage_at")
    assert_same_rows(
        audit_df.collect(),
        [(20, 3, "30,100", 6, 90), (4, 1, "5", 2, None), (7, 2, "", 4, None)],
    )
    assert collect_by_key(
        run("duplicate_usage_ids", usage=usage), "usage_id", "kept_usage_id"
    ) == {30: 20, 100: 20, 5: 4}


def test_row_counts_reconcile_for_every_source(run):
    usage = [
        *[use(1, "2026-01-01")] * 2,
        use(1, "2026-01-01", category=" cognitive"),
        use(1, "2026-01-02"),
    ]
    assert_same_rows(
        run("reconcile_row_counts", events=LIFECYCLE_EVENTS * 2, usage=usage).collect(),
        [
            ("customer_data", 0, 0, 0, 0, 0, True),
            ("subscription_events", 20, 10, 20, 0, 20, True),
            ("usage_data", 4, 3, 4, 2, 2, True),
        ],
    )


def test_category_reconciliation_counts_raw_variants_per_standardized_value(run):
    raw_values = ["School", "School", " SCHOOL", "school ", "x-ray lab", " ", None]
    result_df = run(
        "reconcile_categories",
        customers=[customer(n, industry=value) for n, value in enumerate(raw_values)],
    )
    assert_same_rows(
        [row[2:] for row in result_df.filter("column_name = 'industry'").collect()],
        [("School", 3, 4, 2), ("X-ray Lab", 1, 1, 1), ("", 1, 1, 1), (None, 0, 1, 0)],
    )


def test_trial_windows_differ_only_at_midnight_end_boundary(run):
    trials = [
        make_trial(company_id, "2026-01-01 10:00", "2026-01-08")
        for company_id in (1, 2, 3)
    ]
    usage = [
        use(1, "2026-01-01", 2),
        *(use(n, "2026-01-09", 3, "Technical") for n in (1, 1, 3)),
        use(2, "2026-01-08"),
    ]
    mismatches_df = run(
        "reconcile_trial_window",
        customers=[customer(1), customer(2)],
        events=trials,
        usage=usage,
    )
    assert mismatches_df.collect() == [(1, 2, 1, 1, 5, 2, 2, 1)]


def test_reactivations_and_mrr_differences_are_reconciled_per_company(run):
    events = [
        *LIFECYCLE_EVENTS,
        make_conversion(4, "2026-01-01", 9),
        event(4, "voluntary_churn", "2026-02-01"),
    ]
    sources = {
        "customers": [customer(n) for n in range(1, 5)],
        "events": [*events, make_conversion(99, "2026-01-01", 5)],
    }
    reactivations = collect_by_key(
        run("reconcile_reactivations", **sources),
        "company_id",
        "reactivation_date",
        "is_explained",
    )
    assert reactivations == {
        2: (date(2026, 6, 10), True),
        3: (date(2026, 6, 15), True),
        4: (None, False),
    }
    assert_same_rows(
        run("reconcile_mrr", **sources).collect(),
        [
            (1, 170, 160, 10, True),
            (3, 30, 0, 30, True),
            (4, 9, 0, 9, True),
            (99, 0, 5, -5, False),
        ],
    )


def test_converted_amounts_reconcile_to_billed_amounts_per_currency(run):
    eur_event = make_conversion(
        1, "2026-01-01", 100, currency="eur ", invoice_amount="0.25"
    )
    churned_events = [
        make_conversion(2, "2026-01-01", 7, invoice_amount=7),
        event(2, "voluntary_churn", "2026-02-01", 7),
    ]
    assert_same_rows(
        run(
            "reconcile_currency", events=[eur_event, eur_event, *churned_events]
        ).collect(),
        [("EUR", 2, 1, 0.5, 0.44, 100, 86), ("GBP", 2, 1, 7, 7, 0, 0)],
    )


def test_status_must_match_latest_event_unless_paused(run):
    customers = [
        customer(1, "paused"),
        customer(2, "voluntary_churn"),
        customer(3),
        customer(4),
        customer(5, None),
    ]
    mismatches_df = run(
        "reconcile_status",
        customers=customers,
        events=[*LIFECYCLE_EVENTS, event(3, "payment_failed", "2026-06-20")],
    )
    expected = {
        2: ("active", "reactivation"),
        3: ("past_due", "payment_failed"),
        4: (None, None),
    }
    assert (
        collect_by_key(mismatches_df, "company_id", "implied_status", "last_event_type")
        == expected
    )


def test_customer_history_skips_noop_updates_and_closes_period_on_delete(run):
    updates = [
        update(1, "2026-07-02"),
        update(1, "2026-07-03", "paused"),
        update(1, "2026-07-04", is_deleted=True),
    ]
    updates += [update(1, "2026-07-06", "paused")]
    history = run(
        "customer_history",
        customers=[customer(1, updated_at="2026-07-01")],
        updates=updates,
    ).collect()
    periods = [
        (row.valid_from.day, row.valid_to and row.valid_to.day, row.subscription_status)
        for row in history
    ]
    assert sorted(periods) == [(1, 3, "active"), (3, 4, "paused"), (6, None, "paused")]


def test_funnel_groups_by_trial_month_including_null_dates(run):
    assert_same_rows(
        run("lifecycle_funnel", **TRIAL_SOURCES).collect(),
        [
            (date(2026, 1, 1), 3, 3, 2, 2, 1, 1, 9.5, 150),
            (None, 1, 0, 0, 0, 0, 0, None, 0),
        ],
    )


def test_lift_compares_band_conversion_rate_to_overall_rate(run):
    cube_df = run("conversion_by_activation", **TRIAL_SOURCES).filter(
        "grouped_by IN ('all', 'trial_usage_band')"
    )
    metrics_by_band = collect_by_key(
        cube_df, "trial_usage_band", "trials", "conversion_rate", "lift"
    )
    assert metrics_by_band == {
        None: (4, 0.5, 1),
        "0": (1, 0, 0),
        "1-3": (1, 1, 2),
        "4-6": (2, 0.5, 1),
    }


def test_activation_sweep_includes_rules_with_no_matching_trials(run):
    metrics_by_rule = {
        row[:2]: row[2:]
        for row in run("activation_rule_sweep", **TRIAL_SOURCES).collect()
    }
    assert len(metrics_by_rule) == 24 and metrics_by_rule[1, 1] == (3, 2, 2 / 3, 0, 1)
    assert metrics_by_rule[4, 3] == (2, 1, 0.5, 0.5, 0.5) and metrics_by_rule[5, 1] == (
        0,
        0,
        None,
        0.5,
        0,
    )


def test_headline_kpis_aggregate_trial_metrics(run):
    assert run("headline_kpis", **TRIAL_SOURCES).collect() == [
        (1, 150, 150, 4, 2, 0.5, 2, 0.5, 1)
    ]


def test_censored_customer_reduces_risk_set_but_not_survival_rate(run):
    start_dates = {1: "2026-04-10", 2: "2026-05-01", 3: "2026-04-01", 4: "2026-04-30"}
    events = [
        make_conversion(company_id, day, plan_name="Small")
        for company_id, day in start_dates.items()
    ]
    events += [
        event(1, "voluntary_churn", "2026-04-20"),
        event(3, "delinquent_churn", "2026-06-01"),
    ]
    assert_same_rows(
        run(
            "paid_survival_curve", customers=map(customer, start_dates), events=events
        ).collect(),
        [
            ("Small", 1, 4, 1, 0, 0.75),
            ("Small", 2, 3, 0, 1, 0.75),
            ("Small", 3, 2, 1, 1, 0.375),
        ],
    )


def test_mrr_uses_latest_corrected_fx_rate_as_of_event_date(run):
    quotes = [
        ("05-01", "0.80", "05-01"),
        ("05-01", "0.85", "05-02"),
        ("05-04", None, "05-04"),
        ("06-01", 2, "06-01"),
    ]
    rates = [
        {
            "currency": "EUR",
            "rate_date": f"2026-{day}",
            "gbp_rate": rate,
            "published_at": f"2026-{published_day}",
        }
        for day, rate, published_day in quotes
    ]
    events = [
        make_conversion(1, "2026-04-30", 100, currency="EUR"),
        make_conversion(2, "2026-05-05", "100.10", currency="EUR"),
    ]
    sources = {
        "events": [*events, make_conversion(3, "2026-05-05", 10)],
        "rates": rates,
    }
    converted_mrr = collect_by_key(
        run("dated_fx_events", **sources),
        "company_id",
        "rate_date",
        "gbp_rate",
        "mrr_gbp",
    )
    assert converted_mrr == {
        1: (None, 0.86, 86),
        2: (date(2026, 5, 1), 0.85, 85.09),
        3: (None, 1, 10),
    }
    assert_same_rows(
        run("dated_fx_mrr_monthly", **sources).collect(),
        [
            (APRIL, 86, 86, 0, 0),
            (MAY, 182.09, 181.09, -1, 1),
            (JUNE, 182.09, 181.09, -1, 1),
        ],
    )


def test_unknown_company_stays_in_null_segment_after_churn(run):
    segments_df = run(
        "mrr_by_segment",
        customers=[customer(1), customer(2, industry=" library")],
        events=LIFECYCLE_EVENTS,
    )
    june_df = segments_df.filter("month_end = '2026-06-30' AND dimension = 'industry'")
    expected = {"School": (160, 1, 160), "Library": (70, 1, 70), None: (0, 0, None)}
    assert (
        collect_by_key(june_df, "segment", "mrr", "active_customers", "arpa")
        == expected
    )


def test_usage_rollup_deduplicates_retries_and_excludes_nulls_from_company_count(run):
    usage = [
        use(1, "2026-01-01", 2),
        use(1, "2026-01-01", 2),
        use(None, None, None, "Technical"),
    ]
    usage += [use(2, "2026-01-01", 3, "Technical", user_count_in_event=5)]
    expected = [(depth, None, None, None, 3, 5, 2, 5) for depth in (0, 1)]
    expected += [(depth, None, "Cognitive", None, 1, 2, 1, 1) for depth in (2, 3)]
    expected += [(depth, None, "Technical", None, 2, 3, 1, 5) for depth in (2, 3)]
    assert_same_rows(run("usage_rollup", usage=usage).collect(), expected)


def test_company_stays_in_rolling_windows_for_7_and_30_days_after_last_usage(run):
    usage = [
        use(1, "2026-02-28"),
        use(1, "2026-03-02"),
        use(2, "2026-03-02 23:59"),
        use(None, "2026-03-02"),
    ]
    counts_by_date = collect_by_key(
        run("rolling_active_companies", usage=usage),
        "activity_date",
        "active_1d",
        "active_7d",
        "active_30d",
    )
    march_counts = {day: counts_by_date[date(2026, 3, day)] for day in (1, 2, 8, 9, 31)}
    assert march_counts == {
        1: (0, 1, 1),
        2: (2, 2, 2),
        8: (0, 2, 2),
        9: (0, 0, 2),
        31: (0, 0, 2),
    }
    assert len(counts_by_date) == 122 and counts_by_date[date(2026, 4, 1)] == (0, 0, 0)


def test_profile_distinguishes_blank_from_padded_values_and_does_not_trim_tabs(run):
    raw_values = ["School", "School", " School", "\u3000", "\tx", None]
    profile_df = run(
        "profile_sources",
        customers=[customer(n, industry=value) for n, value in enumerate(raw_values)],
    )
    assert profile_df.filter("column_name = 'industry'").collect() == [
        ("customer_data", "industry", 6, 1, 4, 1, 1, 7)
    ]


def test_billed_usage_includes_conversion_date_and_excludes_churn_date(run):
    events = [
        make_conversion(1, "2026-05-10", seat_count=3),
        event(1, "voluntary_churn", "2026-05-20"),
    ]
    usage = [
        use(1, f"2026-05-{day:02}", user_count_in_event=n)
        for day, n in {9: 9, 10: 3, 11: 5, 20: 9}.items()
    ]
    matched_df = run("usage_against_billed_seats", events=events, usage=usage)
    assert matched_df.collect() == [(1, date(2026, 5, 1), 1, 1, 2, 1, 2)]


def test_usage_before_churn_counts_only_companies_subscribed_for_full_week(run):
    events = [make_conversion(n, f"2026-05-0{n}") for n in (1, 2)]
    events += [event(n, "voluntary_churn", "2026-05-14") for n in (1, 2)]
    usage = [
        use(1, "2026-05-07", 2),
        use(1, "2026-05-08", 3),
        use(1, "2026-05-15"),
        use(2, "2026-05-07"),
    ]
    assert_same_rows(
        run("usage_before_churn", events=events, usage=usage).collect(),
        [
            ("voluntary_churn", 0, 2, 1, 1, 3, 0.5),
            ("voluntary_churn", 1, 1, 1, 1, 2, 1),
        ],
    )


def test_reactivated_customer_counts_toward_notice_period_but_not_churn(run):
    statuses = [
        "voluntary_churn",
        "active",
        "active",
        "delinquent_churn",
        "active",
        "trial",
    ]
    events = [
        *(make_conversion(company_id, "2026-01-10") for company_id in (1, 2, 3, 4)),
        *(
            event(company_id, "cancellation_scheduled", "2026-03-01")
            for company_id in (1, 2, 3, 4)
        ),
        event(1, "voluntary_churn", "2026-03-11", sub_end_date="2026-03-11"),
        event(2, "voluntary_churn", "2026-03-26", sub_end_date="2026-03-26"),
        event(2, "reactivation", "2026-04-10", 100),
        event(4, "delinquent_churn", "2026-02-20", sub_end_date="2026-02-20"),
        make_conversion(5, "2026-06-01"),
    ]
    customers = [
        customer(company_id, status) for company_id, status in enumerate(statuses, 1)
    ]
    assert_same_rows(
        run(
            "churn_by_engagement",
            customers=customers,
            events=events,
            usage=make_june_usage(5),
        ).collect(),
        [("<2", 4, 1, 0.25, 3, 1, 17.5), ("6+", 1, 0, 0, 0, 0, None)],
    )


def test_revenue_at_risk_counts_account_with_multiple_risk_flags_once(run):
    customers = [
        customer(1, "past_due", customer_success_owner="Ash"),
        customer(2, customer_success_owner="Ash", current_seat_count=95),
        customer(3, "voluntary_churn", customer_success_owner="Ash"),
        customer(4, customer_success_owner="ash"),
        customer(5, "paused", customer_success_owner=" "),
    ]
    events = [
        make_conversion(1, "2026-01-10", 100),
        make_conversion(2, "2026-06-01", 300),
        make_conversion(3, "2026-01-10", 900),
        make_conversion(5, "2026-01-10", 100, currency="EUR"),
    ]
    usage = [*make_june_usage(2), use(5, "2026-06-20")]
    assert_same_rows(
        run(
            "revenue_at_risk", customers=customers, events=events, usage=usage
        ).collect(),
        [
            ("Ash", 2, 400, 100, 100, 100, 300, 1, 100, 0.25),
            ("ash", 1, 0, 0, 0, 0, 0, 1, 0, None),
            (None, 1, 86, 0, 0, 86, 0, 1, 86, 1),
        ],
    )


def test_expansion_shortlist_keeps_top_ten_per_owner_and_breaks_ties_by_lower_id(run):
    # Companies 11 and 12 tie on MRR. 13 and 14 have higher MRR, but 13 already upgraded and 14 is one seat short.
    mrr_by_company = {
        company_id: 10 * min(company_id, 11) for company_id in range(1, 13)
    } | {13: 500, 14: 500, 15: 5}
    customers = [
        *(
            customer(company_id, customer_success_owner="Ash", current_seat_count=90)
            for company_id in range(1, 14)
        ),
        customer(14, customer_success_owner="Ash", current_seat_count=89),
        customer(15, current_seat_count=100),
    ]
    events = [
        make_conversion(company_id, "2026-06-01", amount)
        for company_id, amount in mrr_by_company.items()
    ]
    events.append(event(13, "upgrade", "2026-06-02", 600))
    shortlist_df = run(
        "expansion_shortlist",
        customers=customers,
        events=events,
        usage=make_june_usage(*mrr_by_company),
    )
    assert collect_by_key(
        shortlist_df, "company_id", "customer_success_owner", "priority"
    ) == {
        **{
            company_id: ("Ash", rank)
            for rank, company_id in enumerate([11, 12, 10, 9, 8, 7, 6, 5, 4, 3], 1)
        },
        15: (None, 1),
    }
