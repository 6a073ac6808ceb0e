"""Tests for the rows each data quality check reports, using deliberately invalid input."""

from __future__ import annotations

import pytest

from seatwise.quality import queries
from tests.comparison import assert_same_rows
from tests.rows import customer, event, use, write_sources

# Company 9 has no customer record. Event 3 and usage row 22 are duplicated, and usage row 23 is a retry of 22.
CUSTOMERS = [
    customer(1, " ACTIVE ", industry="school"),
    customer(2, "frozen", industry=None),
]
EVENTS = [
    event(1, "renewal", "2026-01-01", subscription_event_id=1, currency=" eur"),
    event(1, " Renewal", "2026-02-01", subscription_event_id=2, currency="EUR"),
    *[event(9, "refund", "2026-01-01", subscription_event_id=3)] * 2,
    event(9, "renewal", "2026-02-01", subscription_event_id=4, currency="EUR"),
    event(None, "renewal", "2026-01-01", subscription_event_id=5),
    event(None, None, "2026-02-01", subscription_event_id=6, currency=""),
    event(1, "renewal", "2026-03-01", subscription_event_id=7, currency=None),
]
USAGE = [
    use(1, "2026-01-05", category="technical ", usage_id=21),
    *[use(9, "2026-01-05", category="", usage_id=22)] * 2,
    use(9, "2026-01-05", category="", usage_id=23),
    use(None, "2026-01-06", category=None, usage_id=24),
]


@pytest.fixture(scope="module")
def faulty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(tmp_path_factory.mktemp("faulty"), CUSTOMERS, EVENTS, USAGE)


def test_duplicate_events_propagate_to_mart_but_usage_is_deduplicated(
    spark, faulty_dir
):
    assert_same_rows(
        queries.check_unique(spark, faulty_dir).collect(),
        [
            ("stg_subscription_events", "subscription_event_id", "3", 2),
            ("fct_subscription_events", "subscription_event_id", "3", 2),
            ("stg_usage_events", "usage_id", "22", 2),
        ],
    )


def test_not_null_check_reports_ids_of_rows_with_null_company(spark, faulty_dir):
    assert_same_rows(
        queries.check_not_null(spark, faulty_dir).collect(),
        [
            ("stg_subscription_events", "company_id", "5"),
            ("stg_subscription_events", "company_id", "6"),
            ("stg_usage_events", "company_id", "24"),
        ],
    )


def test_accepted_values_check_ignores_case_padding_and_nulls_but_reports_blanks(
    spark, faulty_dir
):
    assert_same_rows(
        queries.check_accepted_values(spark, faulty_dir).collect(),
        [
            ("stg_customers", "subscription_status", "frozen", 1),
            ("stg_subscription_events", "event_type", "refund", 2),
            ("stg_usage_events", "usage_category", "", 3),
        ],
    )


def test_relationships_check_reports_all_orphan_rows_and_ignores_null_keys(
    spark, faulty_dir
):
    orphan_ids = {
        "stg_subscription_events": (3, 3, 4),
        "stg_usage_events": (22, 22, 23),
    }
    assert_same_rows(
        queries.check_relationships(spark, faulty_dir).collect(),
        [
            (relation, "company_id", row_id, 9)
            for relation, ids in orphan_ids.items()
            for row_id in ids
        ],
    )


def test_single_currency_check_counts_blanks_but_ignores_case_padding_and_nulls(
    spark, faulty_dir
):
    assert_same_rows(
        queries.check_single_currency(spark, faulty_dir).collect(), [(9, 2), (None, 2)]
    )
