"""Tests for the number of times a build shuffles the usage data."""

from __future__ import annotations

import pytest

from seatwise import Build, Warehouse
from seatwise.quality.quarantine import Quarantine
from seatwise.sources.schemas import CUSTOMERS, SUBSCRIPTION_EVENTS, USAGE
from tests.rows import customer, make_df, make_trial
from tests.traffic import NUM_COMPANIES, measure_shuffle_ratio, generate_raw_usage


@pytest.fixture
def warehouse(spark) -> Warehouse:
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return Warehouse.from_frames(
        {
            CUSTOMERS.name: make_df(
                session, CUSTOMERS, map(customer, range(NUM_COMPANIES))
            ),
            SUBSCRIPTION_EVENTS.name: make_df(
                session,
                SUBSCRIPTION_EVENTS,
                [make_trial(1, "2025-01-01", "2025-01-08")],
            ),
            USAGE.name: generate_raw_usage(session),
        }
    )


def test_writing_usage_fact_shuffles_usage_once(warehouse, tmp_path):
    build = Build(warehouse, str(tmp_path))
    assert (
        measure_shuffle_ratio(
            warehouse.raw(USAGE), lambda: build.run(["fct_usage_events"], checks=False)
        )
        < 1.4
    )


def test_quarantine_validation_shuffles_usage_once(warehouse, tmp_path):
    quarantine = Quarantine(warehouse.spark, str(tmp_path))
    assert (
        measure_shuffle_ratio(
            warehouse.raw(USAGE), lambda: quarantine.screen(warehouse)
        )
        < 1.4
    )
    assert quarantine.kept()[USAGE.name].count() == warehouse.raw(USAGE).count()
