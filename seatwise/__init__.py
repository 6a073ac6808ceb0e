"""Subscription analytics on Apache Spark: trials, revenue, churn, expansion and account health."""

from seatwise.plans.build import Build, mart_table
from seatwise.plans.stored import StoredWarehouse
from seatwise.plans.warehouse import Warehouse
from seatwise.session import build_session
from seatwise.settings import Bands, Settings

__all__ = [
    "Bands",
    "Build",
    "Settings",
    "StoredWarehouse",
    "Warehouse",
    "build_session",
    "mart_table",
]
