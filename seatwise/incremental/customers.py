"""Current and historical customer tables, built from the snapshot and its change feed.

A company's versions are ordered by ``updated_at`` and then by ``update_id``. The snapshot row has
no update id, so change feed rows take precedence on ties. Arrival order is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, isnull, struct

from seatwise.models.staging import clean_customers
from seatwise.operators.ordered import with_previous_values
from seatwise.operators.picks import get_latest_per_key
from seatwise.operators.skew import HotKeys
from seatwise.sources.schemas import CUSTOMER_UPDATES
from seatwise.sources.tables import KeyedTable

VERSION_ORDER = ("updated_at", "update_id")
TRACKED_COLUMNS = (
    "subscription_status",
    "current_plan_name",
    "current_seat_count",
    "customer_success_owner",
)


class CurrentCustomersTable:
    """The cleaned customer table, updated incrementally from the change feed.

    Deleted companies are kept as tombstones, so a late-arriving older version cannot
    reinsert them.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = KeyedTable(
            spark, f"{output_dir}/current_customers", ["company_id"]
        )

    def seed(self, snapshot: DataFrame) -> CurrentCustomersTable:
        """Clean and write the raw snapshot, unless the table already exists."""
        if not self.table.exists:
            self.table.replace(_snapshot_to_versions(snapshot))
        return self

    def apply(self, updates: DataFrame) -> None:
        """Upsert raw change feed rows. Idempotent, because the latest version is always kept."""
        versions = self.table.with_stored(_change_feed_to_versions(updates))
        self.table.upsert(get_latest_per_key(versions, ["company_id"], VERSION_ORDER))

    def read(self) -> DataFrame:
        """Return the non-deleted companies, with the ``stg_customers`` schema."""
        return (
            self.table.read().filter(~col("is_deleted")).drop("update_id", "is_deleted")
        )


def build_scd2_history(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, with one row per company and period of unchanged ``TRACKED_COLUMNS``.

    ``valid_to`` is exclusive, and null for the current row. A delete closes a period without opening another.
    """
    versions = (
        _snapshot_to_versions(snapshot)
        .unionByName(_change_feed_to_versions(updates))
        .filter(isnotnull("updated_at"))
    )
    states = versions.select(
        "company_id",
        *VERSION_ORDER,
        struct("is_deleted", *TRACKED_COLUMNS).alias("state"),
    )
    deduplicated = get_latest_per_key(
        states, ["company_id", "updated_at"], ["update_id"]
    ).drop("update_id")

    hot_keys = HotKeys.of(updates, ["company_id"])
    with_previous_state = with_previous_values(
        deduplicated,
        ["company_id"],
        ["updated_at"],
        {"state_before": col("state")},
        hot_keys,
    )
    changes = with_previous_state.filter(
        ~col("state").eqNullSafe(col("state_before"))
    ).drop("state_before")
    periods = with_previous_values(
        changes,
        ["company_id"],
        [desc("updated_at")],
        {"valid_to": col("updated_at")},
        hot_keys,
    )
    return periods.filter(~col("state.is_deleted")).select(
        "company_id",
        col("updated_at").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
        *(f"state.{name}" for name in TRACKED_COLUMNS),
    )


def _snapshot_to_versions(snapshot: DataFrame) -> DataFrame:
    return clean_customers(snapshot).selectExpr(
        "CAST(NULL AS bigint) AS update_id", "*", "false AS is_deleted"
    )


def _change_feed_to_versions(updates: DataFrame) -> DataFrame:
    return clean_customers(updates, CUSTOMER_UPDATES).drop("synced_at")
