"""Staging models that clean and cast each source, with one output row per input row.

The ``clean_*`` functions are stateless, row-level transforms, so they support both batch and streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from seatwise import vocabulary
from seatwise.functions.text import blank_to_null, lower_case, title_case, upper_case
from seatwise.operators.cleaning import (
    StandardizationRule,
    flag_duplicates,
    standardize,
    with_gbp_amounts,
)
from seatwise.operators.picks import get_earliest_per_key
from seatwise.operators.sieve import BloomFilter
from seatwise.operators.skew import HotKeys
from seatwise.settings import DEFAULT_SETTINGS, Settings
from seatwise.sources.schemas import CUSTOMERS, SUBSCRIPTION_EVENTS, USAGE, Source

_PLAN_RULE = StandardizationRule(title_case, vocabulary.PLANS)

# Rules that map each source's categorical columns to their canonical values.
STANDARDIZATION_RULES = {
    CUSTOMERS.name: {
        "industry": StandardizationRule(title_case, vocabulary.INDUSTRIES),
        "subscription_status": StandardizationRule(lower_case, vocabulary.STATUSES),
        "current_plan_name": _PLAN_RULE,
        "sales_channel": StandardizationRule(lower_case),
    },
    SUBSCRIPTION_EVENTS.name: {
        "event_type": StandardizationRule(lower_case, vocabulary.EVENT_TYPES),
        "plan_name": _PLAN_RULE,
        "previous_plan_name": _PLAN_RULE,
        "billing_period": StandardizationRule(lower_case),
        "currency": StandardizationRule(upper_case, (vocabulary.REPORTING_CURRENCY,)),
        "payment_status": StandardizationRule(lower_case),
    },
    USAGE.name: {
        "usage_category": StandardizationRule(title_case, vocabulary.USAGE_CATEGORIES),
        "source_system": StandardizationRule(lower_case),
    },
}

# Usage rows that match on these columns are duplicates of the same event. The timestamp comes first
# because Spark sorts fastest when the first column resolves most comparisons.
USAGE_EVENT_KEY = (
    "usage_at",
    "company_id",
    "credit_amount",
    "usage_category",
    "user_count_in_event",
)
# Among duplicates, the first row in this order is treated as the original.
USAGE_RECORDED_ORDER = ("created_at", "usage_id")
EVENT_RECORDED_ORDER = ("created_at", "subscription_event_id")


def clean_customers(customers: DataFrame, source: Source = CUSTOMERS) -> DataFrame:
    """Standardize categorical columns in the customer snapshot or change feed, and add ``has_cs_owner``."""
    rules = {
        **STANDARDIZATION_RULES[CUSTOMERS.name],
        "region": blank_to_null,
        "customer_success_owner": blank_to_null,
    }
    columns = source.columns
    columns.insert(
        columns.index("created_at"),
        isnotnull("customer_success_owner").alias("has_cs_owner"),
    )
    return standardize(source.conform(customers), rules).select(*columns)


def clean_subscription_events(
    events: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Standardize categorical columns in the subscription events, and add GBP amount columns."""
    standardized = standardize(
        SUBSCRIPTION_EVENTS.conform(events),
        STANDARDIZATION_RULES[SUBSCRIPTION_EVENTS.name],
    )
    return with_gbp_amounts(
        standardized,
        ["monthly_recurring_revenue", "invoice_amount"],
        settings.gbp_rates,
    )


def clean_usage(usage: DataFrame) -> DataFrame:
    """Standardize categorical columns in the usage rows. Duplicates from retries are not removed."""
    rules = {**STANDARDIZATION_RULES[USAGE.name], "usage_subcategory": blank_to_null}
    return standardize(USAGE.conform(usage), rules).withColumnRenamed(
        "usage_datetime", "usage_at"
    )


def flag_duplicate_usage(
    usage_rows: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Number the rows of each usage event and flag all but the first as duplicates. No rows are dropped."""
    return flag_duplicates(usage_rows, USAGE_EVENT_KEY, USAGE_RECORDED_ORDER, hot_keys)


def deduplicate_usage(usage_rows: DataFrame) -> DataFrame:
    """Keep the earliest row of each usage event, which is the one ``flag_duplicate_usage`` leaves unflagged.

    No row numbering is needed. When a caller selects only the event key, as most do, Spark optimizes
    this to a hash-based DISTINCT over those five columns.
    """
    return get_earliest_per_key(usage_rows, USAGE_EVENT_KEY, USAGE_RECORDED_ORDER)


def deduplicate_usage_with_prefilter(usage_rows: DataFrame) -> DataFrame:
    """Return the same rows as ``deduplicate_usage``, for callers that need columns beyond the event key.

    Key hashes are counted eagerly, so that only candidate duplicates are sorted and shuffled.
    """
    candidate_duplicates, unique_rows = BloomFilter.of_repeated(
        usage_rows, USAGE_EVENT_KEY
    ).split(usage_rows)
    return unique_rows.unionByName(deduplicate_usage(candidate_duplicates))
