"""Audits for out-of-order subscription events and for usage rows removed by deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    size,
    sort_array,
    struct,
    when,
)

from seatwise.functions.columns import is_true
from seatwise.functions.dates import seconds_between
from seatwise.models.lifecycle import is_event_type, with_company_history
from seatwise.models.staging import (
    EVENT_RECORDED_ORDER,
    USAGE_EVENT_KEY,
    USAGE_RECORDED_ORDER,
)
from seatwise.operators.joins import salted_lookup_join, prefilter_by_keys
from seatwise.operators.picks import earliest
from seatwise.session import checkpoint
from seatwise.vocabulary import CHURN_TYPES

_RECURRING_TYPES = ("renewal", "upgrade", "downgrade")
_SUBSCRIPTION_START_TYPES = ("converted", "reactivation")


def find_lifecycle_order_violations(events_df: DataFrame) -> DataFrame:
    """Return one row per event and violated lifecycle rule, based on the company's previously recorded events."""
    lifecycle_df = events_df.filter(
        is_event_type(
            "trial_start", *_SUBSCRIPTION_START_TYPES, *_RECURRING_TYPES, *CHURN_TYPES
        )
        & isnotnull("company_id")
        & isnotnull("created_at")
    ).select("subscription_event_id", "company_id", "event_type", "created_at")

    is_trial = is_event_type("trial_start")
    is_conversion = is_event_type("converted")
    is_churn = is_event_type(*CHURN_TYPES)
    is_recurring = is_event_type(*_RECURRING_TYPES)
    history_flags = {
        "had_trial": when(is_trial, True),
        "had_converted": when(is_conversion, True),
        "was_gone": when(is_churn, True).when(
            is_event_type(*_SUBSCRIPTION_START_TYPES), False
        ),
    }
    history_df = with_company_history(lifecycle_df, EVENT_RECORDED_ORDER, history_flags)

    had_trial, had_converted, was_churned = map(is_true, history_flags)
    rules = {
        "repeated_trial": is_trial & had_trial,
        "repeated_conversion": is_conversion & had_converted,
        "conversion_without_trial": is_conversion & ~had_trial,
        "before_conversion": (is_recurring | is_churn) & ~had_converted,
        "billed_after_churn": is_recurring & was_churned,
        "reactivation_without_churn": is_event_type("reactivation") & ~was_churned,
    }
    violated_rule = explode(
        array(*(when(is_violated, name) for name, is_violated in rules.items()))
    )
    return history_df.select(
        "subscription_event_id",
        violated_rule.alias("rule_name"),
        "company_id",
        "event_type",
        "created_at",
    ).filter(isnotnull("rule_name"))


def find_duplicate_usage_groups(usage_df: DataFrame) -> DataFrame:
    """Return the retained id and a summary of the dropped rows for each duplicated usage event.

    Duplicates are found eagerly with a fixed-size aggregate, which also captures both ids of an event
    sent twice. Ids are collected only for the few events sent more often. ``dropped_ids`` concatenates them,
    so it grows with an event's distinct ids; ``find_dropped_usage_ids`` returns one id per row instead.
    """
    groups_df = usage_df.groupBy(*USAGE_EVENT_KEY).agg(
        (count("*") - 1).alias("dropped_rows"),
        earliest(USAGE_RECORDED_ORDER, []).alias("kept"),
        F.max("created_at").alias("last_recorded_at"),
        array_distinct(array(F.min("usage_id"), F.max("usage_id"))).alias("outer_ids"),
    )
    retained_id = col("kept.usage_id")
    dropped_count = col("dropped_rows")
    duplicates_df = checkpoint(
        groups_df.filter(dropped_count > 0).withColumn(
            "event", struct(*USAGE_EVENT_KEY)
        )
    )

    large_groups_df = duplicates_df.filter(
        (dropped_count > 1) & (size("outer_ids") > 1)
    )
    candidates_df = prefilter_by_keys(
        usage_df, large_groups_df, USAGE_EVENT_KEY, large_groups_df.count()
    )
    ids_df = candidates_df.select(
        struct(*USAGE_EVENT_KEY).alias("event"), "usage_id"
    ).distinct()
    id_lists_df = (
        ids_df.join(large_groups_df, "event", "left_semi")
        .groupBy("event")
        .agg(collect_list("usage_id").alias("ids"))
    )

    dropped_ids = sort_array(
        array_remove(coalesce("ids", "outer_ids"), retained_id)
    ).cast("array<string>")
    return duplicates_df.join(id_lists_df, "event", "left").select(
        retained_id.alias("kept_usage_id"),
        "company_id",
        "usage_at",
        dropped_count,
        array_join(dropped_ids, ",").alias("dropped_ids"),
        (col("credit_amount") * dropped_count).alias("dropped_credits"),
        seconds_between(col("kept.created_at"), col("last_recorded_at")).alias(
            "spread_seconds"
        ),
    )


def find_dropped_usage_ids(usage_df: DataFrame) -> DataFrame:
    """Map each usage id dropped by deduplication to the retained id. Row size does not grow with duplicate count."""
    # Struct equality is null-safe for each field, so the composite event key can be used as a single join key.
    keyed_df = usage_df.select(
        struct(*USAGE_EVENT_KEY).alias("event"), *USAGE_RECORDED_ORDER
    )
    groups_df = usage_df.groupBy(*USAGE_EVENT_KEY).agg(
        earliest(USAGE_RECORDED_ORDER, [])["usage_id"].alias("kept_usage_id"),
        (F.min("usage_id") != F.max("usage_id")).alias("has_other_ids"),
    )
    duplicates_df = groups_df.filter("has_other_ids").select(
        struct(*USAGE_EVENT_KEY).alias("event"), "kept_usage_id"
    )
    matched_df = salted_lookup_join(
        keyed_df, duplicates_df, "event", "inner", spread_by="usage_id"
    )
    dropped_df = matched_df.filter(col("usage_id") != col("kept_usage_id"))
    return dropped_df.select(
        "usage_id", "kept_usage_id", "event.company_id", "event.usage_at"
    ).distinct()
