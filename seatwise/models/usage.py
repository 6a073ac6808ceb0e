"""Product usage: the usage fact table and per-company aggregates over a period.

``usage_df`` always holds deduplicated events. ``staged_usage_df`` holds cleaned rows that may include
duplicates from retries; functions that take it filter first and then deduplicate the remaining rows.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    size,
    to_date,
    when,
)

from seatwise.functions.columns import alias_columns
from seatwise.functions.dates import (
    start_of_day,
    start_of_next_day,
    month_start,
    month_start_of,
)
from seatwise.functions.numbers import zero_if_null, total
from seatwise.models.lifecycle import (
    CONVERSION,
    TRIAL,
    aggregate_milestones,
    get_trial_outcomes,
)
from seatwise.models.staging import (
    USAGE_EVENT_KEY,
    USAGE_RECORDED_ORDER,
    deduplicate_usage,
)
from seatwise.operators.joins import salted_lookup_join, salt_hot_keys
from seatwise.operators.sieve import prefilter_by_periods
from seatwise.operators.skew import HotKeys

UNPAID_ACCESS_FLAG = "is_post_trial_unconverted_usage"
USAGE_FACT_COLUMNS = (
    "usage_id",
    "company_id",
    "usage_at",
    "usage_date",
    "usage_month",
    "credit_amount",
    "usage_category",
    "usage_subcategory",
    "user_count_in_event",
    "seat_count_at_time",
    "academic_period",
    "source_system",
    UNPAID_ACCESS_FLAG,
)

# Offsets from the reporting date to the start of each trailing window.
_SHORT_LOOKBACK = timedelta(days=29)
_LONG_LOOKBACK = timedelta(days=180)


def with_usage_calendar(usage_df: DataFrame) -> DataFrame:
    """Add ``usage_date`` and ``usage_month`` (midnight on the first day of the month)."""
    return usage_df.withColumns(
        {
            "usage_date": to_date("usage_at"),
            "usage_month": start_of_day(month_start("usage_at")),
        }
    )


def is_after_trial() -> Column:
    """Return whether ``usage_at`` is after midnight at the end of ``trial_end_date``."""
    return col("usage_at") > start_of_next_day("trial_end_date")


def is_within_trial(*, include_closing_midnight: bool = False) -> Column:
    """Return whether ``usage_at`` falls within the trial, including the whole of its first day."""
    usage_at = col("usage_at")
    end = start_of_next_day("trial_end_date")
    return (usage_at >= start_of_day("trial_started_at")) & (
        usage_at <= end if include_closing_midnight else usage_at < end
    )


def get_entitlements(events_df: DataFrame) -> DataFrame:
    """Return ``trial_end_date`` and ``ever_converted`` for each company with a trial or a conversion."""
    return aggregate_milestones(events_df, TRIAL, CONVERSION).select(
        "company_id",
        "trial.trial_end_date",
        isnotnull("conversion").alias("ever_converted"),
    )


def flag_unpaid_access(
    usage_df: DataFrame, entitlements_df: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Flag post-trial usage by companies that never converted; null if their trial end date is unknown."""
    joined_df = salted_lookup_join(
        usage_df, entitlements_df, "company_id", "left", spread_by="usage_at", hot=hot
    )
    return joined_df.select(*usage_df.columns, _unpaid_access_flag())


def _unpaid_access_flag() -> Column:
    return (
        when(col("ever_converted"), False)
        .otherwise(is_after_trial())
        .alias(UNPAID_ACCESS_FLAG)
    )


def build_usage_fact(
    staged_usage_df: DataFrame,
    events_df: DataFrame,
    hot: HotKeys | None = None,
    hot_event_keys: HotKeys | None = None,
) -> DataFrame:
    """Build the usage fact table: one row per event, with its date, month and unpaid-access flag.

    Usage is shuffled and sorted once, by company, for both the deduplication and the join.
    ``hot`` companies are salted on the event key, which keeps an event's duplicates in one partition.
    Only ``hot_event_keys``, which that salt cannot distribute, are deduplicated beforehand.
    """
    hot = hot or HotKeys.of(staged_usage_df, ["company_id"])
    hot_event_keys = hot_event_keys or hot.narrowed(staged_usage_df, USAGE_EVENT_KEY)
    if hot_event_keys.found:
        is_hot_event = hot_event_keys.is_hot()
        staged_usage_df = staged_usage_df.filter(~is_hot_event).unionByName(
            deduplicate_usage(staged_usage_df.filter(is_hot_event))
        )

    salted_df, entitlements_df, join_keys = salt_hot_keys(
        staged_usage_df, get_entitlements(events_df), hot, F.hash(*USAGE_EVENT_KEY)
    )
    event_window = Window.partitionBy(
        *join_keys, *(name for name in USAGE_EVENT_KEY if name not in join_keys)
    )
    row_number = F.row_number().over(
        event_window.orderBy(*map(asc_nulls_last, USAGE_RECORDED_ORDER))
    )
    deduplicated_df = (
        salted_df.repartition(*join_keys)
        .withColumn("instance", row_number)
        .filter("instance = 1")
    )
    flagged_df = deduplicated_df.join(entitlements_df, join_keys, "left").select(
        "*", _unpaid_access_flag()
    )
    return with_usage_calendar(flagged_df).select(*USAGE_FACT_COLUMNS)


def filter_usage_in_periods(
    staged_usage_df: DataFrame,
    periods_df: DataFrame,
    condition: Column,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the distinct events that meet ``condition`` when joined to ``periods_df`` (one row per company)."""
    event_keys_df = staged_usage_df.select(*USAGE_EVENT_KEY)
    joined_df = salted_lookup_join(
        event_keys_df, periods_df, "company_id", "inner", spread_by="usage_at", hot=hot
    )
    return joined_df.filter(condition).distinct()


def get_unconverted_trials(events_df: DataFrame) -> DataFrame:
    """Return ``trial_end_date`` for each company that had a trial and never converted."""
    return (
        get_trial_outcomes(events_df)
        .filter(~col("ever_converted"))
        .select("company_id", "trial_end_date")
    )


def get_unpaid_usage(
    staged_usage_df: DataFrame, unconverted_trials_df: DataFrame
) -> DataFrame:
    """Return the deduplicated events that occurred after an unconverted trial ended, with its end date."""
    joined_df = salted_lookup_join(
        staged_usage_df,
        unconverted_trials_df,
        "company_id",
        "inner",
        spread_by="usage_at",
    )
    return deduplicate_usage(joined_df.filter(is_after_trial()))


def compute_trial_engagement(
    trials_df: DataFrame,
    staged_usage_df: DataFrame,
    *,
    include_closing_midnight: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add event, credit, category and active-day totals to each trial. Trials with no usage get zeros."""
    periods_df = trials_df.select("company_id", "trial_started_at", "trial_end_date")
    in_trial = is_within_trial(include_closing_midnight=include_closing_midnight)
    bounds = ("trial_started_at", start_of_next_day("trial_end_date"))
    candidates_df = prefilter_by_periods(
        staged_usage_df, periods_df, "company_id", "usage_at", bounds, step_days=7
    )

    def aggregate_by_company(
        df: DataFrame,
        hot_keys: HotKeys,
        count_distinct: Callable[[Column | str], Column],
    ) -> DataFrame:
        measures = {
            "trial_usage_events": count("*"),
            "trial_credits": F.round(F.sum("credit_amount"), 1),
            "trial_categories_touched": count_distinct("usage_category").cast("long"),
            "trial_active_days": count_distinct(to_date("usage_at")).cast("long"),
        }
        return (
            filter_usage_in_periods(df, periods_df, in_trial, hot_keys)
            .groupBy("company_id")
            .agg(*alias_columns(measures))
        )

    # A non-hot company fits in one task, so its join, deduplication and aggregation share one shuffle.
    hot = hot or HotKeys.of(staged_usage_df, ["company_id"])
    totals_df = aggregate_by_company(
        candidates_df.filter(~hot.is_hot()),
        HotKeys(hot.keys),
        lambda column: size(collect_set(column)),
    )
    if hot.found:
        hot_totals_df = aggregate_by_company(
            candidates_df.filter(hot.is_hot()), hot, F.count_distinct
        )
        # The two sides are disjoint. dropDuplicates tells Spark the key is unique, so it can prune unused totals.
        totals_df = (
            totals_df.unionByName(hot_totals_df)
            .repartition("company_id")
            .dropDuplicates(["company_id"])
        )
    return trials_df.join(totals_df, "company_id", "left").withColumns(
        {name: zero_if_null(name) for name in totals_df.columns[1:]}
    )


def aggregate_trial_usage(
    trials_df: DataFrame, staged_usage_df: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Aggregate trial usage for the customer dimension, including events at midnight at the end of the trial."""
    engagement_df = compute_trial_engagement(
        trials_df, staged_usage_df, include_closing_midnight=True, hot=hot
    )
    return engagement_df.select(
        "company_id", "trial_usage_events", "trial_credits", "trial_categories_touched"
    )


def filter_usage_between(
    usage_df: DataFrame, start_date: date, end_date: date | None = None
) -> DataFrame:
    """Return usage from ``start_date`` onwards, up to and including ``end_date`` if given.

    The bounds are applied to two columns: the ``usage_at`` predicates are pushed down to the raw
    table scan, and the ``usage_month`` predicates prune partitions of the stored fact table.
    """
    usage_at = col("usage_at")
    usage_month = col("usage_month")
    in_range = (usage_at >= start_of_day(start_date)) & (
        usage_month >= start_of_day(month_start_of(start_date))
    )
    if end_date is not None:
        end = start_of_day(end_date + timedelta(days=1))
        in_range &= (usage_at < end) & (usage_month < end)
    return usage_df.filter(in_range)


def aggregate_daily_usage(usage_df: DataFrame) -> DataFrame:
    """Aggregate usage by company and day, excluding rows with a null company or timestamp.

    Each company has at most one row per day regardless of its usage volume, so the result can be
    joined or windowed by company without skew.
    """
    valid_df = usage_df.filter(isnotnull("company_id") & isnotnull("usage_at"))
    return valid_df.groupBy("company_id", "usage_date").agg(
        count("*").alias("events"),
        F.sum("credit_amount").alias("credits"),
        F.max("user_count_in_event").alias("peak_users"),
        F.max("usage_at").alias("last_usage_at"),
    )


def period_aggregates(suffix: str, in_period: Column) -> dict[str, Column]:
    """Return aggregates named ``*_<suffix>`` over the ``aggregate_daily_usage`` rows matching ``in_period``."""
    return {
        f"events_{suffix}": total("events", in_period),
        f"active_days_{suffix}": count_if(in_period),
        f"credits_{suffix}": F.round(total("credits", in_period), 1),
        f"max_concurrent_users_{suffix}": F.max(when(in_period, col("peak_users"))),
    }


def aggregates_30d(as_of: date) -> dict[str, Column]:
    """Return ``period_aggregates`` for the 30 days ending on ``as_of``."""
    return period_aggregates(
        "30d", col("usage_date").between(as_of - _SHORT_LOOKBACK, as_of)
    )


def aggregates_180d(as_of: date) -> dict[str, Column]:
    """Return ``period_aggregates`` and ``last_usage_at`` from 180 days before ``as_of``, with no upper bound."""
    in_period = col("usage_date") >= as_of - _LONG_LOOKBACK
    return {
        **period_aggregates("180d", in_period),
        "last_usage_at": F.max(when(in_period, col("last_usage_at"))),
    }


def aggregate_usage_30d(usage_df: DataFrame, as_of: date) -> DataFrame:
    """Compute ``aggregates_30d`` for each company with usage in that window."""
    daily_df = aggregate_daily_usage(
        filter_usage_between(usage_df, as_of - _SHORT_LOOKBACK, as_of)
    )
    return daily_df.groupBy("company_id").agg(*alias_columns(aggregates_30d(as_of)))


def aggregate_usage_180d(usage_df: DataFrame, as_of: date) -> DataFrame:
    """Compute ``aggregates_180d`` for each company with usage in that window."""
    return aggregate_trailing_usage(usage_df, as_of).select(
        "company_id", *aggregates_180d(as_of)
    )


def aggregate_trailing_usage(usage_df: DataFrame, as_of: date) -> DataFrame:
    """Compute ``aggregates_30d`` and ``aggregates_180d`` in a single scan of the longer window."""
    daily_df = aggregate_daily_usage(
        filter_usage_between(usage_df, as_of - _LONG_LOOKBACK)
    )
    return daily_df.groupBy("company_id").agg(
        *alias_columns(aggregates_30d(as_of) | aggregates_180d(as_of))
    )
