"""Product activity across companies."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    date_add,
    datediff,
    explode,
    get,
    grouping_id,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from seatwise.functions.dates import start_of_day, month_start, month_start_of
from seatwise.functions.numbers import zero_if_null, safe_divide, total
from seatwise.models.mrr import get_daily_closing_mrr
from seatwise.operators.ordered import as_of_join
from seatwise.operators.skew import HotKeys
from seatwise.settings import DEFAULT_SETTINGS, Settings
from seatwise.vocabulary import CHURN_TYPES

ROLLUP_LEVELS = ("academic_period", "usage_category", "usage_subcategory")
ROLLUP_EVENTS_PER_TASK = 500_000
TRAILING_DAYS = (1, 7, 30)


def aggregate_usage_rollup(
    usage: DataFrame, hot: HotKeys | None = None, events: int | None = None
) -> DataFrame:
    """Aggregate events, credits, companies and peak users by period, category and subcategory, with subtotals.

    ``depth`` is the number of grouping levels, so 0 is the grand total. The partition count scales with
    the event count to keep task size stable. Pass the ``hot`` company keys and an approximate ``events``
    count if they are cheaper to obtain than by evaluating ``usage``.
    """
    hot = hot or HotKeys.of(usage, ["company_id"])
    events = usage.count() if events is None else events
    num_partitions = max(
        events // ROLLUP_EVENTS_PER_TASK + 1,
        usage.sparkSession.sparkContext.defaultParallelism,
    )
    salted = usage.withColumn(
        "piece", pmod(F.hash("usage_at", "usage_id"), hot.tasks())
    )
    salted_groups = salted.repartition(num_partitions, "company_id", "piece").groupBy(
        *ROLLUP_LEVELS, "company_id", "piece"
    )
    per_company = salted_groups.agg(
        count("*").alias("events"),
        F.sum("credit_amount").alias("credits"),
        F.max("user_count_in_event").alias("peak_users"),
    )

    # Flag only the first row per company in each group, so distinct counts can be computed as sums.
    def flag_first_row(depth: int) -> Column:
        group_key = struct("company_id", *ROLLUP_LEVELS[:depth])
        previous_key = lag(group_key).over(
            Window.partitionBy("company_id").orderBy(*ROLLUP_LEVELS)
        )
        return (isnotnull("company_id") & ~group_key.eqNullSafe(previous_key)).cast(
            "long"
        )

    first_row_flags = {
        f"companies_{depth}": flag_first_row(depth)
        for depth in range(len(ROLLUP_LEVELS) + 1)
    }
    flagged = per_company.repartition(num_partitions, "company_id").withColumns(
        first_row_flags
    )
    # Pre-aggregate to the finest rollup level so the rollup does not expand company-level rows four-fold.
    sum_exprs = [
        F.sum(name).alias(name) for name in ("events", "credits", *first_row_flags)
    ]
    pre_aggregated = flagged.groupBy(*ROLLUP_LEVELS).agg(
        *sum_exprs, F.max("peak_users").alias("peak_users")
    )
    depth = len(ROLLUP_LEVELS) - bit_count(grouping_id())
    totals = pre_aggregated.rollup(*ROLLUP_LEVELS).agg(
        depth.cast("long").alias("depth"),
        F.sum("events").alias("events"),
        total("credits").alias("credits"),
        get(array(*map(F.sum, first_row_flags)), depth).alias("companies"),
        F.max("peak_users").alias("peak_users"),
    )
    return totals.select(
        "depth", *ROLLUP_LEVELS, "events", "credits", "companies", "peak_users"
    )


def count_rolling_active_companies(
    usage_rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return exact counts of active companies over the trailing 1, 7 and 30 days for each calendar day.

    On any date, only a company's most recent active day is counted. Each active day is carried
    forward until the next one, so distinct counts can be computed as sums.
    """
    first_day = month_start_of(settings.first_month)
    max_window_days = max(TRAILING_DAYS)
    usage_at = col("usage_at")
    usage_in_range = usage_rows.filter(
        isnotnull("company_id")
        & (usage_at >= start_of_day(first_day - timedelta(days=max_window_days)))
        & (usage_at < start_of_day(settings.as_of + timedelta(days=1)))
    )
    active_days = usage_in_range.select(
        "company_id", datediff(usage_at, lit(first_day)).alias("day")
    ).distinct()

    next_active_day = lead("day").over(Window.partitionBy("company_id").orderBy("day"))
    span_days = least(next_active_day - col("day"), lit(max_window_days))
    span_counts = (
        active_days.select("day", span_days.alias("days"))
        .groupBy("day", "days")
        .count()
    )
    count_exprs = {
        f"active_{days}d": total("count", col("age") < days) for days in TRAILING_DAYS
    }
    daily_counts = (
        span_counts.withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy((col("day") + col("age")).alias("id"))
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )

    calendar = usage_rows.sparkSession.range(
        0, (settings.as_of - first_day).days + 1, numPartitions=1
    )
    return calendar.join(daily_counts, "id", "left").select(
        date_add(lit(first_day), col("id").cast("int")).alias("activity_date"),
        *(zero_if_null(name).alias(name) for name in count_exprs),
        safe_divide("active_1d", "active_30d").alias("stickiness"),
    )


def aggregate_usage_by_billing_state(usage: DataFrame, events: DataFrame) -> DataFrame:
    """Count usage events per company and month: before billing, after churn, while billed and over the seat count.

    Events are pre-aggregated by day and user count, so even a high-volume company has few enough
    rows for a single task to join to its billing history.
    """
    valid_usage = usage.filter(isnotnull("company_id") & isnotnull("usage_at"))
    terms = get_daily_closing_mrr(events, ["event_type", "seat_count"]).select(
        "company_id",
        col("effective_date").alias("usage_date"),
        col("event_type").isin(*CHURN_TYPES).alias("is_churned"),
        "seat_count",
    )
    daily_counts = valid_usage.groupBy(
        "company_id", "usage_date", "user_count_in_event"
    ).count()
    joined = as_of_join(
        daily_counts,
        terms,
        "company_id",
        "usage_date",
        "terms",
        HotKeys(("company_id",)),
    )

    is_churned = col("terms.is_churned")
    users = col("user_count_in_event")
    seats = col("terms.seat_count")
    excess_users = when(~is_churned & (users > seats), users - seats)
    return joined.groupBy(
        "company_id", month_start("usage_date").alias("usage_month")
    ).agg(
        total("count", is_churned.isNull()).alias("unbilled_events"),
        total("count", is_churned).alias("churned_events"),
        total("count", ~is_churned).alias("billed_events"),
        total("count", excess_users.isNotNull()).alias("over_seat_events"),
        zero_if_null(F.max(excess_users)).alias("max_excess_users"),
    )
