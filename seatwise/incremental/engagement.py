"""Point-in-time engagement metrics for each paying account at past month-ends."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    greatest,
    isnotnull,
    lit,
    when,
)

from seatwise.functions.columns import alias_columns
from seatwise.functions.dates import (
    days_between,
    start_of_day,
    month_end_of,
    month_number,
    month_number_of,
)
from seatwise.functions.numbers import zero_if_null, total
from seatwise.models.mrr import is_paying, build_mrr_spans
from seatwise.models.usage import aggregate_daily_usage
from seatwise.operators.joins import union_all
from seatwise.operators.spans import explode_months
from seatwise.settings import DEFAULT_SETTINGS, Settings
from seatwise.sources.tables import Table

WINDOW_DAYS = 30


def compute_month_end_engagement(
    events: DataFrame, usage: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute trailing 30-day usage and days since last usage for the companies paying at each month-end."""
    paying_spans = build_mrr_spans(
        events.filter(isnotnull("company_id")), settings
    ).filter(is_paying())
    daily_usage = aggregate_daily_usage(
        usage.filter(
            col("usage_at")
            < start_of_day(month_end_of(settings.as_of) + timedelta(days=1))
        )
    )
    # A usage day contributes to its own month-end, and to the next one if it is within that trailing window.
    from_month = greatest(
        month_number("usage_date"), lit(month_number_of(settings.first_month))
    )
    last_window_month = month_number(date_add("usage_date", WINDOW_DAYS)) - 1
    usage_spans = daily_usage.withColumns(
        {"from_month": from_month, "to_month": greatest(from_month, last_window_month)}
    )

    # The date range bounds the rows per company, so the aggregation and the window can share one shuffle.
    timeline = union_all(
        [
            paying_spans.select("company_id", "from_month", "to_month", "mrr"),
            usage_spans,
        ]
    )
    in_window = datediff("month_end", "usage_date") < WINDOW_DAYS
    measures = {
        "mrr": F.max("mrr"),
        "events_30d": total("events", in_window),
        "active_days_30d": count_if(in_window),
        "credits_30d": total("credits", in_window),
        "max_concurrent_users_30d": zero_if_null(
            F.max(when(in_window, col("peak_users")))
        ),
    }
    monthly = (
        explode_months(timeline.repartition("company_id"))
        .groupBy("company_id", "month_end")
        .agg(*alias_columns(measures), F.max("usage_date").alias("last_day"))
    )
    idle_days = days_between(
        F.max("last_day").over(Window.partitionBy("company_id").orderBy("month_end")),
        "month_end",
    )
    return monthly.select(
        "month_end",
        "company_id",
        *measures,
        idle_days.alias("days_since_last_usage"),
        coalesce(idle_days > settings.silent_after_days, lit(True)).alias(
            "flag_no_recent_engagement"
        ),
    ).filter(isnotnull("mrr"))


def backfill_engagement(
    events: DataFrame,
    usage: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> Table:
    """Overwrite the monthly partitions from ``first_month`` to ``as_of``, leaving all others unchanged."""
    table = Table(
        events.sparkSession,
        f"{output_dir}/engagement_history",
        partition_by="month_end",
    )
    num_months = (
        month_number_of(settings.as_of) - month_number_of(settings.first_month) + 1
    )
    partitions = {
        month_end_of(settings.first_month, offset).isoformat()
        for offset in range(num_months)
    }
    table.append(
        compute_month_end_engagement(events, usage, settings), replacing=partitions
    )
    return table
