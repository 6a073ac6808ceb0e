"""Analyses of the relationship between declining product usage and churn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    median,
    sequence,
)

from seatwise.functions.columns import alias_columns
from seatwise.functions.dates import days_between
from seatwise.functions.numbers import zero_if_null, safe_divide
from seatwise.models.lifecycle import CHURN, CONVERSION, aggregate_milestones
from seatwise.models.usage import filter_usage_in_periods
from seatwise.operators.sieve import prefilter_by_periods
from seatwise.operators.skew import HotKeys
from seatwise.settings import DEFAULT_SETTINGS, Settings


def aggregate_churn_by_engagement_band(signals: DataFrame) -> DataFrame:
    """Aggregate voluntary churn, notices given and withdrawn, and the median notice period by engagement band."""
    customer_count = count("*")
    churner_count = count_if("is_voluntary_churn")
    gave_notice = isnotnull("cancellation_scheduled_date")
    return signals.groupBy("engagement_band").agg(
        customer_count.alias("customers"),
        churner_count.alias("voluntary_churners"),
        safe_divide(churner_count, customer_count).alias("voluntary_churn_rate"),
        count_if(gave_notice).alias("gave_notice"),
        count_if(gave_notice & isnull("churn_type")).alias("stayed_after_notice"),
        # An exact median is cheap here: Spark keeps one counter per distinct value, and these are whole days.
        median("days_cancellation_to_churn").alias("median_notice_days"),
    )


def aggregate_weekly_usage_before_churn(
    events: DataFrame,
    usage_rows: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    lookback_weeks: int = 26,
) -> DataFrame:
    """Aggregate weekly usage over the ``lookback_weeks`` before churn, by churn type.

    Week 0 ends on the churn date. A company is included in a week only if it paid for the full week.
    """
    full_paid_weeks = floor(
        (days_between("conversion.first_paid_date", "churn.churn_date") + 1) / 7
    )
    churners = (
        aggregate_milestones(events.filter(isnotnull("company_id")), CONVERSION, CHURN)
        .filter((col("churn.churn_date") <= settings.as_of) & (full_paid_weeks > 0))
        .select(
            "company_id",
            "churn.churn_type",
            "churn.churn_date",
            least(full_paid_weeks, lit(lookback_weeks)).alias("weeks"),
        )
    )
    max_weeks_before = col("weeks") - 1
    company_counts = (
        churners.groupBy("churn_type", "weeks")
        .count()
        .withColumn("weeks_before", explode(sequence(lit(0), max_weeks_before)))
        .groupBy("churn_type", "weeks_before")
        .agg(F.sum("count").alias("companies"))
    )

    weeks_before = floor(days_between("usage_at", "churn_date") / 7)
    date_range = (date_sub("churn_date", (7 * col("weeks")).cast("int")), "churn_date")
    candidate_usage = prefilter_by_periods(
        usage_rows, churners, "company_id", "usage_at", date_range, step_days=28
    )
    pre_churn_usage = filter_usage_in_periods(
        candidate_usage,
        churners,
        weeks_before.between(0, max_weeks_before),
        HotKeys.of(usage_rows, ["company_id"]),
    )
    measures = {
        "active_companies": count_distinct("company_id"),
        "events": count("*"),
        "credits": F.sum("credit_amount"),
    }
    weekly_usage = pre_churn_usage.groupBy(
        "churn_type", weeks_before.alias("weeks_before")
    ).agg(*alias_columns(measures))
    return (
        company_counts.join(weekly_usage, ["churn_type", "weeks_before"], "left")
        .withColumns({name: zero_if_null(name) for name in measures})
        .withColumn("active_share", safe_divide("active_companies", "companies"))
    )
