"""Detect weeks in which an account's credit usage deviates from its own baseline.

Expected usage is the account's weekly rate times the week's *seasonal index*. The index is estimated
from all accounts with equal weight, so a holiday dip across all accounts is not an anomaly and one
very large account cannot dominate it. The rate is estimated from all the account's earlier weeks.
The shorter that history, the more it shrinks towards the population rate and the wider its margin.
No estimate uses later weeks, so a flag never changes as new weeks are added.

Weekly totals are sums of a few unevenly sized events, with a variance that grows with their mean. They
are therefore compared on a square-root scale, relative to the account's own dispersion.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    date_add,
    datediff,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    log,
    sequence,
    sign,
    sqrt,
    when,
)

from seatwise.functions.dates import start_of_day
from seatwise.functions.numbers import zero_if_null, safe_divide, total
from seatwise.settings import DEFAULT_SETTINGS, Settings

_REFERENCE_MONDAY = date(2024, 1, 1)


@dataclass(frozen=True)
class AnomalyConfig:
    """Anomaly detection parameters. None of them excludes an account, week or event from scoring."""

    # Minimum distance from expected usage, in standard deviations, to flag an anomaly.
    threshold: float = 4.0
    # The most recent weeks get full weight, and all earlier weeks get the lower weight.
    recent_weeks: int = 26
    older_weight: float = 0.1
    # Prior strength: this many weeks at the population rate are added to each account's history.
    population_weeks: float = 0.25
    # When fitting, weekly usage is capped at this multiple of the account's typical active week so far.
    # Otherwise one spike would inflate the variance enough to mask the next.
    max_relative_use: float = 4.0
    # This many constant-usage pseudo-accounts smooth the seasonal index towards 1 in weeks with few accounts.
    steady_accounts: float = 5.0


def detect_credit_anomalies(
    usage_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    config: AnomalyConfig = AnomalyConfig(),
) -> DataFrame:
    """Return the account-weeks whose absolute score reaches the threshold, labelled as spikes or drops."""
    anomalies_df = score_weekly_usage(usage_df, settings, config).filter(
        F.abs("score") >= config.threshold
    )
    return anomalies_df.withColumn(
        "direction", when(col("score") > 0, "spike").otherwise("drop")
    )


def score_weekly_usage(
    usage_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    config: AnomalyConfig = AnomalyConfig(),
) -> DataFrame:
    """Score actual against expected credits, from each account's first week to the last complete week.

    Credits are net of reversals. An account with no prior usage has no baseline and scores 0.
    """
    timeline_df = _build_weekly_timeline(
        usage_df, ((settings.as_of - _REFERENCE_MONDAY).days + 1) // 7, config
    )
    # Safe to broadcast: the stats have one row per calendar week, regardless of data volume.
    with_stats_df = timeline_df.join(
        broadcast(_compute_weekly_population_stats(timeline_df, config)), "week"
    )

    capped_credits = col("learnt_credits")
    seasonal_index = col("seasonal_index")
    history_exprs = {
        "past_weeks": lit(1),
        "past_credits": capped_credits,
        "past_events": col("events"),
        "past_index": seasonal_index,
        "past_squares": capped_credits * capped_credits / seasonal_index,
    }
    account_rate = safe_divide("past_credits", "past_index")
    exposure = col("past_index") + config.population_weeks
    smoothed_rate = safe_divide(
        col("past_credits") + config.population_weeks * col("population_rate"), exposure
    )
    sample_dispersion = safe_divide(
        col("past_squares") - account_rate * col("past_credits"),
        account_rate * (col("past_weeks") - 1),
    )
    # With Poisson arrivals, the variance is at least the mean times the average event size.
    dispersion = greatest(sample_dispersion, safe_divide("past_credits", "past_events"))
    # A few events give a poor estimate of event size, and a few weeks a poor estimate of weekly variation.
    small_sample_correction = safe_divide(
        "population_rate", "past_events"
    ) + safe_divide(account_rate, col("past_weeks") ** 2)
    variance = (dispersion + small_sample_correction) * (
        1 + safe_divide(seasonal_index, exposure)
    )
    residual = 2 * (
        sqrt(greatest("credits", lit(0))) - sqrt(smoothed_rate * seasonal_index)
    )
    return _with_weighted_history(with_stats_df, history_exprs, config).select(
        "company_id",
        date_add(lit(_REFERENCE_MONDAY), col("week") * 7).alias("week_start"),
        "credits",
        (smoothed_rate * seasonal_index).alias("expected_credits"),
        seasonal_index,
        zero_if_null(safe_divide(residual, sqrt(variance))).alias("score"),
    )


def _account_week_window() -> WindowSpec:
    return Window.partitionBy("company_id").orderBy("week")


def _build_weekly_timeline(
    usage_df: DataFrame, end_week: int, config: AnomalyConfig
) -> DataFrame:
    """Build a gap-filled weekly series per account. The calendar bounds its length, so windows by account are safe."""
    valid_df = usage_df.filter(
        isnotnull("company_id")
        & (
            col("usage_at")
            < start_of_day(_REFERENCE_MONDAY + timedelta(weeks=end_week))
        )
    )
    week, credits = col("week"), col("credits")
    weekly_usage_df = valid_df.groupBy(
        "company_id",
        floor(datediff("usage_at", lit(_REFERENCE_MONDAY)) / 7)
        .cast("int")
        .alias("week"),
    ).agg(
        total("credit_amount").cast("double").alias("credits"),
        total(sign("credit_amount")).alias("events"),
    )

    gap_weeks = lead(week, 1, end_week).over(_account_week_window()) - week - 1
    offset = col("offset")
    gap_filled_df = (
        weekly_usage_df.withColumn("idle_after", gap_weeks)
        .withColumn("offset", explode(sequence(lit(0), "idle_after")))
        .select(
            "company_id",
            (week + offset).alias("week"),
            when(offset == 0, credits).otherwise(0).alias("credits"),
            when((offset == 0) & (credits > 0), greatest("events", lit(1)))
            .otherwise(0)
            .alias("events"),
        )
    )
    history_window = _account_week_window().rowsBetween(Window.unboundedPreceding, -1)
    baseline_exprs = {
        "typical_credits": exp(
            avg(log(when(credits > 0, credits))).over(history_window)
        ),
        "active_share": avg((credits > 0).cast("int")).over(history_window),
    }
    capped_credits = greatest(
        least(credits, config.max_relative_use * col("typical_credits")), lit(0)
    )
    return gap_filled_df.withColumns(baseline_exprs).withColumn(
        "learnt_credits", capped_credits
    )


def _compute_weekly_population_stats(
    timeline_df: DataFrame, config: AnomalyConfig
) -> DataFrame:
    """Compute each week's seasonal index and the geometric mean of accounts' typical active-week usage."""
    relative_usage = total(safe_divide("learnt_credits", "typical_credits"))
    seasonal_index = (relative_usage + config.steady_accounts) / (
        total("active_share") + config.steady_accounts
    )
    population_rate = exp(avg(log("typical_credits")))
    return timeline_df.groupBy("week").agg(
        seasonal_index.alias("seasonal_index"), population_rate.alias("population_rate")
    )


def _with_weighted_history(
    timeline_df: DataFrame, exprs: Mapping[str, Column], config: AnomalyConfig
) -> DataFrame:
    """Add each expression's weighted sum over the account's earlier weeks.

    Uses two running sums, because Spark recomputes a sliding window frame for every row.
    """
    history_window = _account_week_window().rowsBetween(Window.unboundedPreceding, -1)
    running_sums_df = timeline_df.withColumns(
        {name: F.sum(expr).over(history_window) for name, expr in exprs.items()}
    )
    lagged_sums = {
        name: zero_if_null(lag(name, config.recent_weeks).over(_account_week_window()))
        for name in exprs
    }
    return running_sums_df.withColumns(
        {
            name: col(name) - (1 - config.older_weight) * lagged_sums[name]
            for name in exprs
        }
    )
