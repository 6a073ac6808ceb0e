"""Forecast month-end MRR from the trailing 12-month trend, adjusted for seasonality in account acquisition.

Seasonality is estimated from the number of accounts that start paying each month. That is far more
stable than their MRR, which one large deal can skew.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame

from seatwise.analytics.revenue import aggregate_monthly_movements
from seatwise.functions.dates import month_end_of, month_number_of, month_start_of
from seatwise.functions.numbers import zero_if_null
from seatwise.learning.accounts import (
    HORIZON_MONTHS,
    get_training_cutoff,
    filter_recorded_by,
)
from seatwise.models.mrr import aggregate_monthly_mrr, build_mrr_spans
from seatwise.results import create_summary_df
from seatwise.settings import DEFAULT_SETTINGS, Settings

FITTED_YEARS = 2


def forecast_mrr(
    events_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    horizon_months: int = HORIZON_MONTHS,
) -> DataFrame:
    """Return linear baseline and seasonal MRR forecasts for the ``horizon_months`` after the month of ``as_of``.

    Spark aggregates the log to five movement types for each of 25 months, and the model is fitted on the driver.
    """
    opening_month = month_start_of(settings.as_of, -12 * FITTED_YEARS)
    net_change, acquired_mrr, acquired_accounts = np.zeros((3, 12 * FITTED_YEARS + 1))
    for row in sorted(
        aggregate_monthly_movements(
            build_mrr_spans(events_df, replace(settings, first_month=opening_month))
        ).collect()
    ):
        month_index = row.from_month - month_number_of(opening_month)
        net_change[month_index] += float(row.step)
        if row.movement in ("new_mrr", "reactivation_mrr"):
            acquired_mrr[month_index] += float(row.step)
            acquired_accounts[month_index] += row.companies

    month_offsets = np.arange(horizon_months)
    linear_trend = net_change.sum() + (month_offsets + 1) * net_change[-12:].mean()
    seasonal_adjustment = acquired_mrr[-12:].mean() * (
        _estimate_seasonal_factors(acquired_accounts[1:])[month_offsets % 12] - 1
    )
    month_ends = [month_end_of(settings.as_of, n + 1) for n in range(horizon_months)]
    rows = zip(
        month_ends,
        linear_trend.tolist(),
        (linear_trend + seasonal_adjustment.cumsum()).tolist(),
    )
    return create_summary_df(
        events_df.sparkSession,
        rows,
        "month_end date, baseline_mrr double, forecast_mrr double",
    )


def backtest_mrr(
    events_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare actual MRR for the six months up to ``as_of`` with a forecast made at the training cutoff."""
    cutoff = get_training_cutoff(settings)
    forecast_df = forecast_mrr(
        filter_recorded_by(events_df, cutoff), replace(settings, as_of=cutoff)
    )
    actual_df = aggregate_monthly_mrr(
        build_mrr_spans(events_df, replace(settings, first_month=cutoff))
    )
    return forecast_df.join(actual_df, "month_end", "left").select(
        "month_end",
        zero_if_null("mrr").alias("actual_mrr"),
        "baseline_mrr",
        "forecast_mrr",
    )


def _estimate_seasonal_factors(monthly_counts: np.ndarray) -> np.ndarray:
    """Estimate each month's ratio to the yearly mean, smoothed with one flat pseudo-year to reduce noise."""
    yearly_factors = [
        year / year.mean() for year in monthly_counts.reshape(-1, 12) if year.all()
    ]
    return np.mean([*yearly_factors, np.ones(12)], axis=0)
