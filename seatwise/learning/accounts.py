"""Features and labels for predicting voluntary churn and upgrades of paying accounts over six months.

Features are computed at *snapshots*, month-ends six months apart, using only the rows recorded
by then. Earlier snapshots are used for training and the last one, the cutoff, is scored, so data
recorded after the cutoff cannot leak into a score.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    datediff,
    explode,
    isnotnull,
    isnull,
    last_day,
    lit,
    to_date,
    when,
)

from seatwise.functions.dates import start_of_day, month_end_of
from seatwise.functions.numbers import zero_if_null, safe_divide
from seatwise.learning.propensity import CATEGORICAL_FEATURES, ModelSpec
from seatwise.models.lifecycle import is_event_type
from seatwise.models.mrr import SAME_DAY_PRECEDENCE, is_paying, get_mrr_changes
from seatwise.models.reports import plan_seat_cap
from seatwise.models.staging import USAGE_EVENT_KEY
from seatwise.operators.joins import union_all
from seatwise.operators.picks import latest
from seatwise.session import checkpoint
from seatwise.settings import DEFAULT_SETTINGS, Settings

HORIZON_MONTHS = 6
TRAINING_SNAPSHOTS = 3
LOOKBACK_DAYS = 180

CHURN_RISK = ModelSpec(
    name="churn_risk",
    label="churned",
    predictors={
        "log1p(known_events_90d)": 1.0,
        "log1p(known_events_180d)": 0.3,
        "log1p(known_events_30d)": 0.1,
        "days_since_notice < 90": 2.0,
        "days_since_failed_payment < 180": 0.15,
        "is_annual": 0.3,
    },
    baseline="-events_90d",
)

UPGRADE_PROPENSITY = ModelSpec(
    name="upgrade_propensity",
    label="upgraded",
    predictors={
        "least(greatest(known_capacity, 0), 1.25)": 2.0,
        "is_near_cap": 1.0,
        "known_capacity > 0": 1.0,
        "log1p(known_events_90d)": 0.15,
        "is_annual": 0.1,
    },
    baseline="capacity",
)


def get_training_cutoff(settings: Settings) -> date:
    """Return the latest month-end whose six-month horizon ends by the month of ``as_of``."""
    return month_end_of(settings.as_of, -HORIZON_MONTHS)


def filter_recorded_by(df: DataFrame, cutoff: date) -> DataFrame:
    """Keep rows with a non-null ``created_at`` on or before the ``cutoff`` date."""
    return df.filter(col("created_at") < start_of_day(cutoff + timedelta(days=1)))


def label_paying_accounts(
    events_df: DataFrame,
    snapshots: Sequence[date],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return ``capacity`` and the churn and upgrade labels for each company paying at each snapshot.

    ``known_capacity``, ``is_near_cap`` and ``is_annual`` reflect the subscription terms as
    recorded at the snapshot, which late-arriving events may since have superseded.
    """
    subscription_columns = ["event_type", "plan_name", "seat_count", "billing_period"]
    capacity = zero_if_null(
        safe_divide("seat_count", plan_seat_cap("plan_name", settings))
    )
    changes_df = get_mrr_changes(
        events_df.filter(isnotnull("company_id")), subscription_columns
    ).withColumn("capacity", capacity)
    snapshot = col("snapshot")
    effective_date = col("effective_date")
    in_horizon = (effective_date > snapshot) & (
        effective_date <= last_day(add_months(snapshot, HORIZON_MONTHS))
    )
    order_by = ["effective_date", *SAME_DAY_PRECEDENCE]
    was_known = (effective_date <= snapshot) & (to_date("created_at") <= snapshot)
    states_df = (
        _explode_snapshots(changes_df, snapshots)
        .groupBy("company_id", "snapshot")
        .agg(
            latest(order_by, ["mrr", "capacity"], effective_date <= snapshot).alias(
                "actual"
            ),
            latest(order_by, ["capacity", "billing_period"], was_known).alias("known"),
            (count_if(in_horizon & is_event_type("voluntary_churn")) > 0).alias(
                "churned"
            ),
            (count_if(in_horizon & is_event_type("upgrade")) > 0).alias("upgraded"),
        )
    )
    return states_df.select(
        "company_id",
        "snapshot",
        "churned",
        "upgraded",
        "actual.mrr",
        "actual.capacity",
        col("known.capacity").alias("known_capacity"),
        (col("known.capacity") >= settings.expansion_min_capacity).alias("is_near_cap"),
        (col("known.billing_period") == "annual").alias("is_annual"),
    ).filter(is_paying())


def build_behaviour_features(
    events_df: DataFrame, usage_df: DataFrame, snapshots: Sequence[date]
) -> DataFrame:
    """Aggregate usage, cancellation notices and failed payments per company over each snapshot's lookback window."""

    def select_lookback_rows(df: DataFrame, timestamp_column: str) -> DataFrame:
        start = start_of_day(min(snapshots) - timedelta(days=LOOKBACK_DAYS))
        in_range_df = filter_recorded_by(df, max(snapshots)).filter(
            isnotnull("company_id") & (col(timestamp_column) >= start)
        )
        with_age_df = _explode_snapshots(in_range_df, snapshots).withColumn(
            "age", datediff("snapshot", timestamp_column)
        )
        return with_age_df.filter(
            col("age").between(0, LOOKBACK_DAYS - 1)
            & (to_date("created_at") <= col("snapshot"))
        )

    risk_events_df = select_lookback_rows(
        events_df.filter(is_event_type("cancellation_scheduled", "payment_failed")),
        "created_at",
    )
    recent_usage_df = (
        select_lookback_rows(usage_df, "usage_at")
        .select(*USAGE_EVENT_KEY, "snapshot", "age")
        .distinct()
    )
    signals_df = union_all(
        [
            risk_events_df.select("company_id", "snapshot", "age", "event_type"),
            recent_usage_df,
        ]
    )
    age = col("age")
    is_usage = isnull("event_type")
    return signals_df.groupBy("company_id", "snapshot").agg(
        *(
            count_if(is_usage & (age < days)).alias(f"known_events_{days}d")
            for days in (30, 90, LOOKBACK_DAYS)
        ),
        F.min(when(is_event_type("cancellation_scheduled"), age)).alias(
            "days_since_notice"
        ),
        F.min(when(is_event_type("payment_failed"), age)).alias(
            "days_since_failed_payment"
        ),
    )


def build_account_datasets(
    customers_df: DataFrame,
    events_df: DataFrame,
    usage_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> tuple[DataFrame, DataFrame]:
    """Build a training set from before the cutoff and a holdout set of accounts paying at the cutoff.

    Training labels come only from events recorded by the cutoff. The holdout accounts and
    their labels come from the full log.
    """
    cutoff = get_training_cutoff(settings)
    train_snapshots = [
        month_end_of(cutoff, -HORIZON_MONTHS * step)
        for step in range(1, TRAINING_SNAPSHOTS + 1)
    ]
    labelled_df = union_all(
        [
            label_paying_accounts(
                filter_recorded_by(events_df, cutoff), train_snapshots, settings
            ),
            label_paying_accounts(events_df, [cutoff], settings),
        ]
    )
    behaviour_df = build_behaviour_features(
        events_df, usage_df, [*train_snapshots, cutoff]
    )
    joined_df = labelled_df.join(behaviour_df, ["company_id", "snapshot"], "left")
    examples_df = checkpoint(
        joined_df.join(
            customers_df.select("company_id", *CATEGORICAL_FEATURES),
            "company_id",
            "left",
        )
    )
    return examples_df.filter(col("snapshot") < cutoff), examples_df.filter(
        col("snapshot") == cutoff
    )


def _explode_snapshots(df: DataFrame, snapshots: Sequence[date]) -> DataFrame:
    return df.withColumn("snapshot", explode(lit(list(snapshots))))
