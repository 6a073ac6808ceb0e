"""Job entry points for each model. ``data_dir`` is a source directory or a built warehouse.

Trained models, scores and holdout metrics are written to ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from seatwise.functions.dates import month_end_of, month_start_of
from seatwise.learning import (
    accounts,
    anomalies,
    forecast,
    lifetime_value,
    segments,
    trials,
)
from seatwise.learning.propensity import PropensityModel
from seatwise.models.staging import clean_usage, deduplicate_usage
from seatwise.models.usage import filter_usage_between
from seatwise.plans.stored import open_warehouse
from seatwise.plans.warehouse import Warehouse
from seatwise.results import with_float_amounts
from seatwise.session import checkpoint, new_run_dir
from seatwise.settings import DEFAULT_SETTINGS, Settings
from seatwise.sources.schemas import METERED_USAGE
from seatwise.sources.tables import Table


def conversion_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the conversion odds ratio for each type of trial engagement, controlling for the others."""
    return trials.estimate_conversion_effects(
        open_warehouse(spark, data_dir).rpt_trial_activation
    )


def trial_conversion_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict conversion probability for trials that ended in the last twelve months, training on earlier ones."""
    warehouse = open_warehouse(spark, data_dir, settings)
    examples_df = checkpoint(
        trials.build_trial_examples(
            warehouse.stg_customers, warehouse.events, warehouse.usage_rows
        )
    )
    trial_end_date = col("trial_end_date")
    split_date = month_start_of(settings.as_of, -11)
    model = PropensityModel(
        spark, output_dir or new_run_dir(spark, "model"), trials.TRIAL_CONVERSION
    )
    model.train(examples_df.filter(trial_end_date < split_date))
    return model.evaluate(
        examples_df.filter(trial_end_date.between(split_date, settings.as_of)),
        ["company_id", "ever_converted"],
    )


def churn_risk_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict voluntary churn risk for accounts paying six months ago, using only data available then."""
    warehouse = open_warehouse(spark, data_dir, settings)
    train_df, holdout_df = _load_account_datasets(warehouse)
    model = PropensityModel(
        spark, output_dir or new_run_dir(spark, "model"), accounts.CHURN_RISK
    ).train(train_df)

    cutoff = accounts.get_training_cutoff(settings)
    usage_90d_df = filter_usage_between(
        warehouse.usage, cutoff - timedelta(days=89), cutoff
    )
    event_counts_df = usage_90d_df.groupBy("company_id").agg(
        count("*").alias("events_90d")
    )
    with_baseline_df = holdout_df.join(event_counts_df, "company_id", "left").fillna(
        0, "events_90d"
    )
    return model.evaluate(with_baseline_df, ["company_id", "churned", "events_90d"])


def upgrade_propensity_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict upgrade probability for accounts paying six months ago, using only data available then."""
    warehouse = open_warehouse(spark, data_dir, settings)
    train_df, holdout_df = _load_account_datasets(warehouse)
    model = PropensityModel(
        spark, output_dir or new_run_dir(spark, "model"), accounts.UPGRADE_PROPENSITY
    )
    return model.train(train_df).evaluate(
        holdout_df, ["company_id", "upgraded", "capacity"]
    )


def usage_segments(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster companies into five segments by their last six months of usage, saving the centroids for reuse."""
    usage_df = open_warehouse(spark, data_dir, settings).usage
    recent_usage_df = filter_usage_between(
        usage_df, month_start_of(settings.as_of, -5), month_end_of(settings.as_of)
    )
    profiles_df = checkpoint(segments.build_usage_profiles(recent_usage_df))
    centroids_table = Table(
        spark, f"{output_dir or new_run_dir(spark, 'model')}/usage_segment_centres"
    )
    centroids_table.replace(segments.fit_centroids(profiles_df).coalesce(1))
    return segments.assign_segments(profiles_df, centroids_table.read())


def plan_lifetime_value(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the remaining customer lifetime value for each plan, discounted by 1% a month."""
    return lifetime_value.compute_plan_lifetime_values(
        open_warehouse(spark, data_dir, settings).events, settings
    )


def mrr_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest the linear baseline and seasonal forecast against actual MRR for the last six month-ends."""
    return with_float_amounts(
        forecast.backtest_mrr(
            open_warehouse(spark, data_dir, settings).events, settings
        )
    )


def usage_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect weeks in which an account's credit usage is far above or below its seasonally adjusted baseline."""
    return anomalies.detect_credit_anomalies(
        open_warehouse(spark, data_dir, settings).usage, settings
    )


def metered_usage_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect weekly usage spikes and drops for separately metered, high-volume accounts."""
    usage_df = clean_usage(open_warehouse(spark, data_dir, settings).raw(METERED_USAGE))
    return anomalies.detect_credit_anomalies(deduplicate_usage(usage_df), settings)


def _load_account_datasets(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Build the training and holdout sets from cleaned usage, since the usage fact does not keep ``created_at``."""
    return accounts.build_account_datasets(
        warehouse.stg_customers,
        warehouse.events,
        warehouse.cleaned_usage,
        warehouse.settings,
    )
