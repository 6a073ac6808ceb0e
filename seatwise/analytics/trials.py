"""Trial outcomes and how well activation predicts conversion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    grouping,
    inline_outer,
    isnotnull,
    least,
    lit,
    median,
    sequence,
    struct,
    when,
)

from seatwise.functions.dates import month_start
from seatwise.functions.numbers import safe_divide, total
from seatwise.models.customers import is_live
from seatwise.models.lifecycle import count_upgrades

CONVERSION_FACTORS = (
    "is_activated",
    "trial_usage_band",
    "sales_channel",
    "has_cs_owner",
)


def build_monthly_trial_funnel(
    activation: DataFrame, accounts: DataFrame, events: DataFrame
) -> DataFrame:
    """Count used, activated, converted, retained and upgraded trials for each monthly cohort."""
    trials = (
        activation.select(
            "company_id",
            (col("trial_usage_events") > 0).alias("was_used"),
            "is_activated",
        )
        .join(accounts, "company_id")
        .join(count_upgrades(events), "company_id", "left")
    )
    converted = col("ever_converted")
    return trials.groupBy(month_start("trial_start_date").alias("trial_month")).agg(
        count("*").alias("trials"),
        count_if("was_used").alias("used"),
        count_if("is_activated").alias("activated"),
        count_if(converted).alias("converted"),
        count_if(converted & is_live()).alias("still_live"),
        count_if(converted & isnotnull("previous_upgrades")).alias("upgraded"),
        # An exact median is cheap here: Spark keeps one counter per distinct value, and these are whole days.
        median("days_to_convert").alias("median_days_to_convert"),
        total("current_mrr").alias("current_mrr"),
    )


def build_conversion_cube(
    activation: DataFrame, factors: Sequence[str] = CONVERSION_FACTORS
) -> DataFrame:
    """Compute the conversion rate and its lift over the overall rate for every combination of ``factors``."""
    trial_counts = activation.groupBy(*factors).agg(
        count("*").alias("trials"), count_if("ever_converted").alias("converted")
    )
    grouping_set = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in factors)
    )
    cube = trial_counts.cube(*factors).agg(
        when(grouping_set == "", "all").otherwise(grouping_set).alias("grouped_by"),
        F.sum("trials").alias("trials"),
        F.sum("converted").alias("converted"),
    )
    # Every grouping set covers all trials, so the overall rate can be computed within each one.
    grouping_set_window = Window.partitionBy("grouped_by")
    overall_rate = safe_divide(
        F.sum("converted").over(grouping_set_window),
        F.sum("trials").over(grouping_set_window),
    )
    rate = safe_divide("converted", "trials")
    return cube.select(
        "grouped_by",
        *factors,
        "trials",
        "converted",
        rate.alias("conversion_rate"),
        safe_divide(rate, overall_rate).alias("lift"),
    )


def evaluate_activation_thresholds(
    activation: DataFrame, max_days: int = 8, max_categories: int = 3
) -> DataFrame:
    """Measure how well each pair of active-day and category thresholds predicts conversion."""
    # Cap values at the highest thresholds. This bounds the number of groups without affecting any rule.
    trial_counts = activation.groupBy(
        least("trial_active_days", lit(max_days)).alias("days"),
        least("trial_categories_touched", lit(max_categories)).alias("categories"),
    ).agg(count("*").alias("trials"), count_if("ever_converted").alias("converted"))
    counts_by_rule = (
        trial_counts.agg(collect_list(struct("*")).alias("cells"))
        .withColumn("min_days", explode(sequence(lit(1), lit(max_days).cast("long"))))
        .withColumn(
            "min_categories",
            explode(sequence(lit(1), lit(max_categories).cast("long"))),
        )
        .select("min_days", "min_categories", inline_outer("cells"))
    )
    meets_rule = (col("days") >= col("min_days")) & (
        col("categories") >= col("min_categories")
    )
    activated = total("trials", meets_rule)
    activated_converted = total("converted", meets_rule)
    return counts_by_rule.groupBy("min_days", "min_categories").agg(
        activated.alias("activated"),
        activated_converted.alias("activated_converted"),
        safe_divide(activated_converted, activated).alias("conversion_if_activated"),
        safe_divide(
            total("converted", ~meets_rule), total("trials", ~meets_rule)
        ).alias("conversion_otherwise"),
        safe_divide(activated_converted, total("converted")).alias(
            "share_of_converters"
        ),
    )
