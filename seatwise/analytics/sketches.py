"""Approximate usage statistics from fixed-size sketches that can be merged without rescanning the source rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
)

from seatwise.functions.dates import month_start

# 2^15 HyperLogLog registers: at most 32 kB per sketch, with a standard error of 0.6%.
HLL_PRECISION = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_company_sketches(usage_rows: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of active companies for each month and category."""
    valid_rows = usage_rows.dropna(subset=["company_id", "usage_at", "usage_category"])
    return valid_rows.groupBy(
        month_start("usage_at").alias("usage_month"), "usage_category"
    ).agg(hll_sketch_agg("company_id", HLL_PRECISION).alias("sketch"))


def estimate_active_companies(sketches: DataFrame) -> DataFrame:
    """Estimate distinct companies per category by month, year and ``all``. A null category is the rollup."""
    periods = array(
        date_format("usage_month", "yyyy-MM"),
        date_format("usage_month", "yyyy"),
        lit("all"),
    )
    return (
        sketches.withColumn("period", explode(periods))
        .withColumn("usage_category", explode(array("usage_category", lit(None))))
        .groupBy("period", "usage_category")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("active_companies"))
    )


def estimate_credit_quantiles(usage: DataFrame) -> DataFrame:
    """Return the exact count of priced events and approximate credit quantiles per month and category."""
    priced_events = usage.filter(isnotnull("usage_at") & isnotnull("credit_amount"))
    credits = col("credit_amount").cast("double")
    summaries = priced_events.groupBy(
        month_start("usage_at").alias("usage_month"), "usage_category"
    ).agg(
        count("*").alias("events"),
        percentile_approx(credits, list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    return summaries.withColumns(
        {name: col("quantiles")[i] for i, name in enumerate(QUANTILES)}
    ).drop("quantiles")


def find_heavy_hitters(usage_rows: DataFrame, share: float = 0.01) -> DataFrame:
    """Find companies with at least ``share`` of a month's rows, with no false positives below ``share / 2``.

    A frequent-items sketch with k counters has a maximum error of 3.5/k of the row count. It is
    sized to keep that error under a quarter of ``share``, and the threshold is three quarters of
    ``share``. Only sketches are shuffled, never per-company counts.
    """
    num_counters = math.ceil(16 / share)
    num_candidates = math.ceil(2 / share)
    valid_rows = usage_rows.filter(isnotnull("company_id") & isnotnull("usage_at"))
    monthly_top_k = valid_rows.groupBy(
        month_start("usage_at").alias("usage_month")
    ).agg(
        count("*").alias("month_rows"),
        expr(f"approx_top_k(company_id, {num_candidates}, {num_counters})").alias(
            "top"
        ),
    )
    estimates = monthly_top_k.select(
        "usage_month", "month_rows", inline("top").alias("company_id", "estimated_rows")
    )
    heavy_hitters = estimates.filter(
        col("estimated_rows") >= 0.75 * share * col("month_rows")
    )
    return heavy_hitters.select(
        "usage_month", "company_id", "month_rows", "estimated_rows"
    )
