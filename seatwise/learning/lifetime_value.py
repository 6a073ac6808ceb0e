"""Discounted customer lifetime value per plan, estimated from observed plan transitions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lead,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from seatwise.functions.numbers import zero_if_null, safe_divide
from seatwise.models.mrr import is_paying, build_mrr_spans
from seatwise.operators.joins import null_safe_join
from seatwise.session import checkpoint
from seatwise.settings import DEFAULT_SETTINGS, Settings

MONTHLY_DISCOUNT_FACTOR = 0.99
# Each task solves a block of plans with about this many distinct transitions in total.
TRANSITIONS_PER_TASK = 1_000_000
# Iteration stops when no value increases by more than this fraction.
TOLERANCE = 1e-13


def compute_plan_lifetime_values(
    events_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    discount: float = MONTHLY_DISCOUNT_FACTOR,
    moves_per_task: int = TRANSITIONS_PER_TASK,
) -> DataFrame:
    """Compute paying company-months, mean MRR and ``lifetime_value`` for each plan.

    A plan's value is its mean MRR plus the discounted expected value of its customers' plans one month
    later. A customer who has stopped paying has a value of zero.
    """
    if not 0 < discount < 1:
        raise ValueError("the discount must lie strictly between 0 and 1")
    span_totals_df = checkpoint(_aggregate_plan_transitions(events_df, settings))
    plans_df = span_totals_df.groupBy("plan_name").agg(
        F.sum("months").alias("company_months"),
        F.sum(col("months_continued") + col("exits")).alias("transitions"),
        safe_divide(F.sum("revenue"), F.sum("months")).alias("mean_mrr"),
    )
    transitions_df = span_totals_df.selectExpr(
        "plan_name", "plan_name AS next_plan", "months_continued AS moves"
    ).union(
        span_totals_df.where(isnotnull("exit")).select(
            "plan_name", "exit.plan_name", "exits"
        )
    )
    transition_counts_df = transitions_df.groupBy("plan_name", "next_plan").agg(
        F.sum("moves").alias("moves")
    )
    equations_df = null_safe_join(
        transition_counts_df, plans_df, ["plan_name"], "inner"
    ).select(
        "plan_name",
        "mean_mrr",
        "next_plan",
        (discount * zero_if_null(safe_divide("moves", "transitions"))).alias("weight"),
    )
    return null_safe_join(
        plans_df,
        _solve_value_equations(checkpoint(equations_df), moves_per_task),
        ["plan_name"],
        "inner",
    )


def _aggregate_plan_transitions(events_df: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate paying spans by plan and ``exit``: the next span's paid plan, or null if there is none."""
    spans_df = build_mrr_spans(
        events_df.where(isnotnull("company_id")), settings, ["plan_name"]
    )
    company_window = Window.partitionBy("company_id").orderBy("from_month")
    with_next_span_df = spans_df.withColumns(
        {
            "exit": lead(when(is_paying(), struct("plan_name"))).over(company_window),
            "ended_in": lead("from_month").over(company_window),
        }
    )
    months = col("to_month") - col("from_month") + 1
    return (
        with_next_span_df.where(is_paying())
        .groupBy("plan_name", "exit")
        .agg(
            F.sum(months).alias("months"),
            F.sum(months * col("mrr")).alias("revenue"),
            F.sum(months - 1).alias("months_continued"),
            count("ended_in").alias("exits"),
        )
    )


def _solve_value_equations(equations_df: DataFrame, moves_per_task: int) -> DataFrame:
    """Solve for plan values from one row per transition. Every plan has a self-transition, possibly of weight 0.

    Uses block Jacobi iteration: each task fully solves its own block of plans, taking other blocks'
    values from the previous iteration. Only cross-block transitions require more than one iteration.
    """

    def solve_block(transitions_pdf: pd.DataFrame) -> pd.DataFrame:
        plan_codes, plan_names = pd.factorize(
            pd.concat([transitions_pdf.plan_name, transitions_pdf.next_plan]),
            use_na_sentinel=False,
        )
        plan, next_plan = np.split(plan_codes, 2)
        block_size = plan.max() + 1
        weight = transitions_pdf.weight.to_numpy()
        is_self_transition = plan == next_plan
        values = np.zeros(len(plan_names))
        revenue = np.zeros(block_size)
        values[next_plan], revenue[plan] = (
            transitions_pdf.next_value,
            transitions_pdf.mean_mrr,
        )
        # Self-transitions form a geometric series, summed in closed form. Values then converge from below.
        discounted_months = 1 / (1 - np.bincount(plan, weight * is_self_transition))
        exit_weight = weight * ~is_self_transition
        previous_values = values.copy()
        while (
            (
                new_values := discounted_months
                * (revenue + np.bincount(plan, exit_weight * values[next_plan]))
            )
            > values[:block_size]
        ).any():
            values[:block_size] = np.maximum(new_values, values[:block_size])
        relative_increase = 1 - previous_values[:block_size] / values[:block_size]
        return pd.DataFrame(
            {
                "plan_name": plan_names[:block_size],
                "lifetime_value": values[:block_size],
                "rise": relative_increase,
            }
        )

    num_blocks = max(math.ceil(equations_df.count() / moves_per_task), 1)
    estimates_df = equations_df.withColumn("next_value", lit(0.0))
    while True:
        by_block = estimates_df.withColumn(
            "block", pmod(xxhash64("plan_name"), lit(num_blocks))
        ).groupBy("block")
        solved_df = checkpoint(
            by_block.applyInPandas(
                solve_block, "plan_name string, lifetime_value double, rise double"
            )
        )
        if num_blocks == 1 or solved_df.agg(F.max("rise")).first()[0] <= TOLERANCE:
            return solved_df.drop("rise")
        next_values_df = solved_df.selectExpr(
            "plan_name AS next_plan", "lifetime_value AS next_value"
        )
        estimates_df = null_safe_join(
            equations_df, next_values_df, ["next_plan"], "inner"
        )
