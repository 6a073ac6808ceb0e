"""Trial conversion modelling: training examples and feature effect estimates."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from seatwise.learning.propensity import CATEGORICAL_FEATURES, ModelSpec
from seatwise.models.lifecycle import get_trial_outcomes
from seatwise.models.usage import compute_trial_engagement
from seatwise.results import create_summary_df
from seatwise.session import checkpoint

TRIAL_CONVERSION = ModelSpec(
    name="trial_conversion",
    label="ever_converted",
    predictors={
        "log1p(trial_usage_events)": 2.0,
        "least(trial_usage_events, 20)": 0.1,
        "least(trial_active_days, 14)": 0.05,
        "least(trial_categories_touched, 3)": 0.1,
        "has_cs_owner": 0.15,
    },
    baseline="trial_usage_events",
)

# Features of the explanatory model, as SQL expressions over the activation report.
CONVERSION_TERMS = {
    "intercept": "1",
    "active_days": "trial_active_days",
    "categories": "trial_categories_touched",
    "log_events": "log1p(trial_usage_events)",
    "has_cs_owner": "has_cs_owner",
}


def build_trial_examples(
    customers_df: DataFrame, events_df: DataFrame, usage_df: DataFrame
) -> DataFrame:
    """Return the trial period, in-trial usage, attributes and outcome of each customer with a trial."""
    attributes_df = customers_df.select(
        "company_id", "has_cs_owner", *CATEGORICAL_FEATURES
    )
    return compute_trial_engagement(get_trial_outcomes(events_df), usage_df).join(
        attributes_df, "company_id"
    )


def estimate_conversion_effects(activation_df: DataFrame) -> DataFrame:
    """Return each feature's coefficient and odds ratio from a ridge logistic regression of conversion.

    Trials with identical feature values are pre-aggregated, so the fit scans a few hundred rows
    regardless of the number of trials.
    """
    feature_cols = [
        F.expr(f"double({term}) AS {name}") for name, term in CONVERSION_TERMS.items()
    ]
    counts_df = activation_df.groupBy(*feature_cols).agg(
        count("*").alias("trials"), count_if("ever_converted").alias("successes")
    )
    coefficients = fit_ridge_logistic(checkpoint(counts_df), list(CONVERSION_TERMS))
    rows = [
        (name, value, math.exp(value))
        for name, value in zip(CONVERSION_TERMS, coefficients)
    ]
    return create_summary_df(
        activation_df.sparkSession,
        rows,
        "feature string, coefficient double, odds_ratio double",
    )


def fit_ridge_logistic(
    counts_df: DataFrame, terms: Sequence[str], max_iterations: int = 100
) -> list[float]:
    """Minimise the logistic loss of ``successes`` out of ``trials`` plus half the coefficients' squared L2 norm.

    MLlib never regularises the intercept, so this uses Newton's method directly. Each iteration computes
    the loss, gradient and Hessian in one aggregation. A step that increases the loss is halved.
    """
    upper_indices = np.triu_indices(len(terms))
    sum_exprs = [
        "trials * (greatest(margin, 0) + log1p(exp(-abs(margin)))) - successes * margin",
        *(f"(trials * chance - successes) * {term}" for term in terms),
        *(
            f"trials * chance * (1 - chance) * {terms[i]} * {terms[j]}"
            for i, j in zip(*upper_indices)
        ),
    ]
    coefficients = np.zeros(len(terms))
    step = np.zeros(len(terms))
    best_loss = math.inf
    for _ in range(max_iterations):
        candidate = coefficients + step
        margin = " + ".join(
            f"{value!r}D * {term}" for value, term in zip(candidate.tolist(), terms)
        )
        predictions_df = counts_df.selectExpr("*", f"{margin} AS margin").selectExpr(
            "*", "1 / (1 + exp(-margin)) AS chance"
        )
        loss, *derivatives = predictions_df.selectExpr(
            *(f"coalesce(sum({expr}), 0)" for expr in sum_exprs)
        ).first()
        loss += candidate @ candidate / 2
        if loss > best_loss * (1 + 1e-9):
            step /= 2
            continue

        hessian = np.zeros((len(terms), len(terms)))
        hessian[upper_indices] = hessian.T[upper_indices] = derivatives[len(terms) :]
        coefficients, best_loss = candidate, loss
        step = -np.linalg.solve(
            hessian + np.eye(len(terms)), derivatives[: len(terms)] + candidate
        )
        # Newton's method converges quadratically, so the error is roughly the square of the last step.
        if np.abs(step).max() < 1e-6:
            return (coefficients + step).tolist()
    raise ArithmeticError(
        f"the logistic regression did not converge in {max_iterations} passes"
    )
