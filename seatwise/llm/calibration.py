"""Logistic calibration of raw scores into probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, transform


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def calibrate(
    examples_df: DataFrame,
    scores: Column,
    label: Column,
    prior: list[float],
    spread: float,
) -> np.ndarray:
    """Fit calibration coefficients for the ``scores`` array column using ``fit_logistic``.

    Scores are binned and counted first. Their range must be bounded to limit the rows collected to the driver.
    """
    scored_df = examples_df.select(scores.alias("scores"), label.alias("is_hit"))
    grouped = scored_df.groupBy(
        transform("scores", lambda score: F.round(score * 20) / 20)
    )
    counts = grouped.agg(count("*"), count_if("is_hit")).collect()
    histogram = np.array(
        sorted(
            (*score_bin, total, positives) for score_bin, total, positives in counts
        ),
        float,
    ).reshape(-1, len(prior) + 1)
    return fit_logistic(
        histogram[:, :-2], histogram[:, -2], histogram[:, -1], np.array(prior), spread
    )


def fit_logistic(
    scores: np.ndarray,
    totals: np.ndarray,
    positives: np.ndarray,
    prior: np.ndarray,
    spread: float,
) -> np.ndarray:
    """Fit a logistic regression and return one coefficient per column of ``scores``, followed by the intercept.

    Uses a Gaussian prior with mean ``prior`` and standard deviation ``spread``.
    """
    features = np.column_stack([scores, np.ones(len(totals))])

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            totals @ np.logaddexp(0, logits)
            - positives @ logits
            + np.sum(((weights - prior) / spread) ** 2) / 2
        )

    weights = prior
    while True:
        probs = sigmoid(features @ weights)
        hessian = (
            features.T * (totals * probs * (1 - probs)) @ features
            + np.eye(len(prior)) / spread**2
        )
        step = np.linalg.solve(
            hessian,
            features.T @ (positives - totals * probs) - (weights - prior) / spread**2,
        )
        while loss(weights + step) >= loss(weights):
            step /= 2
            if np.abs(step).max() < 1e-9:
                return weights
        weights = weights + step
