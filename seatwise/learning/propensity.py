"""Train, persist and evaluate binary classification models."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    pmod,
    when,
)

from seatwise.operators.joins import union_all
from seatwise.results import create_summary_df
from seatwise.session import cached, run_concurrently
from seatwise.sources.files import Journal
from seatwise.sources.tables import Table

CATEGORICAL_FEATURES = ("industry", "region", "organisation_size_band", "sales_channel")

# Each categorical feature is hashed into at most this many buckets, however numerous or rare its values.
HASH_BUCKETS_PER_FEATURE = 128
# Prior effect size of a single categorical value, in log-odds.
CATEGORICAL_PRIOR_SCALE = 0.1


@dataclass(frozen=True)
class ModelSpec:
    """The label, features and baseline of a model.

    ``predictors`` maps SQL expressions to their expected effect sizes, in log-odds per unit.
    These act as priors: with little data only the strong predictors contribute, and the priors
    matter less as the data grows. Null predictors are treated as 0. ``baseline`` is a simple
    ranking expression that the model is compared against.
    """

    name: str
    label: str
    predictors: Mapping[str, float]
    baseline: str
    traits: Sequence[str] = CATEGORICAL_FEATURES


class PropensityModel:
    """A logistic regression with its scores and evaluation metrics, stored under ``<output_dir>/<name>``."""

    def __init__(self, spark: SparkSession, output_dir: str, outcome: ModelSpec):
        self.spark = spark
        self.outcome = outcome
        self._folder = f"{output_dir}/{outcome.name}"
        self._trained = Journal(spark, f"{self._folder}/_trained")
        self.scores = Table(spark, f"{self._folder}/scores")
        self.quality = Table(spark, f"{self._folder}/quality")

    def train(self, examples_df: DataFrame) -> PropensityModel:
        """Fit a model to the labelled ``examples_df`` and save it for scoring.

        With so few features, IRLS converges in a handful of iterations where L-BFGS needs dozens.
        """
        label = self.outcome.label
        row_count, positive_count = examples_df.agg(count("*"), count_if(label)).first()
        feature_buckets = self._trait_terms(examples_df)

        # Laplace smoothing: one blank example of each class keeps the fit finite when a class is missing.
        smoothing_df = self.spark.range(0, 2, numPartitions=1).selectExpr(
            f"id = 1 AS {label}"
        )
        train_df = union_all([examples_df, smoothing_df]).select(
            self._features(feature_buckets), col(label).cast("double").alias("label")
        )
        # The solver multiplies its penalty by the labels' total variance. Dividing by that leaves a penalty of about 1.
        reg_param = (row_count + 2) / (
            (positive_count + 1) * (row_count - positive_count + 1)
        )
        with cached(train_df):
            model = GeneralizedLinearRegression(
                family="binomial", regParam=reg_param
            ).fit(train_df)

        model_name = f"model-{uuid.uuid4().hex}"
        model.save(f"{self._folder}/{model_name}")
        metadata = {
            "model": model_name,
            "outcome": repr(self.outcome),
            "trait_terms": feature_buckets,
        }
        self._trained.add(self._trained.last_number() + 1, metadata)
        return self

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability predicted by the latest saved model."""
        version = self._trained.last_number()
        metadata = self._trained.read(version) if version else {}
        if (
            metadata.get("outcome") != repr(self.outcome)
            or "trait_terms" not in metadata
        ):
            raise LookupError(
                f"no model with these predictors has been trained under {self._folder}"
            )
        model = GeneralizedLinearRegressionModel.load(
            f"{self._folder}/{metadata['model']}"
        )
        predictions_df = model.transform(
            df.select("*", self._features(metadata["trait_terms"]))
        )
        return predictions_df.select(*df.columns, col("prediction").alias("score"))

    def evaluate(self, holdout_df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Score a labelled holdout set, save model and baseline metrics, and return the saved scores."""
        label = self.outcome.label
        self.scores.replace(
            self.score(holdout_df).selectExpr(
                *keep_columns, "score", f"{self.outcome.baseline} AS baseline"
            )
        )
        scored_df = self.scores.read().selectExpr(
            f"double({label}) AS label", "score", "double(baseline) AS baseline"
        )

        row_count, positive_rate, mean_score = scored_df.agg(
            count("*"), avg("label"), avg("score")
        ).first()

        def compute_roc_auc(score_column: str) -> float | None:
            has_both_classes = row_count and 0 < positive_rate < 1
            evaluator = BinaryClassificationEvaluator(
                rawPredictionCol=score_column, numBins=0
            )
            return evaluator.evaluate(scored_df) if has_both_classes else None

        metrics = (
            row_count,
            positive_rate,
            mean_score,
            *run_concurrently(self.spark, compute_roc_auc, ["score", "baseline"]),
        )
        schema = "scored_rows bigint, outcome_share double, mean_score double, model_auc double, baseline_auc double"
        self.quality.replace(create_summary_df(self.spark, [metrics], schema))
        return self.scores.read().drop("baseline")

    def _trait_terms(self, examples_df: DataFrame) -> list[tuple[str, int]]:
        """Return the observed (feature, hash bucket) pairs. Unused buckets would make the system singular."""
        unpivoted_df = examples_df.unpivot(
            [], list(self.outcome.traits), "trait", "value"
        ).dropna()
        return sorted(
            map(
                tuple,
                unpivoted_df.select("trait", _hash_feature("value"))
                .distinct()
                .collect(),
            )
        )

    def _features(self, feature_buckets: Sequence[Sequence]) -> Column:
        """Build the feature vector, scaling each feature by its prior effect size so one penalty suits them all."""
        feature_exprs = [
            *(
                F.expr(f"coalesce(double({expr}), 0) * {prior_scale}")
                for expr, prior_scale in self.outcome.predictors.items()
            ),
            *(
                when(
                    _hash_feature(feature) == bucket, CATEGORICAL_PRIOR_SCALE
                ).otherwise(0.0)
                for feature, bucket in feature_buckets
            ),
        ]
        return array_to_vector(array(*feature_exprs)).alias("features")


def _hash_feature(column: str) -> Column:
    return when(isnotnull(column), pmod(F.hash(column), lit(HASH_BUCKETS_PER_FEATURE)))
