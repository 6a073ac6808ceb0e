"""Production settings shared by the predefined jobs and the pipeline."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession

from seatwise.llm.corpus import assign_fold, read_table
from seatwise.llm.gray_index import GrayIndex
from seatwise.llm.mixing import MixtureConfig
from seatwise.llm.toxicity import ToxicityModel
from seatwise.llm.url_filter import ALLOW, BLOCK


@dataclass(frozen=True)
class Split:
    """A holdout split of documents into ``folds`` by id. Labels in fold ``held_out`` are excluded from training."""

    folds: int
    held_out: int

    def is_held_out(self) -> Column:
        """Return whether a row's ``doc_id`` is in the held-out fold. False for a null id."""
        return assign_fold(self.folds).eqNullSafe(self.held_out)


LANGUAGE_SPLIT = Split(folds=5, held_out=0)
TOXICITY_SPLIT = Split(folds=3, held_out=1)

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"

SHINGLE_WORDS = 3
NEAR_DUPLICATE_INDEX = GrayIndex(max_distance=2)

TRAINING_MIXTURE = MixtureConfig(weights=(5, 2, 1), budget=1.5, max_repeats=2)

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the ``documents`` and ``labels`` tables, excluding held-out labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        ~TOXICITY_SPLIT.is_held_out()
    )
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), train_labels)
