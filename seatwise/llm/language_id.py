"""Language identification using prediction by partial matching (PPM).

Each language has a static byte-level context tree. A text is assigned to the language whose tree
would compress it into the fewest bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from seatwise.llm.corpus import doc_id, to_utf8, text_or_empty
from seatwise.llm.ngram_table import Trees, build_ngram_table
from seatwise.llm.ngrams import ContextTree, compute_total_bits

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one context tree per language, all of the same ``order``."""

    order: int
    trees: Trees

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 3, max_grams: int = 1_000_000
    ) -> LanguageModel:
        """Fit on the full ``text`` of every row with a ``lang`` label. Duplicate rows are counted each time.

        No n-grams are pruned. A model larger than ``max_grams`` is joined instead of broadcast, with identical results.
        """
        texts = docs.select(
            col("lang").cast("string").alias("label"), to_utf8().alias("text")
        )
        return cls(order, build_ngram_table(texts, order, max_grams))

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code lengths in bits, with one row per language and one column per UTF-8 text."""
        return compute_total_bits(
            texts, self.order, [tree.escape_bits for tree in self.trees.values()]
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability under a uniform prior."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.trees:
            bits = self.code_lengths(texts)
            languages = np.array(list(self.trees), object)[bits.argmin(axis=0)]
            scores = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores)], ["lang", "score"]
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, based only on its full text.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties go to the first language by name. Duplicate rows and rows with null ids are
    preserved. Other columns are ignored, and empty input produces no rows.
    """
    texts = docs.select(
        doc_id(),
        text_or_empty().rlike(r"\p{L}").alias("has_letter"),
        to_utf8().alias("text"),
    )
    order = model.order
    steps = [lambda trees: LanguageModel(order, trees).predict]
    predictions = model.trees.map_texts(
        texts, ContextTree.escape_bits, steps, "struct<lang: string, score: double>"
    )
    return predictions.select(
        "doc_id",
        when(col("has_letter"), col("value.lang"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        when(col("has_letter"), col("value.score")).otherwise(0.0).alias("score"),
    )
