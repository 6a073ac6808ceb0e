"""Toxicity scoring for text obfuscated with leetspeak, spacing and repetition.

A lexicon of words and stems is learned from labelled texts. Each text is deobfuscated and then scored
on two features: the total weight of its lexicon matches, and that weight normalized by text length.
A logistic model fitted to the labels maps these features to a probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    log1p,
    sequence,
    struct,
    substring,
    xxhash64,
)

from seatwise.functions.numbers import total
from seatwise.llm.batches import (
    Batches,
    flatten,
    split_batches,
    map_batches,
    map_texts,
    unflatten,
    find_word_boundaries,
)
from seatwise.llm.calibration import calibrate, sigmoid
from seatwise.llm.corpus import doc_id, to_utf8
from seatwise.llm.deobfuscation import (
    MAX_BROADCAST_GRAMS,
    DistributedDeobfuscator,
    Deobfuscator,
)
from seatwise.session import checkpoint

THRESHOLD = 0.7

# A term is a prefix of a space-padded word: a stem, or the whole word if it includes the trailing space.
MIN_TERM_BYTES, MAX_TERM_BYTES = 4, 16
# Assumed factor by which a toxic term multiplies the odds that a text is toxic. Other terms have no effect.
ODDS_RATIO = 100
# Maximum number of top-ranked terms that each toxic text contributes to the lexicon.
TOP_TERMS_PER_TEXT = 3


@dataclass(frozen=True)
class Lexicon:
    """Prefix-free terms, in descending order of evidence for toxicity, and their log odds ratios."""

    terms: list[bytes]
    weights: np.ndarray

    def measures(self, restored: pa.Array) -> np.ndarray:
        """Return ``log1p`` of the total term weight and of the weight per 100 words for each deobfuscated text."""
        text_indices, term_indices, word_counts = self._occurrences(restored)
        total_weight = np.bincount(
            text_indices, self.weights[term_indices], len(restored)
        )
        return np.log1p(
            np.column_stack(
                [total_weight, 100 * total_weight / np.maximum(word_counts, 1)]
            )
        )

    def leading_terms(self, restored: pa.Array) -> pa.ListArray:
        """Return the lexicon indices of the top ``TOP_TERMS_PER_TEXT`` distinct terms in each deobfuscated text."""
        text_indices, term_indices, _ = self._occurrences(restored)
        text_indices, term_indices = _distinct_pairs(text_indices, term_indices)
        matches = pa.ListArray.from_arrays(
            np.searchsorted(text_indices, np.arange(len(restored) + 1)).astype(
                np.int32
            ),
            term_indices,
        )
        return pc.list_slice(matches, 0, TOP_TERMS_PER_TEXT)

    def _occurrences(
        self, restored: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and term index of every prefix match, and the word count of each text."""
        vocabulary, word_ids, word_counts = _tokenize_words(restored)
        lexicon_terms = pa.array(self.terms, vocabulary.type)
        word_to_term = np.full(len(vocabulary), -1, np.int32)
        for length in set(map(len, self.terms)):
            matches = pc.index_in(pc.binary_slice(vocabulary, 0, length), lexicon_terms)
            word_to_term = np.maximum(word_to_term, matches.fill_null(-1).to_numpy())
        term_indices = word_to_term.take(word_ids)
        positions = np.flatnonzero(term_indices >= 0)
        return (
            np.searchsorted(np.cumsum(word_counts), positions, side="right"),
            term_indices[positions],
            word_counts,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier made up of a deobfuscator, a lexicon and logistic coefficients (``curve``)."""

    restorer: DistributedDeobfuscator
    lexicon: Lexicon
    curve: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        max_terms: int = 50_000,
        max_grams: int = MAX_BROADCAST_GRAMS,
    ) -> ToxicityModel:
        """Fit the character model on all ``docs``, and the classifier on ``labels`` (``doc_id``, ``toxic``).

        At most ``max_examples`` labels are sampled by a hash of the id, which bounds the broadcast size.
        Null labels and ids are dropped, an id with conflicting labels is treated as toxic, and examples
        are deduplicated by deobfuscated text and label.

        Of the ``max_terms`` candidates with the strongest evidence for toxicity, only those that rank among
        the top terms of at least one toxic text are kept. This excludes the harmless words of a heavily
        duplicated toxic text. With no training examples, every score is 0.5.

        A character model of more than ``max_grams`` n-grams is joined instead of broadcast, with the same results.
        """
        spark = docs.sparkSession
        deobfuscator = Deobfuscator.fit(docs, max_grams=max_grams)
        valid_labels = labels.select(
            doc_id(), (col("toxic").cast("int") == 1).alias("toxic")
        ).dropna()
        valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
            max_examples
        )
        labelled = docs.select(doc_id(), "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        restored = deobfuscator.map_restored(
            labelled.select(to_utf8().alias("text"), "toxic"), _as_binary, "binary"
        )
        examples = checkpoint(
            restored.select(col("value").alias("text"), "toxic").distinct()
        )

        candidates = _select_candidate_terms(examples, max_terms)
        top_terms = map_texts(
            spark, col("text"), candidates.leading_terms, "array<int>"
        )
        term_indices = sorted(
            i
            for (i,) in examples.filter("toxic")
            .select(explode(top_terms))
            .distinct()
            .collect()
        )
        lexicon = Lexicon(
            [candidates.terms[i] for i in term_indices],
            candidates.weights[term_indices],
        )

        features = map_texts(
            spark,
            col("text"),
            partial(_compute_lexicon_features, lexicon),
            "array<double>",
        )
        return cls(
            deobfuscator,
            lexicon,
            calibrate(examples, features, col("toxic"), prior=[0.0] * 3, spread=5.0),
        )

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each UTF-8 text is toxic."""
        return _predict_probabilities(
            self.lexicon, self.curve, self.restorer.restore(texts)
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for every row.

    The score depends only on the text, which is not truncated. Null and empty texts score the same as
    any text with no toxic terms. Duplicate rows and rows with null ids are preserved. Other columns
    are ignored, and an empty input returns no rows.
    """
    scored = _with_scores(docs, doc_id(), model).withColumnRenamed("value", "score")
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below ``threshold``, unchanged and including duplicates."""
    return (
        _with_scores(docs, struct("*").alias("row"), model)
        .filter(col("value") < threshold)
        .select("row.*")
    )


def _with_scores(
    docs: DataFrame, passthrough_col: Column, model: ToxicityModel
) -> DataFrame:
    inputs = docs.select(passthrough_col, to_utf8().alias("text"))
    return model.restorer.map_restored(
        inputs, partial(_predict_probabilities, model.lexicon, model.curve), "double"
    )


def _predict_probabilities(
    lexicon: Lexicon, curve: np.ndarray, restored: pa.Array
) -> pa.Array:
    return pa.array(
        sigmoid((lexicon.measures(restored) * curve[:-1]).sum(axis=1) + curve[-1])
    )


def _as_binary(restored: pa.Array) -> pa.Array:
    return restored.cast(pa.binary())


def _compute_lexicon_features(lexicon: Lexicon, restored: pa.Array) -> pa.Array:
    return pa.array(lexicon.measures(restored).tolist(), pa.list_(pa.float64()))


def _tokenize_words(restored: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary of space-padded words, each token's vocabulary index, and each text's word count."""
    data, text_offsets = flatten(restored)
    word_offsets = find_word_boundaries(data, text_offsets)
    encoded_words = unflatten(data, word_offsets).dictionary_encode()
    vocabulary = pc.binary_join_element_wise(
        encoded_words.dictionary.cast(pa.binary()), b"", b" "
    )
    return (
        vocabulary,
        encoded_words.indices.to_numpy(),
        np.diff(np.searchsorted(word_offsets, text_offsets)),
    )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(first << 32 | second)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs.astype(np.int32)


def _count_words(batches: Batches) -> Batches:
    for batch in split_batches(batches, "text"):
        vocabulary, word_ids, word_counts = _tokenize_words(batch["text"])
        text_indices, word_ids = _distinct_pairs(
            np.repeat(np.arange(len(batch)), word_counts), word_ids
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_indices]
        toxic, clean = (
            np.bincount(word_ids[mask], minlength=len(vocabulary))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch({"word": vocabulary, "toxic": toxic, "clean": clean})


def _select_candidate_terms(examples: DataFrame, max_terms: int) -> Lexicon:
    """Select terms significantly associated with toxic texts, correcting for the size of the vocabulary."""
    sum_exprs = [total(label).alias(label) for label in ("toxic", "clean")]
    batch_counts = map_batches(
        examples, _count_words, "word binary, toxic long, clean long"
    )
    doc_frequencies = checkpoint(batch_counts.groupBy("word").agg(*sum_exprs))
    toxic_total, clean_total, vocabulary_size = doc_frequencies.agg(
        *sum_exprs, count("*")
    ).first()
    prior_odds = (toxic_total + 1) / (clean_total + 1)

    length = explode(
        sequence(lit(MIN_TERM_BYTES), least(F.length("word"), lit(MAX_TERM_BYTES)))
    )
    prefix_lengths = doc_frequencies.filter(
        F.length("word") >= MIN_TERM_BYTES
    ).withColumn("length", length)
    term_counts = prefix_lengths.groupBy(
        substring("word", 1, col("length")).alias("term")
    ).agg(*sum_exprs)
    toxic, clean = col("toxic"), col("clean")
    log_likelihood_ratio = toxic * math.log(ODDS_RATIO) - (toxic + clean) * math.log(
        (1 + ODDS_RATIO * prior_odds) / (1 + prior_odds)
    )
    weight = log1p(toxic / ((clean + 1) * prior_odds))
    ranked_terms = term_counts.filter(
        log_likelihood_ratio > math.log1p(vocabulary_size)
    ).orderBy(log_likelihood_ratio.desc(), desc("term"))

    term_weights: dict[bytes, float] = {}
    seen_prefixes: set[bytes] = set()
    for term, log_odds in (
        ranked_terms.limit(max_terms).select("term", weight).collect()
    ):
        prefixes = {
            bytes(term[:length]) for length in range(MIN_TERM_BYTES, len(term) + 1)
        }
        if bytes(term) not in seen_prefixes and term_weights.keys().isdisjoint(
            prefixes
        ):
            term_weights[bytes(term)] = log_odds
            seen_prefixes |= prefixes
    return Lexicon(list(term_weights), np.array(list(term_weights.values())))
