"""URL filtering by explicit rules, falling back to a likelihood ratio of character language models.

One smoothed variable-order Markov model is trained on the URLs that the rules allow, and another on those
that they block. The difference of a URL's log-likelihoods per character is calibrated into the
probability that it should be blocked. Characters are UTF-8 bytes.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exp,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from seatwise.llm.batches import flatten
from seatwise.llm.calibration import calibrate
from seatwise.llm.corpus import assign_fold, to_utf8, text_or_empty
from seatwise.llm.ngram_table import Trees, build_ngram_table
from seatwise.llm.ngrams import ContextTree, compute_total_bits
from seatwise.session import checkpoint

ALLOW, BLOCK = "allow", "block"
CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class UrlModel:
    """A context tree per verdict, and the logistic coefficients that map their likelihood ratio to a probability."""

    order: int
    trees: Trees
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, examples: DataFrame, order: int = 4, max_grams: int = 1_000_000
    ) -> UrlModel:
        """Fit the model on all distinct pairs of ``url`` and ``verdict``, skipping nulls.

        The trees are trained on 80% of the pairs, and 20% are held out for calibration. No n-grams are pruned: a
        model with more than ``max_grams`` is joined instead of broadcast, with the same results. Without examples
        of both verdicts, every URL gets probability 0.5.
        """
        labelled = examples.dropna(subset=["url", "verdict"])
        labelled = checkpoint(
            labelled.select(
                col("verdict").alias("label"), to_utf8("url").alias("text")
            ).distinct()
        )
        is_held_out = assign_fold(CALIBRATION_FOLDS, "text") == 0
        model = cls(
            order, build_ngram_table(labelled.filter(~is_held_out), order, max_grams)
        )
        if len(model.trees) < 2:
            return model

        held_out = model.ratios(labelled.filter(is_held_out))
        is_blocked = col("label") == BLOCK
        slope, intercept = calibrate(
            held_out, array("value"), is_blocked, prior=[1.0, 0.0], spread=5.0
        ).tolist()
        return replace(model, slope=slope, intercept=intercept)

    def ratios(self, urls: DataFrame) -> DataFrame:
        """Replace binary ``text`` with ``value``, the block-to-allow log-likelihood ratio in bits per character."""
        order = self.order
        steps = [lambda trees: UrlModel(order, trees)._ratios]
        return self.trees.map_texts(urls, ContextTree.smoothed_bits, steps, "double")

    def _ratios(self, urls: pa.Array) -> pa.Array:
        if len(self.trees) < 2:
            return pa.array(np.zeros(len(urls)))
        allow_bits, block_bits = compute_total_bits(
            urls,
            self.order,
            [self.trees[label].smoothed_bits for label in (ALLOW, BLOCK)],
        )
        return pa.array(
            (allow_bits - block_bits) / np.maximum(np.diff(flatten(urls)[1]), 1)
        )


def apply_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, and the longest matching ``rule`` and its ``verdict``, or nulls.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. A rule matches its host and all subdomains if its
    path is a prefix of the URL's path. Ties in length go to the rule with the longer host.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule must say {ALLOW!r} or {BLOCK!r}")
    url, url_pattern = text_or_empty("url"), "://([^/?#]*)([^?#]*)"
    parsed = pages.select(
        "page_id",
        "url",
        translate(
            regexp_extract(url, url_pattern, 1),
            string.ascii_uppercase,
            string.ascii_lowercase,
        ).alias("host"),
        regexp_extract(url, url_pattern, 2).alias("path"),
    )

    def match_rule(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        is_match = concat(lit("."), "host").endswith(f".{host}") & col(
            "path"
        ).startswith(slash + path)
        return when(
            is_match, struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        )

    rules_by_priority = sorted(
        rules, key=lambda rule: (len(rule), len(rule.partition("/")[0])), reverse=True
    )
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    return parsed.withColumn(
        "best", coalesce(*map(match_rule, rules_by_priority), no_match)
    ).select(*parsed.columns, "best.*")


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for every row.

    If no rule matches, a URL is blocked when its probability is above ``threshold``. If no model is given,
    one is fitted on the pages that match a rule. Scoring with a broadcast model needs no shuffle.

    A URL that is null or lacks ``://`` has an empty host and path and falls back to the model, which gives
    an empty URL a log-likelihood ratio of 0. Long URLs are not truncated. Duplicate rows and rows with null
    ids are preserved. Other columns are ignored, and empty input returns no rows.
    """
    rule_results = apply_rules(pages, rules)
    model = model or UrlModel.fit(rule_results)
    with_ratios = model.ratios(
        rule_results.withColumn("text", to_utf8("url")).drop("url")
    )
    logit = model.slope * col("value") + model.intercept
    scored = with_ratios.withColumn("block_probability", 1 / (1 + exp(-logit)))
    predicted_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored.withColumn("verdict", coalesce("verdict", predicted_verdict)).drop(
        "value"
    )
