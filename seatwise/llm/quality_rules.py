"""Rule-based quality filtering as a short-circuit cascade, using only DataFrame functions.

A document is rejected by the first rule that matches, and later rules are skipped. The rules are
profiled on a sample and ordered by rejection rate per unit of cost. The order affects the cost and
the reported reason, but never whether a document is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    length,
    lit,
    reflect,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from seatwise.llm.corpus import WORD_PATTERN, doc_id, evaluate_once, text_or_empty
from seatwise.session import checkpoint

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3

# Documents that are too short or too repetitive are rejected before any other rule runs.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Language-agnostic rejection conditions, as SQL over the columns of ``compute_text_metrics``.
RULES = {
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "symbol_heavy": "n_symbols > 0.1 * n_words",
    "repeated_lines": "n_dup_lines > 0.5 * size(lines)",
    "mostly_bullets": r"size(filter(lines, line -> line RLIKE r'^\s*[-*•]')) > 0.9 * size(lines)",
    "cut_off_lines": r"size(filter(lines, line -> right(rtrim(line), 3) RLIKE r'\.{3}|…$')) > 0.3 * size(lines)",
    "few_real_words": r"size(filter(words, word -> word NOT RLIKE r'\p{L}')) > 0.3 * n_words",
    "shouting": r"regexp_count(text, r'\p{Lu}') > 0.5 * word_chars",
    "broken_encoding": r"regexp_count(text, r'[\x{FFFD}\x00-\x08]') > 0.01 * word_chars",
    "filler_text": "text RLIKE '(?i)lorem ipsum'",
}


@dataclass(frozen=True)
class CascadeStep:
    """A rule in a cascade, with its cost per document and its rejection rate among the documents that reach it."""

    name: str
    condition: str
    nanoseconds: float
    rejection_rate: float


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text``, ``words``, ``lines`` (only those containing a word) and these counts:

    * ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    * ``n_symbols``: characters matching ``SYMBOL_PATTERN``.
    * ``n_dup_lines``: lines that duplicate an earlier line.
    * ``n_repeat_words``: words inside any three-word window that occurs more than once in the text.
    """
    text = col("text")
    tokenized_df = docs.select(doc_id(), text_or_empty().alias("text")).withColumns(
        {
            "words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": evaluate_once(col("words"), _count_repeated_words),
    }
    return tokenized_df.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )


def plan_cascade(
    docs: DataFrame, rules: Mapping[str, str] = RULES, sample_size: int = 2000
) -> list[CascadeStep]:
    """Profile the rules on about ``sample_size`` random documents and order them by rejections per unit of cost."""
    fraction = min(1.0, sample_size / max(docs.count(), 1))
    sample_df = checkpoint(
        compute_text_metrics(docs.select("doc_id", "text").sample(fraction, seed=0))
    ).filter(f"NOT ({BASE_FAILURE_CONDITION})")

    def profile_rule(condition: str) -> Column:
        start_ns, end_ns = (
            reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")
            for _ in range(2)
        )
        return struct(
            start_ns.alias("began"),
            expr(condition).alias("rejects"),
            end_ns.alias("ended"),
        )

    profile_df = sample_df.select(
        *(
            profile_rule(condition).alias(f"rule_{n}")
            for n, condition in enumerate(rules.values())
        )
    )
    duration_sums = [
        F.sum(col(name)["ended"] - col(name)["began"]) for name in profile_df.columns
    ]
    rejection_flags = array(*(col(name)["rejects"] for name in profile_df.columns))
    outcomes = (
        profile_df.groupBy(rejection_flags)
        .agg(F.count("*"), array(*duration_sums))
        .collect()
    )

    num_sampled = max(sum(count for _, count, _ in outcomes), 1)
    costs = {
        name: sum(durations[n] for _, _, durations in outcomes) / num_sampled
        for n, name in enumerate(rules)
    }
    rejection_counts = [
        ({name for name, rejects in zip(rules, flags) if rejects}, count)
        for flags, count, _ in outcomes
    ]
    return order_rules(rules, costs, rejection_counts)


def order_rules(
    rules: Mapping[str, str],
    costs: Mapping[str, float],
    rejection_counts: Sequence[tuple[set[str], int]],
) -> list[CascadeStep]:
    """Greedily order rules by remaining documents rejected per unit of cost, breaking ties by lowest cost.

    ``rejection_counts`` pairs each set of rules with the number of sample documents rejected by exactly that set.
    """
    pending, steps = list(rules), []
    while pending:
        remaining_docs = max(sum(count for _, count in rejection_counts), 1)
        rates = {
            name: sum(count for names, count in rejection_counts if name in names)
            / remaining_docs
            for name in pending
        }
        best_rule = max(
            pending, key=lambda name: (rates[name] / max(costs[name], 1), -costs[name])
        )
        steps.append(
            CascadeStep(best_rule, rules[best_rule], costs[best_rule], rates[best_rule])
        )
        pending.remove(best_rule)
        rejection_counts = [
            (names, count)
            for names, count in rejection_counts
            if best_rule not in names
        ]
    return steps


def assess_quality(
    docs: DataFrame, cascade: Sequence[CascadeStep] | None = None
) -> DataFrame:
    """Compute metrics and apply the rules in one pass without a shuffle. ``cascade`` is planned if not given.

    Returns ``doc_id``, the counts from ``compute_text_metrics``, ``base_failed``, ``kept`` and ``rejected_by``
    (the first matching rule, ``base`` or null). A rule that evaluates to null does not reject the document.

    A null or empty text has all counts 0 and fails the base check. Long texts are not truncated.
    Duplicate rows and null ids are evaluated like any other row. Other columns are ignored, and empty
    input returns no rows.
    """
    reason = when(col("base_failed"), "base")
    for step in plan_cascade(docs) if cascade is None else cascade:
        reason = reason.when(expr(step.condition), step.name)
    assessed_df = (
        compute_text_metrics(docs)
        .withColumn("base_failed", expr(BASE_FAILURE_CONDITION))
        .withColumn("rejected_by", reason)
    )
    return assessed_df.withColumn("kept", col("rejected_by").isNull()).drop(
        "text", "words", "lines"
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated window of ``REPEAT_WINDOW`` words.

    Sorting hashes is far cheaper than sorting text, so only windows that share a hash are compared.
    """

    def get_window(start: Column) -> list[Column]:
        return [
            get(words, start + offset if offset else start)
            for offset in range(REPEAT_WINDOW)
        ]

    def find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
        def keep_adjacent_duplicates(sorted_items: Column) -> Column:
            def is_duplicate(item: Column, i: Column) -> Column:
                return (key(item) == key(get(sorted_items, i - 1))) | (
                    key(item) == key(get(sorted_items, i + 1))
                )

            return F.filter(sorted_items, is_duplicate)

        return evaluate_once(sort_array(items), keep_adjacent_duplicates)

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_window(start)).alias("window"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    hash_and_start = transform(
        starts,
        lambda start: shiftleft(xxhash64(*get_window(start)), 32).bitwiseOR(start),
    )
    candidates = find_duplicates(hash_and_start, lambda packed: shiftright(packed, 32))
    repeats = find_duplicates(
        transform(candidates, unpack_window), lambda candidate: candidate["window"]
    )
    word_indices = transform(
        repeats["start"], lambda start: sequence(start, start + (REPEAT_WINDOW - 1))
    )
    return when(
        size(words) > REPEAT_WINDOW, size(array_distinct(flatten(word_indices)))
    ).otherwise(0)
