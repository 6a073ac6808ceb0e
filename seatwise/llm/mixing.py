"""Mix sources to target weights by systematic sampling, using only DataFrame functions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    get,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from seatwise.functions.numbers import zero_if_null
from seatwise.llm.corpus import WORD_PATTERN, row_key, replicate_rows, text_or_empty
from seatwise.llm.prefix_sums import with_exclusive_prefix_sum
from seatwise.operators.joins import salted_lookup_join
from seatwise.operators.ordered import with_row_number
from seatwise.session import checkpoint

# Expected copies are exact decimals, so their sums do not depend on how rows are partitioned.
_DECIMAL_PLACES = 12
_COPIES_TYPE = f"decimal(18,{_DECIMAL_PLACES})"


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and sampling limits for a data mixture. Sizes are word counts.

    ``weights`` is either a mapping by source name (unlisted sources get 0) or a sequence assigned
    round-robin to the sources in code-point order, nulls last. A total of ``budget`` times the corpus
    size is allocated by weight. Each source is capped at ``max_repeats`` times its own size, and any
    excess is redistributed by weight.
    """

    weights: Sequence[float] | Mapping[str | None, float] = (1.0,)
    budget: float = 1.0
    max_repeats: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.max_repeats < 1:
            raise ValueError(
                "weights and budget must not be negative, and max_repeats must be at least 1"
            )


def plan_mixture(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute how many copies to sample of each row of ``docs``, which must also have a ``source`` column.

    Uses systematic sampling within each source. Documents occupy consecutive intervals whose lengths
    are their expected copy counts. The intervals are shifted by one random offset, and a document is
    sampled once for every integer in its interval. Documents are ordered by size, so the sampled word
    count differs from the target by less than the source's longest document. Offsets and tie-breakers
    come from seeded hashes, so the result is deterministic.

    Returns one row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``,
    ``copies``, ``taken`` and ``row_key``. Null is treated as a separate source. A null or empty text has
    size 0, and nothing is sampled from a source with no words. Duplicate rows and null ids are sampled
    like any other row. Other columns are ignored, and empty input returns no rows.
    """
    doc_sizes = checkpoint(
        docs.select(
            row_key(docs).alias("row_key"),
            # Wrap the join key in a struct so that null sources match.
            struct(col("source").cast("string").alias("name")).alias("source"),
            regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
        )
    )
    sources = _with_targets(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), config
    )
    expected_copies = salted_lookup_join(
        doc_sizes, sources, "source", "inner", spread_by="row_key"
    ).withColumn(
        "expected", zero_if_null(try_divide("target", "source_size")).cast(_COPIES_TYPE)
    )
    order_by = ["size", xxhash64(lit(config.seed), "row_key"), "row_key"]
    cumulative_df = with_exclusive_prefix_sum(
        expected_copies, ["source"], order_by, "expected", "before"
    )

    start = col("before") + _sampling_offset(config.seed)
    copies = (floor(start + col("expected")) - floor(start)).cast("long")
    return cumulative_df.select(
        "row_key.doc_id",
        col("source.name").alias("source"),
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
        "row_key",
    )


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each row of ``docs``, unchanged, replicated as many times as ``plan_mixture`` specifies."""
    return replicate_rows(docs, plan_mixture(docs, config))


def _sampling_offset(seed: int) -> Column:
    """Return a deterministic pseudorandom offset in [0, 1) for each source."""
    return (
        pmod(xxhash64(lit(seed), "source"), lit(10**_DECIMAL_PLACES))
        / 10**_DECIMAL_PLACES
    ).cast(_COPIES_TYPE)


def _with_weights(
    sources: DataFrame, weights: Sequence[float] | Mapping[str | None, float]
) -> DataFrame:
    name = col("source.name")
    if isinstance(weights, Mapping):
        names = [source for source in weights if source is not None]
        weight_map = map_from_arrays(
            lit(names).cast("array<string>"), lit([float(weights[n]) for n in names])
        )
        weight = when(name.isNull(), float(weights.get(None, 0))).otherwise(
            try_element_at(weight_map, name)
        )
        return sources.withColumn("weight", zero_if_null(weight))
    ranked_df = with_row_number(sources, [], [name.asc_nulls_last()], "rank")
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked_df.withColumn(
        "weight", get(lit([float(weight) for weight in weights]), weight_index)
    )


def _with_targets(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Increases the words per unit of weight until the budget is allocated or every source is capped.
    Each iteration runs one aggregation, so the sources are never collected to the driver.
    """
    weighted_df = checkpoint(_with_weights(sources, config.weights))
    cap = col("source_size") * config.max_repeats
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        total_words, capped_words, uncapped_weight = weighted_df.agg(
            zero_if_null(F.sum("source_size")),
            zero_if_null(F.sum(when(is_capped, cap))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_estimate = (
            (config.budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_estimate <= words_per_weight:
            target = least(col("weight") * words_per_weight, cap.cast("double"))
            return weighted_df.select("source", "source_size", target.alias("target"))
        words_per_weight = next_estimate
