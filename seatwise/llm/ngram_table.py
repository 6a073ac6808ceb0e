"""Unpruned n-gram counts for a corpus, with two equivalent strategies for applying them to texts.

A small table is broadcast as context trees. A large one stays distributed: each block of texts lists
the n-grams it needs, a join on their contexts scores them, and the block receives only their code lengths.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from seatwise.llm.batches import SLICE_BYTES, map_texts
from seatwise.llm.ngrams import ContextTreeProxy, ContextTree, count_grams
from seatwise.session import checkpoint

MAX_LABELS = 1000

_GRAMS_PER_PART = 100_000
# Per-row overhead added to the text size, so that a block of empty texts is also bounded.
_ROW_BYTES = 16

Trees = Mapping[str, ContextTree | ContextTreeProxy]
CodeLengthFn = Callable[[ContextTree, np.ndarray], np.ndarray]
ArrayTransform = Callable[[pa.Array], pa.Array]
TransformFactory = Callable[[Trees], ArrayTransform]


class NgramTable(Mapping):
    """A table of ``label``, ``gram`` and ``count``, broadcast up to ``max_grams`` rows and joined above that.

    Also maps each label to its full context tree for local use. A lookup collects the table to the driver.
    """

    def __init__(self, counts: DataFrame, order: int, max_grams: int):
        label_sizes = dict(counts.groupBy("label").count().head(MAX_LABELS + 1))
        if len(label_sizes) > MAX_LABELS:
            raise ValueError(f"there are more than {MAX_LABELS} labels")
        self.counts = counts
        self.order = order
        self.max_grams = max_grams
        self.labels = sorted(label_sizes)
        self.size = sum(label_sizes.values())

    def __getitem__(self, label: str) -> ContextTree:
        return self._collected[label]

    def __iter__(self) -> Iterator[str]:
        return iter(self.labels)

    def __len__(self) -> int:
        return len(self.labels)

    def map_texts(
        self,
        rows: DataFrame,
        code_length_fn: CodeLengthFn,
        steps: Sequence[TransformFactory],
        result_type: str,
    ) -> DataFrame:
        """Apply ``steps`` in order to the binary ``text`` column, replacing it with the resulting ``value`` column.

        Each step takes the trees and returns a transform over texts. The transform must query the trees only
        through ``code_length_fn``, request the same full-length n-grams from every tree, and not choose
        n-grams based on the results of earlier lookups.
        """
        if self.size <= self.max_grams:
            transform = partial(
                _apply_transforms, [step(self._collected) for step in steps]
            )
            value = map_texts(rows.sparkSession, col("text"), transform, result_type)
            return rows.withColumn("value", value).drop("text")

        indexed_df = checkpoint(
            rows.withColumn("number", monotonically_increasing_id())
        )
        text_bytes = (
            indexed_df.agg(F.sum(F.length("text") + _ROW_BYTES)).first()[0] or 0
        )
        block_id = _hash_bucket(
            col("number"), text_bytes * len(self) // SLICE_BYTES + 1
        )
        texts = indexed_df.select("number", block_id.alias("block"), "text")
        for step in steps[:-1]:
            texts = checkpoint(self._map_blocks(texts, code_length_fn, step, "binary"))
        values = self._map_blocks(texts, code_length_fn, steps[-1], result_type).select(
            "number", col("text").alias("value")
        )
        return indexed_df.drop("text").join(values, "number").drop("number")

    @cached_property
    def _collected(self) -> dict[str, ContextTree]:
        counts = self.counts.toArrow()
        return {
            label: _build_context_tree(counts, label, self.order)
            for label in self.labels
        }

    def _map_blocks(
        self,
        texts: DataFrame,
        code_length_fn: CodeLengthFn,
        step: TransformFactory,
        result_type: str,
    ) -> DataFrame:
        """Run ``step`` twice per block: first to record the n-grams it requests, then with their code lengths."""
        order, labels = self.order, self.labels

        def list_requested_grams(block: pa.Table) -> pa.Table:
            recorded_grams = [np.empty(0, np.int64)]

            def record_grams(label: str, grams: np.ndarray) -> np.ndarray:
                if label == labels[0]:
                    recorded_grams.append(grams)
                return np.zeros(len(grams))

            step(
                {
                    label: ContextTreeProxy(order, partial(record_grams, label))
                    for label in labels
                }
            )(block["text"].combine_chunks())
            grams = pc.unique(np.concatenate(recorded_grams))
            return pa.table(
                {"block": pa.repeat(block["block"][0], len(grams)), "gram": grams}
            )

        def transform_block(block: pa.Table, code_lengths: pa.Table) -> pa.Table:
            code_lengths = code_lengths.sort_by("gram")
            grams = code_lengths["gram"].to_numpy()
            bits = (
                pc.list_flatten(code_lengths["bits"])
                .to_numpy()
                .reshape(-1, len(labels))
            )
            transform = step(
                {
                    label: ContextTreeProxy.listing(order, grams, label_bits)
                    for label, label_bits in zip(labels, bits.T)
                }
            )
            return block.select(["number", "block"]).append_column(
                "text", transform(block["text"].combine_chunks())
            )

        requested_grams = checkpoint(
            texts.groupBy("block").applyInArrow(
                list_requested_grams, "block long, gram long"
            )
        )
        code_lengths = requested_grams.join(
            self._code_lengths(
                checkpoint(requested_grams.select("gram").distinct()), code_length_fn
            ),
            "gram",
        )
        blocks = texts.groupBy("block").cogroup(code_lengths.groupBy("block"))
        return blocks.applyInArrow(
            transform_block, f"number long, block long, text {result_type}"
        )

    def _code_lengths(
        self, grams: DataFrame, code_length_fn: CodeLengthFn
    ) -> DataFrame:
        """Compute the per-label ``bits`` of each full-length ``gram``, using the complete counts of its contexts."""
        order, labels = self.order, self.labels

        def score_bucket(requested_grams: pa.Table, counts: pa.Table) -> pa.Table:
            grams = np.sort(requested_grams["gram"].to_numpy())
            bits = np.column_stack(
                [
                    code_length_fn(_build_context_tree(counts, label, order), grams)
                    for label in labels
                ]
            )
            offsets = np.arange(0, bits.size + 1, len(labels), np.int32)
            return pa.table(
                {"gram": grams, "bits": pa.ListArray.from_arrays(offsets, bits.ravel())}
            )

        context = shiftright("gram", 8)
        bucket_id = _hash_bucket(
            context, (self.size + grams.count()) // _GRAMS_PER_PART + 1
        )
        suffixes = [context % 256**length + 256**length for length in range(order + 1)]
        contexts = grams.select(
            bucket_id.alias("part"), explode(array(*suffixes)).alias("context")
        ).distinct()
        counts = contexts.join(
            self.counts.withColumn("context", context), "context"
        ).drop("context")
        buckets = (
            grams.withColumn("part", bucket_id)
            .groupBy("part")
            .cogroup(counts.groupBy("part"))
        )
        return buckets.applyInArrow(score_bucket, "gram long, bits array<double>")


def build_ngram_table(
    texts: DataFrame, order: int, max_grams: int, prepare: ArrayTransform | None = None
) -> NgramTable:
    """Build a table from ``count_grams``. Nothing is pruned: ``max_grams`` is only the broadcast threshold."""
    return NgramTable(checkpoint(count_grams(texts, order, prepare)), order, max_grams)


def _build_context_tree(counts: pa.Table, label: str, order: int) -> ContextTree:
    label_counts = counts.filter(pc.equal(counts["label"], label))
    return ContextTree(
        order, label_counts["gram"].to_numpy(), label_counts["count"].to_numpy()
    )


def _hash_bucket(key: Column, num_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(num_buckets))


def _apply_transforms(computes: Sequence[ArrayTransform], texts: pa.Array) -> pa.Array:
    for transform in computes:
        texts = transform(texts)
    return texts
