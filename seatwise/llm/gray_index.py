"""A Gray-order hierarchical index that links 64-bit fingerprints within a Hamming distance.

Neighbours in Gray order share most of their leading bits. Each index node covers a contiguous range
of fingerprints, and stores a ``mask`` of their common bits and the ``pattern`` of those bits. Masks
only grow with depth, so the differences between two nodes accumulate. Once they exceed the maximum
distance, all pairs below those nodes are pruned.

Fingerprints within distance ``d`` match exactly on at least one of ``d + 1`` segments. The index is
therefore built once per segment, with that segment rotated to the front, where any mismatch is pruned
immediately. This keeps the search nearly linear without missing any links.

Levels above the blocks are DataFrames, searched with joins. Levels within a block are arrays in a
single task. Block size is bounded regardless of skew in the fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    explode,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
)

from seatwise.llm.batches import Batches, split_batches, map_batches, unflatten
from seatwise.operators.ordered import with_row_number
from seatwise.session import checkpoint

FINGERPRINT_BITS = 64
_PAIRS_PER_BATCH = 1 << 17


class _Level(NamedTuple):
    mask: np.ndarray
    pattern: np.ndarray


@dataclass(frozen=True)
class GrayIndex:
    """Links fingerprints that differ by at most ``max_distance`` bits. The other fields do not affect the result."""

    max_distance: int
    block_size: int = 8192
    fan_out: int = 32

    def __post_init__(self) -> None:
        if (
            not 0 <= self.max_distance < FINGERPRINT_BITS
            or self.block_size < 1
            or self.fan_out < 2
        ):
            raise ValueError(f"cannot search with {self}")

    @property
    def segment_bits(self) -> int:
        """The width of each segment, in bits."""
        return FINGERPRINT_BITS // (self.max_distance + 1)

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges (``node``, smaller ``parent``) connecting all ``fingerprint`` values within ``max_distance``.

        Each block pair emits a spanning forest of its matches, which preserves the connected components
        while keeping the output small for dense clusters.
        """
        blocks = checkpoint(self._blocks(fingerprints))
        pairs = self._close_blocks(
            checkpoint(
                with_row_number(blocks.drop("codes"), ["turn"], ["first"], "number")
            )
        )
        for side in ("left", "right"):
            codes = blocks.select(
                "turn", col("first").alias(side), col("codes").alias(f"{side}_codes")
            )
            pairs = pairs.join(codes, ["turn", side])
        return map_batches(pairs, self._link_blocks, "node long, parent long")

    def _blocks(self, fingerprints: DataFrame) -> DataFrame:
        """For each rotation (``turn``), build blocks of rotated ``codes`` spanning Gray ranks ``first`` to ``last``."""
        rotations = [
            segment * self.segment_bits for segment in range(self.max_distance + 1)
        ]
        exploded_df = (
            fingerprints.select("fingerprint")
            .distinct()
            .withColumn("turn", explode(lit(rotations)))
        )
        code = expr(
            f"shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, {FINGERPRINT_BITS} - turn)"
        )
        ranked_df = exploded_df.select("turn", code.alias("code"), code.alias("rank"))
        for shift in (1, 2, 4, 8, 16, 32):
            ranked_df = ranked_df.withColumn(
                "rank", col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
            )
        sorted_df = ranked_df.repartitionByRange("turn", "rank").sortWithinPartitions(
            "turn", "rank"
        )
        schema = (
            "turn int, first long, last long, mask long, pattern long, codes binary"
        )
        return map_batches(sorted_df, self._cut_blocks, schema)

    def _cut_blocks(self, batches: Batches) -> Batches:
        for batch in batches:
            rotations, codes, ranks = (
                batch[name].to_numpy() for name in ("turn", "code", "rank")
            )
            starts = np.union1d(
                np.arange(0, len(codes), self.block_size),
                np.flatnonzero(np.diff(rotations)) + 1,
            )
            offsets = np.append(starts, len(codes))
            block_ranges = {
                "turn": rotations[starts],
                "first": ranks[starts],
                "last": ranks[offsets[1:] - 1],
            }
            common_bits = _factor_common_bits(
                _build_leaf_level(codes), starts
            )._asdict()
            yield pa.record_batch(
                {**block_ranges, **common_bits, "codes": unflatten(codes, offsets)}
            )

    def _close_blocks(self, blocks: DataFrame) -> DataFrame:
        """Return the candidate block pairs left after pruning. Each node is identified by its ``first`` rank."""
        levels = []
        nodes = blocks.withColumn("number", col("number") - 1)
        max_node_idx = nodes.agg(F.max("number")).first()[0] or 0
        while max_node_idx or not levels:
            diff_bits = bit_and("pattern").bitwiseXOR(bit_or("pattern"))
            nodes = nodes.groupBy(
                "turn", expr(f"number DIV {self.fan_out}").alias("number")
            ).agg(
                collect_list(struct("first", "last", "mask", "pattern")).alias(
                    "children"
                ),
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                bit_and("mask").bitwiseAND(bitwise_not(diff_bits)).alias("mask"),
                bit_and("pattern").alias("pattern"),
            )
            levels.append(nodes := checkpoint(nodes))
            max_node_idx //= self.fan_out

        pairs = nodes.select(
            "turn", col("first").alias("left"), col("first").alias("right")
        )
        for level in reversed(levels):
            for side in ("left", "right"):
                children = level.select(
                    "turn",
                    col("first").alias(side),
                    col("children").alias(f"under_{side}"),
                )
                pairs = pairs.join(children, ["turn", side])
            pairs = pairs.withColumn("left", explode("under_left")).withColumn(
                "right", explode("under_right")
            )
            pairs = pairs.filter(self._may_link(col("left"), col("right")))
            pairs = pairs.select(
                "turn",
                col("left.first").alias("left"),
                col("right.first").alias("right"),
            )
        return pairs

    def _may_link(self, left: Column, right: Column) -> Column:
        """Check that two nodes are in order, overlap on the leading segment and may be within ``max_distance``."""
        suffix_bits = FINGERPRINT_BITS - self.segment_bits
        diff_bits = (
            left["pattern"]
            .bitwiseXOR(right["pattern"])
            .bitwiseAND(left["mask"])
            .bitwiseAND(right["mask"])
        )
        return (
            (left["first"] <= right["first"])
            & (
                shiftright(left["last"], suffix_bits)
                >= shiftright(right["first"], suffix_bits)
            )
            & (bit_count(diff_bits) <= self.max_distance)
        )

    def _link_blocks(self, batches: Batches) -> Batches:
        for batch in split_batches(batches, "left_codes"):
            for pair in batch.to_pylist():
                left, right = (
                    np.frombuffer(pair[side], np.uint64)
                    for side in ("left_codes", "right_codes")
                )
                codes = np.concatenate([left, right])
                rotation = pair["turn"]
                fingerprints = (
                    codes >> rotation
                    | codes << (FINGERPRINT_BITS - rotation) % FINGERPRINT_BITS
                ).view(np.int64)
                nodes, node_idx = np.unique(fingerprints, return_inverse=True)
                roots = np.arange(len(nodes))
                for left_idx, right_idx in self.close_pairs(left, right):
                    roots = _union_components(
                        roots, node_idx[left_idx], node_idx[len(left) + right_idx]
                    )
                has_parent = roots != np.arange(len(nodes))
                yield pa.record_batch(
                    {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
                )

    def close_pairs(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the index pairs of matching codes in two blocks, in batches of bounded size.

        Codes match if they have the same leading segment and are within ``max_distance``.
        """
        height = max(len(left), len(right)).bit_length()
        left_levels = _build_binary_tree(left, height)
        right_levels = _build_binary_tree(right, height)
        stack = [(height, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while stack:
            level, i, j = stack.pop()
            if level == 0:
                yield i, j
                continue
            left_nodes = left_levels[level - 1]
            right_nodes = right_levels[level - 1]
            i = (2 * i[:, None] + [0, 0, 1, 1]).ravel()
            j = (2 * j[:, None] + [0, 1, 0, 1]).ravel()
            in_bounds = (i < len(left_nodes.mask)) & (j < len(right_nodes.mask))
            i, j = i[in_bounds], j[in_bounds]
            diff_bits = (
                (left_nodes.pattern[i] ^ right_nodes.pattern[j])
                & left_nodes.mask[i]
                & right_nodes.mask[j]
            )
            same_segment = diff_bits >> (FINGERPRINT_BITS - self.segment_bits) == 0
            candidates = np.flatnonzero(
                same_segment & (np.bitwise_count(diff_bits) <= self.max_distance)
            )
            for start in range(0, len(candidates), _PAIRS_PER_BATCH):
                chunk = candidates[start : start + _PAIRS_PER_BATCH]
                stack.append((level - 1, i[chunk], j[chunk]))


def _build_leaf_level(codes: np.ndarray) -> _Level:
    return _Level(~np.zeros_like(codes), codes)


def _factor_common_bits(level: _Level, starts: np.ndarray) -> _Level:
    """Return the mask and pattern of the bits common to each range of nodes."""
    all_set = np.bitwise_and.reduceat(level.pattern, starts)
    any_set = np.bitwise_or.reduceat(level.pattern, starts)
    return _Level(
        np.bitwise_and.reduceat(level.mask, starts) & ~(all_set ^ any_set), all_set
    )


def _build_binary_tree(codes: np.ndarray, height: int) -> list[_Level]:
    levels = [_build_leaf_level(codes)]
    while len(levels) < height:
        levels.append(
            _factor_common_bits(levels[-1], np.arange(0, len(levels[-1].mask), 2))
        )
    return levels


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Run union-find over the (``src``, ``dst``) edges and return the smallest member of each node's component."""
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
