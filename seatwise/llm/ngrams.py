"""Variable-order byte context trees built from corpus-wide n-gram counts.

An n-gram is packed into one integer: a leading 1 followed by its bytes, with the last byte least
significant. Its context is then ``gram >> 8``, the empty context is 1, and a sorted array of n-grams
forms a tree that supports vectorised lookups across many texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.batches import SLICE_BYTES, Batches, flatten, map_batches, iter_slices

# Left-pads every text. This byte never occurs in valid UTF-8.
PADDING = 0xFF
MAX_ORDER = 6

_BLOCK_BYTES = SLICE_BYTES + (SLICE_BYTES >> 2)
_GRAMS_PER_BLOCK = 1 << 20
# Bits are summed as integer multiples of this unit, so a text's total does not depend on the rest of its batch.
_BIT_UNIT = 2.0**-24


class ContextTree:
    """Frozen counts of the bytes that follow each context of up to ``order`` bytes."""

    def __init__(self, order: int, grams: np.ndarray, counts: np.ndarray):
        sort_indices = np.argsort(grams)
        self.order = order
        self.grams = grams[sort_indices]
        self.contexts, context_indices = np.unique(self.grams >> 8, return_inverse=True)
        # Each array ends in a zero sentinel, so a missing n-gram or context (index -1) reads as 0.
        self._counts = np.append(counts[sort_indices], 0).astype(float)
        sum_by_context = partial(
            np.bincount, context_indices, minlength=len(self.contexts) + 1
        )
        self._totals = sum_by_context(self._counts[:-1])
        self._kinds = sum_by_context()
        lower_order_grams = suffix(
            self.grams, np.maximum(gram_length(self.grams) - 1, 0)
        )
        self._totals_in_shorter = sum_by_context(
            self._counts[_find_sorted(self.grams, lower_order_grams)]
        )

    def escape_bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length of the last byte of each full-length n-gram, using PPM method C with exclusions.

        The byte is coded in the longest context where it was observed. Each longer context adds an escape
        cost and excludes its observed bytes from the next shorter one. After the empty context, all
        remaining bytes are equally likely.
        """
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        excluded_total = excluded_distinct = 0
        for length in range(self.order + 1, 0, -1):
            gram = suffix(grams[pending], length)
            count = self._counts[_find_sorted(self.grams, gram)]
            context = _find_sorted(self.contexts, gram >> 8)
            escapes = self._kinds[context] - excluded_distinct
            weight = self._totals[context] - excluded_total + escapes
            bits[pending] += np.log2(
                np.maximum(weight, 1)
                / np.where(count > 0, count, np.maximum(escapes, 1))
            )
            pending = pending[count == 0]
            context = context[count == 0]
            excluded_total = self._totals_in_shorter[context]
            excluded_distinct = self._kinds[context]
        bits[pending] += np.log2(256 - excluded_distinct)
        return bits

    def smoothed_bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length of the last byte of each n-gram, using interpolated Witten-Bell smoothing."""
        probability = np.full(len(grams), 1 / 256)
        lengths = gram_length(grams)
        for length in range(1, self.order + 2):
            gram = suffix(grams, length)
            count = self._counts[_find_sorted(self.grams, gram)]
            context = _find_sorted(self.contexts, gram >> 8)
            total = self._totals[context]
            escapes = self._kinds[context]
            interpolated = (count + escapes * probability) / np.maximum(
                total + escapes, 1
            )
            probability = np.where(
                (escapes > 0) & (length <= lengths), interpolated, probability
            )
        return -np.log2(probability)

    def smoothed_bits_of(self, gram: int) -> float:
        """Return ``smoothed_bits`` for a single full-length n-gram."""
        known_bits = self._known_bits
        back_off_bits = self._back_off_bits
        bits = 0.0
        length = self.order
        while gram not in known_bits:
            bits += back_off_bits.get(gram >> 8, 0.0)
            gram, length = suffix(gram, length), length - 1
        return _quantise_bits(bits + known_bits[gram])

    @cached_property
    def _known_bits(self) -> dict[int, float]:
        return {
            1: 8.0,
            **dict(zip(self.grams.tolist(), self.smoothed_bits(self.grams).tolist())),
        }

    @cached_property
    def _back_off_bits(self) -> dict[int, float]:
        """The back-off penalty, in bits, that each context adds to the code length of an unseen byte."""
        return dict(
            zip(
                self.contexts.tolist(),
                np.log2(1 + self._totals[:-1] / self._kinds[:-1]).tolist(),
            )
        )


class ContextTreeProxy:
    """Proxy for a tree that is not held locally. Delegates to ``coder``, which implements the one coding in use."""

    def __init__(self, order: int, coder: Callable[[np.ndarray], np.ndarray]):
        self.order = order
        self.escape_bits = self.smoothed_bits = coder

    @classmethod
    def listing(
        cls, order: int, grams: np.ndarray, bits: np.ndarray
    ) -> ContextTreeProxy:
        """Build a proxy from sorted ``grams`` and their ``bits``. Looking up any other n-gram raises ``KeyError``."""

        def look_up(requested_grams: np.ndarray) -> np.ndarray:
            positions = _find_sorted(grams, requested_grams)
            if (positions < 0).any():
                raise KeyError("the code length of a gram was not fetched")
            return bits[positions]

        return cls(order, look_up)

    def smoothed_bits_of(self, gram: int) -> float:
        """Return ``smoothed_bits`` for a single full-length n-gram."""
        return _quantise_bits(self.smoothed_bits(np.array([gram]))[0])


class CachedCoder:
    """A fixed-size, direct-mapped cache of the code lengths returned by ``coder``."""

    SLOT_BITS = 19
    # Fibonacci hashing: 2 ** 64 divided by the golden ratio, as a signed integer.
    MULTIPLIER = -0x61C8864680B583EB

    def __init__(self, coder: Callable[[np.ndarray], np.ndarray]):
        self._coder = coder
        self._grams, self._bits = np.zeros(1 << self.SLOT_BITS, np.int64), np.zeros(
            1 << self.SLOT_BITS
        )

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        slots = (grams * self.MULTIPLIER >> 64 - self.SLOT_BITS) & (
            len(self._grams) - 1
        )
        bits = self._bits.take(slots)
        misses = np.flatnonzero(self._grams.take(slots) != grams)
        if len(misses):
            bits[misses] = self._coder(grams[misses])
            miss_slots, first_indices = np.unique(slots[misses], return_index=True)
            self._grams[miss_slots], self._bits[miss_slots] = (
                grams[misses[first_indices]],
                bits[misses[first_indices]],
            )
        return bits


def suffix(grams: np.ndarray | int, length: np.ndarray | int) -> np.ndarray | int:
    """Return the n-gram formed by the last ``length`` bytes."""
    marker = 1 << 8 * length
    return grams & (marker - 1) | marker


def gram_length(grams: np.ndarray) -> np.ndarray:
    """Return the number of bytes in each n-gram."""
    return np.searchsorted(1 << 8 * np.arange(1, 8), grams, side="right")


def count_grams(
    texts: DataFrame, order: int, prepare: Callable[[pa.Array], pa.Array] | None = None
) -> DataFrame:
    """Count all byte n-grams in the binary ``text`` column per non-null ``label``, after applying ``prepare``.

    Returns ``label``, ``gram`` and ``count``. Tasks shuffle partial counts rather than texts, so label skew
    adds no cost.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    labelled_df = texts.select("label", "text").filter("label IS NOT NULL")
    partial_counts = map_batches(
        labelled_df,
        partial(_count_partition_grams, order, prepare),
        "label string, gram long, count long",
    )
    return partial_counts.groupBy("label", "gram").agg(F.sum("count").alias("count"))


def compute_total_bits(
    texts: pa.Array, order: int, coders: Sequence[Callable[[np.ndarray], np.ndarray]]
) -> np.ndarray:
    """Return the total code length per coder (rows) and text (columns). N-grams are deduplicated per block."""
    data, bounds = flatten(texts)
    totals = np.zeros((len(coders), len(texts)), np.int64)
    for start, grams in _iter_gram_blocks(data, bounds, order):
        encoded = pa.array(grams).dictionary_encode()
        distinct_grams = encoded.dictionary.to_numpy()
        inverse_indices = encoded.indices.to_numpy().astype(np.intp)
        # Tree lookups are several times faster on sorted input.
        sort_indices = np.argsort(distinct_grams)
        bit_units = np.empty(len(distinct_grams), np.int64)
        local_bounds = np.clip(bounds - start, 0, len(grams))
        text_indices = np.flatnonzero(np.diff(local_bounds))
        for total, coder in zip(totals, coders):
            bit_units[sort_indices] = np.rint(
                coder(distinct_grams[sort_indices]) / _BIT_UNIT
            )
            total[text_indices] += np.add.reduceat(
                bit_units.take(inverse_indices), local_bounds[text_indices]
            )
    return totals * _BIT_UNIT


def _quantise_bits(bits: float) -> float:
    return round(bits / _BIT_UNIT) * _BIT_UNIT


def _find_sorted(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each of ``values`` in the sorted ``keys``, or -1 if it is missing."""
    if not len(keys):
        return np.full(len(values), -1)
    positions = np.searchsorted(keys, values)
    return np.where(keys.take(positions, mode="clip") == values, positions, -1)


def _iter_gram_blocks(
    data: np.ndarray, bounds: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield bounded-size ``(offset, grams)`` blocks containing the full-length n-gram that ends at each byte."""
    for start in range(0, len(data), _BLOCK_BYTES):
        context_start = max(start - order, 0)
        column = data[context_start : start + _BLOCK_BYTES]
        text_starts = (
            bounds[(bounds >= context_start) & (bounds < context_start + len(column))]
            - context_start
        )
        grams = np.zeros((len(column), 8), np.uint8)
        for lag in range(order + 1):
            grams[:, lag] = column
            column = np.roll(column, 1)
            column[text_starts] = PADDING
        grams[:, order + 1] = 1
        yield start, grams.view("<i8").ravel()[start - context_start :]


def _count_partition_grams(
    order: int, prepare: Callable[[pa.Array], pa.Array] | None, batches: Batches
) -> Batches:
    for batch in batches:
        for label in batch["label"].unique():
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            partial_counts = []
            for row_slice in iter_slices(texts):
                for _, grams in _iter_gram_blocks(
                    *flatten(
                        prepare(texts[row_slice]) if prepare else texts[row_slice]
                    ),
                    order,
                ):
                    partial_counts.append(pc.value_counts(grams))
                    if sum(map(len, partial_counts)) > _GRAMS_PER_BLOCK:
                        yield from _aggregate_suffix_counts(
                            label, partial_counts, order
                        )
                        partial_counts = []
            if partial_counts:
                yield from _aggregate_suffix_counts(label, partial_counts, order)


def _aggregate_suffix_counts(
    label: pa.Scalar, partial_counts: Sequence[pa.StructArray], order: int
) -> Batches:
    grams, counts = (
        field.to_numpy() for field in pa.concat_arrays(partial_counts).flatten()
    )
    for length in range(order + 1, 0, -1):
        grams, inverse_indices = np.unique(suffix(grams, length), return_inverse=True)
        counts = np.bincount(inverse_indices, counts).astype(np.int64)
        yield pa.record_batch(
            {"label": pa.repeat(label, len(grams)), "gram": grams, "count": counts}
        )
