"""Vectorized Viterbi search that labels every space in a batch of texts as original or inserted.

A word at least as long as the model's context makes later spaces independent of earlier decisions. A text's
lattice therefore decomposes exactly into chains of spaces linked by shorter words. All chains are searched
in lockstep. A state is a bitmask of the last few decisions, with the latest in the lowest bit and 1 for inserted.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seatwise.llm.batches import flatten, unflatten
from seatwise.llm.ngrams import PADDING, suffix

_SPACES_PER_BATCH = 1 << 15
_PADDING_BYTES = bytes([PADDING] * 8)
# Byte length of a UTF-8 character, indexed by its first byte.
_UTF8_CHAR_LENGTHS = 1 + np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), "right")


def restore_spacing(
    texts: pa.Array,
    order: int,
    cost_fn: Callable[[np.ndarray], np.ndarray],
    inserted_bits: float,
) -> pa.Array:
    """Return the minimum-cost spacing of ``texts``, in which each word must be preceded by one space.

    Two single characters are never merged into a two-character word.
    """
    join_args = [
        pa.scalar(part, pa.large_binary())
        for part in (_PADDING_BYTES, b" " + _PADDING_BYTES, b"")
    ]
    padded, _ = flatten(
        pc.binary_join_element_wise(
            join_args[0], texts.cast(pa.large_binary()), *join_args[1:]
        )
    )
    lattice = _Lattice(padded, order, cost_fn, inserted_bits)
    data, bounds = flatten(texts)
    inserted_positions = np.flatnonzero(data == 0x20)[
        lattice.search()[~lattice.is_last]
    ]
    return unflatten(
        np.delete(data, inserted_positions),
        bounds - np.searchsorted(inserted_positions, bounds),
    )


class _Lattice:
    """Viterbi lattice over the spaces of texts that each end in a space and are padded on both sides."""

    def __init__(
        self,
        data: np.ndarray,
        order: int,
        cost_fn: Callable[[np.ndarray], np.ndarray],
        inserted_bits: float,
    ):
        self._data = data
        self._order = order
        self._coder = cost_fn
        self._inserted_bits = inserted_bits
        self._memory = max(order - 1, 2)
        self._spaces = spaces = np.flatnonzero(data == 0x20)
        self._is_first = data[spaces - 1] == PADDING
        self.is_last = data[spaces + 1] == PADDING
        # Properties of the word after each space.
        word_lengths = np.diff(spaces, append=len(data)) - 1
        self._is_lone = word_lengths == _UTF8_CHAR_LENGTHS.take(data[spaces + 1])
        self._ties = (word_lengths < order) | self._is_lone
        self._reach = np.where(self.is_last, 0, np.minimum(word_lengths, order))
        # The context before each space in the unmodified text.
        self._contexts = np.ones(len(spaces), np.int64)
        for offset in range(order, 0, -1):
            self._contexts = self._contexts << 8 | data.take(spaces - offset)

    def search(self) -> np.ndarray:
        """Return a mask of the spaces labelled as inserted on the minimum-cost path."""
        num_states = 1 << self._memory
        path = np.zeros(len(self._spaces), np.int64)
        is_linked = np.roll(self._ties, 1)
        chain_starts = np.flatnonzero(~is_linked)
        linked_indices = np.flatnonzero(is_linked)
        initial_costs = self._costs(chain_starts, 1)[:, 0]
        transition_costs = self._costs(linked_indices, num_states)
        path[chain_starts] = initial_costs[:, 1] < initial_costs[:, 0]

        indices = chain_starts[self._ties[chain_starts]] + 1
        backpointers = []
        best_costs = np.full((len(indices), num_states), np.inf)
        best_costs[:, :2] = initial_costs[self._ties[chain_starts]]
        while len(indices):
            # Each state has two predecessors, which differ in their oldest decision.
            path_costs = (
                best_costs[:, :, None]
                + transition_costs[np.searchsorted(linked_indices, indices)]
            ).reshape(-1, 2, num_states)
            best_costs = np.minimum(path_costs[:, 0], path_costs[:, 1])
            has_next = self._ties[indices]
            backpointers.append((indices, path_costs[:, 1] < path_costs[:, 0]))
            path[indices] = best_costs.argmin(axis=1)
            indices = indices[has_next] + 1
            best_costs = best_costs[has_next]
        for indices, oldest_bits in reversed(backpointers):
            path[indices - 1] = (
                oldest_bits[np.arange(len(indices)), path[indices]] * num_states
                + path[indices]
                >> 1
            )
        return path & 1 == 1

    def _costs(self, indices: np.ndarray, num_states: int) -> np.ndarray:
        """Return the cost in bits of both labels for the spaces at ``indices``, from the first ``num_states`` states."""
        costs = np.empty((len(indices), num_states, 2))
        for start in range(0, len(indices), _SPACES_PER_BATCH):
            batch = slice(start, start + _SPACES_PER_BATCH)
            for state in range(num_states):
                costs[batch, state, 0], costs[batch, state, 1] = self._choices(
                    indices[batch], state
                )
        return costs

    def _choices(
        self, indices: np.ndarray, state: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cost in bits of keeping and of dropping each space, scoring the next word while contexts differ."""
        merged_gram = self._context(indices, state)
        split_gram = merged_gram << 8 | 0x20
        keep_cost = self._coder(split_gram)
        drop_cost = np.where(
            self._is_first[indices] | self.is_last[indices], np.inf, self._inserted_bits
        )
        spaces = self._spaces[indices]
        lookahead = self._reach[indices]
        for offset in range(1, self._order + 1):
            byte, in_range = self._data.take(spaces + offset), offset <= lookahead
            split_gram, merged_gram = (
                suffix(gram << 8 | byte, self._order + 1)
                for gram in (split_gram, merged_gram)
            )
            keep_cost = keep_cost + in_range * self._coder(split_gram)
            drop_cost = drop_cost + in_range * self._coder(merged_gram)
        if state & 0b11 == 0b01:
            keep_cost[
                self._is_lone.take(indices - 1, mode="clip")
                & self._is_lone.take(indices - 2, mode="clip")
            ] = np.inf
        return keep_cost, drop_cost

    def _context(self, indices: np.ndarray, state: int) -> np.ndarray:
        """Return the context before each space, after removing the spaces that ``state`` marks as inserted."""
        if not state:
            return self._contexts[indices]
        prev_indices = np.maximum(indices - 1, 0)
        context = self._context(prev_indices, state >> 1)
        shift = 8 * self._reach[prev_indices]
        context = context if state & 1 else context << 8 | 0x20
        return suffix(
            context << shift | self._contexts[indices] & (1 << shift) - 1, self._order
        )
