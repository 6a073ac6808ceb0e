"""Re-Pair compression of token ids, which repeatedly replaces frequent symbol pairs with new symbols.

Standard Re-Pair replaces one pair per step. Here each pass replaces all pairs whose count is close to
the maximum, resolving overlaps in favour of the more frequent pair, so a few vectorized passes suffice.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# A rule takes as much storage as four symbols, so it saves space from its fifth use.
MIN_PAIR_COUNT = 5
# Each pass selects the pairs whose count is within this factor of the highest count.
FREQUENCY_SPREAD = 16
# Once the count threshold reaches MIN_PAIR_COUNT, stop when a pass shrinks the sequence by less than this fraction.
MIN_GAIN = 0.02

_LOOKUP_BITS = 18


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar whose symbols index the token ids in ``terminals``, followed by the pairs in ``rules``.

    ``lengths`` holds the number of token ids that each rule expands to.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray

    def symbol_lengths(self) -> np.ndarray:
        """Return the number of token ids that each symbol expands to."""
        return np.concatenate([np.ones(len(self.terminals), np.int64), self.lengths])

    def expand(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)`` from ``symbols``. Rules outside that range are not expanded."""
        lengths, (left_symbols, right_symbols) = (
            self.symbol_lengths(),
            self.rules.T.astype(np.intp),
        )
        symbols = symbols.astype(np.intp)
        ends = np.cumsum(lengths[symbols])
        is_partial = start > 0 or (len(ends) > 0 and stop < ends[-1])
        offsets = ends - lengths[symbols] - start
        decoded = np.empty(stop - start, np.intp)
        while len(symbols):
            if is_partial:
                in_range = (offsets < len(decoded)) & (offsets + lengths[symbols] > 0)
                symbols = symbols[in_range]
                offsets = offsets[in_range]
            is_rule = symbols >= len(self.terminals)
            terminal_idx = np.flatnonzero(~is_rule)
            nonterminal_idx = np.flatnonzero(is_rule)
            decoded[offsets[terminal_idx]] = symbols[terminal_idx]
            rule_ids = symbols[nonterminal_idx] - len(self.terminals)
            offsets = offsets[nonterminal_idx]
            left = left_symbols[rule_ids]
            symbols = np.concatenate([left, right_symbols[rule_ids]])
            offsets = np.concatenate([offsets, offsets + lengths[left]])
        return self.terminals[decoded]


def compress(token_ids: np.ndarray) -> tuple[Grammar, np.ndarray]:
    """Compress ``token_ids`` into a grammar and a sequence of its symbols.

    Symbols are 16-bit, or 32-bit if the distinct token ids would leave too few symbols for rules.
    """
    is_used = np.bincount(token_ids) > 0
    terminals = np.flatnonzero(is_used).astype(token_ids.dtype)
    symbol_type, pair_type = (
        (np.uint16, np.uint32) if len(terminals) <= 49_152 else (np.uint32, np.uint64)
    )
    bits = np.iinfo(symbol_type).bits

    sequence = (np.cumsum(is_used) - 1).astype(symbol_type).take(token_ids)
    rules = np.empty((0, 2), symbol_type)
    lengths = np.ones(len(terminals), np.int64)
    while len(sequence) > MIN_PAIR_COUNT and (
        max_new_rules := min((1 << bits) - len(lengths), 1 << 15)
    ):
        pairs = sequence[:-1].astype(pair_type) << bits | sequence[1:]
        top_pairs, min_count = _select_frequent_pairs(pairs, max_new_rules)
        positions, ranks = _drop_overlaps(*_occurrences(pairs, top_pairs))
        saves_space = np.bincount(ranks, minlength=len(top_pairs)) >= MIN_PAIR_COUNT
        selected_idx = np.flatnonzero(saves_space.take(ranks))
        positions = positions[selected_idx]
        ranks = ranks[selected_idx]

        sequence[positions] = (len(lengths) + np.cumsum(saves_space) - 1).take(ranks)
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        sequence = sequence.compress(keep_mask)

        new_rules = np.stack(
            [top_pairs[saves_space] >> bits, top_pairs[saves_space]], axis=1
        ).astype(symbol_type)
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate([lengths, lengths[new_rules].sum(axis=1)])
        if not len(positions) or (
            min_count == MIN_PAIR_COUNT and len(positions) < MIN_GAIN * len(sequence)
        ):
            break
    return Grammar(terminals, rules, lengths[len(terminals) :]), sequence


def _select_frequent_pairs(pairs: np.ndarray, max_pairs: int) -> tuple[np.ndarray, int]:
    """Return the pairs selected for this pass, most frequent first, and the count threshold used."""
    # Most pairs are rare. Skipping the first few occurrences of each leaves only those that could save space.
    sorted_pairs = np.sort(pairs)
    num_skipped = MIN_PAIR_COUNT - 1
    repeats = sorted_pairs[num_skipped:][
        sorted_pairs[num_skipped:] == sorted_pairs[:-num_skipped]
    ]
    if not len(repeats):
        return repeats, MIN_PAIR_COUNT
    starts = np.flatnonzero(np.concatenate([[True], repeats[1:] != repeats[:-1]]))
    unique_pairs = repeats[starts]
    counts = np.diff(starts, append=len(repeats)) + num_skipped
    min_count = max(int(counts.max()) // FREQUENCY_SPREAD, MIN_PAIR_COUNT)
    eligible_idx = np.flatnonzero(counts >= min_count)
    return (
        unique_pairs[
            eligible_idx[np.argsort(-counts[eligible_idx], kind="stable")[:max_pairs]]
        ],
        min_count,
    )


def _occurrences(
    pairs: np.ndarray, top_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and rank of each occurrence of ``top_pairs``.

    On a hash collision, the less frequent pair is deferred to the next pass.
    """
    pair_bits = 8 * pairs.itemsize
    golden_ratio = pairs.dtype.type(0x9E3779B97F4A7C15 >> (64 - pair_bits))

    def hash_to_slot(values: np.ndarray) -> np.ndarray:
        return values * golden_ratio >> (pair_bits - _LOOKUP_BITS)

    if not len(top_pairs):
        return np.empty(0, np.intp), np.empty(0, np.uint16)
    rank_by_slot = np.zeros(1 << _LOOKUP_BITS, np.uint16)
    slots, best_ranks = np.unique(hash_to_slot(top_pairs), return_index=True)
    rank_by_slot[slots] = best_ranks
    ranks = rank_by_slot.take(hash_to_slot(pairs))
    positions = np.flatnonzero(top_pairs.take(ranks) == pairs)
    return positions, ranks[positions]


def _drop_overlaps(
    positions: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select non-overlapping occurrences in rank order. In a run of one symbol, even positions take priority."""
    selected = [(positions[:0], ranks[:0])]
    while len(positions):
        overlaps_next = positions[1:] - positions[:-1] == 1
        priority = 2 * ranks + (positions.astype(np.uint16) & 1)
        outranks_next = priority[:-1] < priority[1:]
        is_selected = np.ones(len(positions), bool)
        is_selected[:-1] &= ~overlaps_next | outranks_next
        is_selected[1:] &= ~overlaps_next | ~outranks_next
        is_pending = ~is_selected
        is_pending[:-1] &= ~(overlaps_next & is_selected[1:])
        is_pending[1:] &= ~(overlaps_next & is_selected[:-1])
        selected_idx = np.flatnonzero(is_selected)
        pending_idx = np.flatnonzero(is_pending)
        selected.append((positions[selected_idx], ranks[selected_idx]))
        positions = positions[pending_idx]
        ranks = ranks[pending_idx]
    return np.concatenate([position for position, _ in selected]), np.concatenate(
        [rank for _, rank in selected]
    )
