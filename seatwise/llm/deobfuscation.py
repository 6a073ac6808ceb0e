"""Noisy-channel deobfuscation of words disguised by leetspeak, spacing or repetition.

Each input character has several candidate decodings: ``1`` may be ``i``, ``l`` or a word break, a dot
may be a word break or noise, and a doubled letter may be kept or dropped. These candidates form a
lattice. Viterbi search finds the lowest-cost path, where the cost in bits is the channel cost of each
candidate plus the cost of the restored text under a character language model.

Words are decoded independently, and a run of three or more isolated characters counts as one word. A segment
of digits and symbols is either all leetspeak or all literal. It may be part of a word, so it shares a lattice
with its neighbours. The remaining spaces then form a second lattice, in which each is either genuine or inserted.
"""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, cached_property, lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from seatwise.llm.batches import (
    SegmentCache,
    flatten,
    rewrite_segments,
    unflatten,
    find_word_boundaries,
)
from seatwise.llm.corpus import to_utf8
from seatwise.llm.ngram_table import (
    ArrayTransform,
    NgramTable,
    Trees,
    build_ngram_table,
)
from seatwise.llm.ngrams import (
    PADDING,
    CachedCoder,
    ContextTreeProxy,
    ContextTree,
    suffix,
)
from seatwise.llm.spacing import restore_spacing

# Maps each digit or symbol to the letters it can represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}

# Channel costs, in bits.
SUBSTITUTION_COST = 2.0
LITERAL_COST = 12.0
WORD_BREAK_COST = 4.0
DOUBLED_CHAR_COST = 12.0
EXTRA_REPEAT_COST = 0.5
INSERTED_SPACE_COST = 12.0

MIN_SPACED_CHARS = 3
MAX_BROADCAST_GRAMS = 300_000

_STRIP_CHARS = string.whitespace + ".,;:?\"'*#%&)[]{}<>_-"
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1")
_LONG_RUN_PATTERN = re.compile(r"(.)\1{3,1000}")
_CLAUSE_TERMINATORS = np.frombuffer(b".,;:!?", np.uint8)
_SPACE_CANDIDATES = [(b" ", 0.0), (b"", INSERTED_SPACE_COST)]
# Marks the whitespace between words that share a lattice.
_JOIN_MARKER = "\v"

Candidate = tuple[bytes, float]
Paths = dict[int, tuple[float, tuple]]


class Deobfuscator:
    """Decodes text into its most likely lowercase words, each prefixed with a single space."""

    def __init__(self, language_model: ContextTree | ContextTreeProxy):
        self._language = language_model

    @staticmethod
    def fit(
        docs: DataFrame, order: int = 3, max_grams: int = MAX_BROADCAST_GRAMS
    ) -> DistributedDeobfuscator:
        """Fit on all n-grams of each full text. A model larger than ``max_grams`` is joined instead of broadcast."""
        texts = docs.select(lit("plain").alias("label"), to_utf8().alias("text"))
        return DistributedDeobfuscator(
            build_ngram_table(texts, order, max_grams, prepare=_replace_non_letters)
        )

    def __reduce__(self) -> tuple:
        return Deobfuscator, (self._language,)

    def restore(self, texts: pa.Array) -> pa.Array:
        """Deobfuscate each UTF-8 text in full."""
        return self.respace(self.respell(texts))

    def respell(self, texts: pa.Array) -> pa.Array:
        """Decode obfuscated words (the first stage of ``restore``)."""
        data, offsets = flatten(texts)
        data, boundaries = _merge_letterless_segments(
            data, offsets, _find_spaced_word_boundaries(data, offsets)
        )
        return rewrite_segments(data, offsets, boundaries, self._restore_words).cast(
            pa.binary()
        )

    def respace(self, respelt: pa.Array) -> pa.Array:
        """Remove inserted spaces (the second stage of ``restore``)."""
        return restore_spacing(
            respelt, self._language.order, self._gram_bits, INSERTED_SPACE_COST
        )

    def _restore_words(self, segments: pa.Array) -> pa.Array:
        """Normalize words and decode only the ambiguous ones. Most have a single-path lattice and need no search."""
        words = pc.utf8_trim(pc.utf8_lower(segments.cast(pa.string())), _STRIP_CHARS)
        prefixed = pc.binary_join_element_wise("", words, " ").cast(pa.large_binary())
        is_ambiguous = pa.array(_is_ambiguous(words))
        return pc.replace_with_mask(
            prefixed,
            is_ambiguous,
            self._decoded(words.filter(is_ambiguous).cast(pa.binary())),
        )

    @cached_property
    def _gram_bits(self) -> CachedCoder:
        return CachedCoder(self._language.smoothed_bits)

    @cached_property
    def _decoded(self) -> SegmentCache:
        return SegmentCache(self._decode, max_bytes=64 << 20)

    @cached_property
    def _bits_of(self) -> Callable[[int], float]:
        return lru_cache(1 << 16)(self._language.smoothed_bits_of)

    def _decode(self, segment: bytes) -> bytes:
        words = (
            word.strip(_STRIP_CHARS) for word in segment.decode().split(_JOIN_MARKER)
        )
        paths = self._start()
        for position, word in enumerate(words):
            word = _LONG_RUN_PATTERN.sub(
                r"\1\1\1", unicodedata.normalize("NFKC", word).lower()
            )
            prev_paths, paths = (
                self._extend(paths, [_SPACE_CANDIDATES] if position else []),
                {},
            )
            for lattice in _build_candidate_lattices(word):
                for state, scored_path in self._extend(prev_paths, lattice).items():
                    if state not in paths or scored_path[0] < paths[state][0]:
                        paths[state] = scored_path
        return b"".join(b" " + part for part in self._finish(paths).split())

    def best_path(self, lattice: Iterable[Sequence[Candidate]]) -> bytes:
        """Return the lowest-cost decoding of a lattice, assuming a space on each side."""
        return self._finish(self._extend(self._start(), lattice))

    def _start(self) -> Paths:
        order = self._language.order
        return {
            suffix(int.from_bytes(bytes([PADDING] * order) + b" ", "big"), order): (
                0.0,
                (),
            )
        }

    def _extend(self, paths: Paths, lattice: Iterable[Sequence[Candidate]]) -> Paths:
        """Run the Viterbi forward pass, keeping the lowest-cost path to each state (model context) as a linked list."""
        marker = 1 << 8 * self._language.order
        ngram_cost = self._bits_of
        for candidates in lattice:
            next_paths: Paths = {}
            for context, (path_cost, path) in paths.items():
                for decoded, channel_cost in candidates:
                    state, cost = context, path_cost + channel_cost
                    for byte in (
                        b"" if decoded == b" " and context & 0xFF == 0x20 else decoded
                    ):
                        ngram = state << 8 | byte
                        state = ngram % marker + marker
                        cost = cost + ngram_cost(ngram)
                    if state not in next_paths or cost < next_paths[state][0]:
                        next_paths[state] = cost, (path, decoded) if decoded else path
            paths = next_paths
        return paths

    def _finish(self, paths: Paths) -> bytes:
        parts, (_, path) = [], min(
            self._extend(paths, [[(b" ", 0.0)]]).values(), key=lambda x: x[0]
        )
        while path:
            path, decoded = path
            parts.append(decoded)
        return b"".join(reversed(parts))


class DistributedDeobfuscator(Deobfuscator):
    """A deobfuscator backed by a distributed character model. Using it locally collects the model."""

    def __init__(self, table: NgramTable):
        self._table = table

    @cached_property
    def _language(self) -> ContextTree:
        return _get_plain_text_model(self._table.order, self._table)

    def map_restored(
        self, df: DataFrame, compute: ArrayTransform, result_type: str
    ) -> DataFrame:
        """Replace the binary ``text`` column with ``value``, the result of ``compute`` on the restored text."""
        get_model = partial(_get_plain_text_model, self._table.order)
        steps = [
            lambda trees: Deobfuscator(get_model(trees)).respell,
            lambda trees: partial(
                _respace_and_compute, Deobfuscator(get_model(trees)), compute
            ),
        ]
        return self._table.map_texts(df, ContextTree.smoothed_bits, steps, result_type)


def build_lattice(word: str) -> Iterator[list[Candidate]]:
    """Yield the candidate decodings and their costs for each character of a lowercase word."""
    for position, character in enumerate(word):
        if character.isalpha():
            candidates = [(character.encode(), 0.0)]
        elif character in LEETSPEAK:
            ends_sentence = character == "!" and word[position + 1 : position + 2] in (
                "",
                "!",
            )
            candidates = [
                (letter.encode(), SUBSTITUTION_COST) for letter in LEETSPEAK[character]
            ]
            candidates.append((b" ", 0.0 if ends_sentence else LITERAL_COST))
        else:
            candidates = [(b"", 0.0), (b" ", WORD_BREAK_COST)]
        if position and word[position - 1] == character:
            in_long_run = 3 * character in word[max(position - 2, 0) : position + 2]
            candidates.append(
                (b"", EXTRA_REPEAT_COST if in_long_run else DOUBLED_CHAR_COST)
            )
        yield candidates


def _get_plain_text_model(order: int, trees: Trees) -> ContextTree | ContextTreeProxy:
    return trees.get("plain") or ContextTree(order, *np.empty((2, 0), np.int64))


def _respace_and_compute(
    restorer: Deobfuscator, compute: ArrayTransform, respelt: pa.Array
) -> pa.Array:
    return compute(restorer.respace(respelt))


def _build_candidate_lattices(word: str) -> list[list[list[Candidate]]]:
    """Return the word's lattice, or separate leetspeak and literal lattices if it has no letters."""
    if word.isalpha() and not _REPEATED_CHAR_PATTERN.search(word):
        return [[[(word.encode(), 0.0)]]]
    lattice = list(build_lattice(word))
    if any(map(str.isalpha, word)):
        return [lattice]
    leet_lattice = [
        [candidate for candidate in column if candidate != (b" ", LITERAL_COST)]
        for column in lattice
    ]
    return [
        leet_lattice,
        [
            [candidate for candidate in column if not candidate[0].isalpha()]
            for column in lattice
        ],
    ]


@cache
def _build_plain_letter_mask() -> np.ndarray:
    """Return a mask of the code points up to U+FFFF that are NFKC-normalized letters."""
    return np.array(
        [
            char.isalpha() and unicodedata.is_normalized("NFKC", char)
            for char in map(chr, range(0x10000))
        ]
    )


def _is_ambiguous(words: pa.Array) -> np.ndarray:
    """Flag words that are empty, repeat a character consecutively or contain anything but plain letters."""
    code_points = np.frombuffer(
        flatten(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(words).to_numpy()
    word_indices = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    is_ambiguous_char = ~_build_plain_letter_mask().take(code_points, mode="clip")
    is_ambiguous_char[1:] |= (code_points[1:] == code_points[:-1]) & (
        word_indices[1:] == word_indices[:-1]
    )
    return (lengths == 0) | (
        np.bincount(word_indices[is_ambiguous_char], minlength=len(words)) > 0
    )


def _find_spaced_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return word boundaries, excluding those inside a run of isolated characters."""
    boundaries = find_word_boundaries(data, offsets)
    # Including its leading space, an isolated character takes two bytes, or three if it is accented or ends a clause.
    sizes = np.diff(boundaries)
    last_bytes = data[boundaries[1:] - 1]
    is_isolated = (sizes <= 2) | (
        (sizes == 3) & ((last_bytes >= 0x80) | np.isin(last_bytes, _CLAUSE_TERMINATORS))
    )

    is_inside_run = np.zeros(len(boundaries), bool)
    is_inside_run[1:-1] = is_isolated[:-1] & is_isolated[1:]
    is_inside_run[np.searchsorted(boundaries, offsets)] = False
    run_ids = np.cumsum(~is_inside_run)
    return boundaries[
        ~is_inside_run | (np.bincount(run_ids)[run_ids] < MIN_SPACED_CHARS)
    ]


def _merge_letterless_segments(
    data: np.ndarray, offsets: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and boundaries, with join markers replacing boundaries around letterless leetspeak segments."""
    letter_flag = 1
    leetspeak_flag = 2
    byte_flags = np.zeros(256, np.uint8)
    # Classify each character by its first byte.
    byte_flags[list(string.ascii_letters.encode())] = byte_flags[0xC3:] = letter_flag
    byte_flags[[char.encode()[0] for char in LEETSPEAK]] = leetspeak_flag
    is_letterless = (
        np.bitwise_or.reduceat(byte_flags[data], boundaries[:-1]) == leetspeak_flag
    )

    should_merge = np.zeros(len(boundaries), bool)
    should_merge[1:-1] = is_letterless[:-1] | is_letterless[1:]
    should_merge[np.searchsorted(boundaries, offsets)] = False
    data = np.where(data == ord(_JOIN_MARKER), np.uint8(0x20), data)
    data[boundaries[should_merge]] = ord(_JOIN_MARKER)
    return data, boundaries[~should_merge]


def _replace_non_letters(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and collapse each run of non-letter ASCII characters into a single space."""
    data, offsets = flatten(pc.utf8_lower(texts.cast(pa.large_string())))
    is_letter = ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80)
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    starts = offsets[offsets < len(data)]
    keep_mask[starts] = is_letter[starts]
    positions = np.flatnonzero(keep_mask)
    return unflatten(
        np.where(is_letter, data, np.uint8(0x20)).take(positions),
        np.searchsorted(positions, offsets),
    )
