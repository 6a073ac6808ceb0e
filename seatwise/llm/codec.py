"""A ``tokenizers`` wrapper for Arrow arrays. Token ids are packed as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import codecs
import json
import os
import re
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from seatwise.llm.batches import (
    BatchSegmentCache,
    flatten,
    is_letter,
    rewrite_segments,
    to_bytes_list,
    unflatten,
    find_word_boundaries,
)

ID_TYPE = np.dtype("<u4")

# Normaliser and pre-tokenizer steps of two common tokenizer types. Both encode each word independently.
_CASED_STEPS = ({"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},)
_UNCASED_STEPS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)
# Added tokens of this form can neither span a word boundary nor be a plain word.
_BRACKETED_TOKEN_PATTERN = re.compile(r"<[\w|/]+>")
_PUNCTUATION = string.punctuation.encode().translate(None, b"<>|/_")
_LATIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ÿ]+\z"
# Byte-level tokenizers map unprintable Latin-1 bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)


class Codec:
    """Encodes without special tokens, truncation or padding, and decodes without skipping any tokens.

    If the tokenizer is known to encode words independently, each distinct word is encoded once.
    Otherwise, texts are encoded whole. In both cases the ids match the ``tokenizers`` library's output.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        self._is_uncased = _has_steps(config, _UNCASED_STEPS)
        self._is_word_local = (
            self._is_uncased or _has_steps(config, _CASED_STEPS)
        ) and all(
            _BRACKETED_TOKEN_PATTERN.fullmatch(token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
        self.longest_added_token = max(
            (len(token["content"]) for token in config["added_tokens"]), default=0
        )

    @classmethod
    def load(cls, filename: str, directory: str | None = None) -> Codec:
        """Load a tokenizer file from ``directory`` (default ``$TOKENIZER_DIR``). Executors do not need the file."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
                encoding="utf-8"
            )
        )

    def __reduce__(self) -> tuple:
        return Codec, (self._definition,)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _encode_pieces(self) -> BatchSegmentCache:
        return BatchSegmentCache(self._encode_new_pieces)

    def _encode_new_pieces(self, segments: pa.Array) -> pa.Array:
        texts = segments.cast(pa.large_string())
        is_word = pc.and_(
            pc.match_substring_regex(texts, _LATIN_WORD_PATTERN), self._is_word_local
        )
        needs_fallback = pc.invert(is_word)
        fallback_ids = [
            self.encode_text(text).tobytes()
            for text in to_bytes_list(texts.filter(needs_fallback))
        ]
        ids = pc.replace_with_mask(
            segments, needs_fallback, pa.array(fallback_ids, pa.large_binary())
        )
        return (
            pc.replace_with_mask(ids, is_word, self._merge(segments.filter(is_word)))
            if is_word.true_count
            else ids
        )

    def _merge(self, words: pa.Array) -> pa.Array:
        """Encode plain words as packed ids, skipping the pre-tokenizer, which takes three times as long as merging."""
        joined = b"\0".join(to_bytes_list(words))
        if self._is_uncased:
            joined = joined.decode().replace(" ", "").lower().encode()
        byte_level_words = codecs.charmap_decode(joined, "strict", _BYTE_TO_UNICODE)[
            0
        ].split(_BYTE_TO_UNICODE[0])
        ids, offsets = [], [0]
        for tokens in map(self._tokenizer.model.tokenize, byte_level_words):
            ids += [token.id for token in tokens]
            offsets.append(len(ids))
        return unflatten(np.array(ids, ID_TYPE), np.array(offsets))

    @cached_property
    def _spellings(self) -> pa.Array:
        max_id = max(self._tokenizer.get_vocab().values())
        return pa.array(
            map(self._tokenizer.id_to_token, range(max_id + 1)), pa.string()
        )

    def encode_text(self, text: str) -> np.ndarray:
        """Encode a single string as token ids."""
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text as packed token ids."""
        data, offsets = flatten(texts)
        boundaries = (
            _find_segment_boundaries(data, offsets)
            if self._is_word_local
            else np.unique(offsets)
        )
        return rewrite_segments(data, offsets, boundaries, self._encode_pieces)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids to text."""
        ids, offsets = unpack(packed_ids)
        if self._tokenizer.decoder is None:
            return pc.binary_join(
                pa.LargeListArray.from_arrays(offsets, self._spellings.take(ids)), " "
            )
        sequences = (
            ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        )
        return pa.array(
            [
                self._tokenizer.decode(seq, skip_special_tokens=False)
                for seq in sequences
            ],
            pa.string(),
        )


def unpack(packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a column of packed token ids into a flat id array and row offsets."""
    data, offsets = flatten(packed_ids)
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


def _find_segment_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return boundaries that separate most words from trailing punctuation and a single leading newline."""
    boundaries = find_word_boundaries(data, offsets, also_before=_PUNCTUATION)
    newlines = np.flatnonzero((data[:-1] == 0x0A) & is_letter(data[1:]))
    insert_indices = np.searchsorted(boundaries, newlines, side="right")
    is_single_newline = (boundaries[insert_indices - 1] == newlines) & (
        boundaries[insert_indices] > newlines + 1
    )
    return np.insert(
        boundaries, insert_indices[is_single_newline], newlines[is_single_newline] + 1
    )


def _has_steps(config: dict, expected: tuple[dict, ...]) -> bool:
    sections = (
        (config["normalizer"], "normalizers"),
        (config["pre_tokenizer"], "pretokenizers"),
    )
    steps = [
        step
        for section, steps_key in sections
        if section
        for step in section.get(steps_key, [section])
    ]
    return len(steps) == len(expected) and all(
        spec.items() <= step.items() for spec, step in zip(expected, steps)
    )
