from __future__ import annotations

import json
import string
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from seatwise.llm.batches import SegmentCache
from seatwise.llm.bpe import (
    EncodedChunk,
    merge_chunks,
    decode_documents,
    encode_documents,
    bisect_text,
    join,
)
from seatwise.llm.codec import Codec
from seatwise.llm.queries import bpe_round_trip
from seatwise.llm.recipe import BYTE_VOCABULARY, WORD_VOCABULARY
from seatwise.session import checkpoint
from tests.comparison import assert_same_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_docs_df,
    generate_text,
    read_parquet_rows,
)

# Fragments with context-dependent tokenization, repeated in runs longer than the initial re-encoding window.
_EDGE_CASE_FRAGMENTS = [
    "a",
    "th",
    "ing",
    "'",
    "'s",
    "'re",
    "7",
    ".",
    ",",
    "Σ",
    "İ",
    "😀",
    "<|endoftext|>",
    "<|",
    "ᄀ",
    "ᅡ",
]
_EDGE_CASE_FRAGMENTS += [
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "　",
    "\u0085",
    "\x1c",
    "́",
    "̖",
    "é",
    "the cat ",
]
_REPEATED_FRAGMENTS = st.tuples(
    st.sampled_from(_EDGE_CASE_FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 67, 150])
).map(lambda run: run[0] * run[1])
EDGE_CASE_TEXTS = st.lists(_REPEATED_FRAGMENTS, max_size=25).map("".join)


@pytest.fixture(scope="module", params=[WORD_VOCABULARY, BYTE_VOCABULARY])
def both_readings(request, libraries) -> tuple[Codec, Tokenizer]:
    return Codec.load(request.param), libraries[request.param]


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=150, deadline=None, database=None)
@given(text=EDGE_CASE_TEXTS, leaf_bytes=st.sampled_from([40, 150, 400]))
def test_merged_chunks_match_full_text_encoding(both_readings, text, leaf_bytes):
    codec, tokenizer = both_readings
    leaves = [leaf.decode() for leaf in bisect_text(text.encode(), leaf_bytes)]
    merged = merge_chunks(
        [EncodedChunk(leaf, codec.encode_text(leaf)) for leaf in leaves], codec
    )
    assert merged.ids.tolist() == reference_token_ids(tokenizer, text)


@settings(max_examples=150, deadline=None, database=None)
@given(texts=st.lists(EDGE_CASE_TEXTS, max_size=3))
def test_per_word_encoding_and_decoding_match_reference(both_readings, texts):
    codec, tokenizer = both_readings
    expected = [reference_token_ids(tokenizer, text) for text in texts]
    encoded = codec.encode(pa.array([text.encode() for text in texts], pa.binary()))
    assert encoded.to_pylist() == list(map(packed, expected))
    assert codec.decode(encoded).to_pylist() == tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


def test_join_handles_combining_mark_far_from_base_character(both_readings):
    codec, tokenizer = both_readings
    parts = ["word a" + "̖" * 300, "́ and on"]
    joined = join(
        *(EncodedChunk(part, codec.encode_text(part)) for part in parts), codec
    )
    assert joined.ids.tolist() == reference_token_ids(tokenizer, "".join(parts))


def test_join_reencodes_only_small_window_for_typical_text(monkeypatch):
    codec = Codec.load(WORD_VOCABULARY)
    window_sizes = []
    chunks = [
        EncodedChunk(text, codec.encode_text(text))
        for text in (generate_text(1, 2000), generate_text(2, 2000))
    ]
    original_encode = codec.encode_text
    monkeypatch.setattr(
        codec,
        "encode_text",
        lambda text: window_sizes.append(len(text)) or original_encode(text),
    )
    join(*chunks, codec)
    assert max(window_sizes) <= 256


def test_unknown_tokenizer_config_encodes_full_text_without_truncation(libraries):
    config = json.loads(libraries[BYTE_VOCABULARY].to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = Tokenizer.from_str(json.dumps(config))
    text = "one\ntwo\tthree four five"
    expected = reference_token_ids(tokenizer, text)
    tokenizer.enable_truncation(2)
    assert Codec(tokenizer.to_str()).encode(pa.array([text.encode()])).to_pylist() == [
        packed(expected)
    ]


def test_full_cache_recomputes_uncached_segments():
    computed = []
    cache = SegmentCache(
        lambda segment: computed.append(segment) or segment.upper(), max_bytes=300
    )
    for _ in range(2):
        assert cache(pa.array([b"a", b"b", b"c"])).to_pylist() == [b"A", b"B", b"C"]
    assert computed == [b"a", b"b", b"c", b"b", b"c"]


def test_latin_character_encoding_matches_reference(both_readings):
    codec, tokenizer = both_readings
    text = "".join(f" a{chr(code)}b, {chr(code)}." for code in range(0x180))
    assert codec.encode(pa.array([text.encode()])).to_pylist() == [
        packed(reference_token_ids(tokenizer, text))
    ]


def test_punctuation_and_newline_encoding_matches_reference(both_readings):
    codec, tokenizer = both_readings
    words = [
        f" a{chr(code)}{punct}s{punct}{punct}"
        for code in range(0x40, 0x100)
        for punct in string.punctuation
    ]
    texts = [
        "".join(words),
        "a\nb\n\nc \nd\r\ne.\nF\n",
        "g",
        "\nh",
        "\n",
        "i<|endoftext|>\nj",
    ]
    encoded = codec.encode(pa.array([text.encode() for text in texts]))
    assert encoded.to_pylist() == [
        packed(reference_token_ids(tokenizer, text)) for text in texts
    ]


def test_words_between_punctuation_bypass_library_pretokenizer(monkeypatch):
    codec = Codec.load(BYTE_VOCABULARY)
    encode_calls = []
    original_encode = codec.encode_text
    monkeypatch.setattr(
        codec,
        "encode_text",
        lambda text: encode_calls.append(text) or original_encode(text),
    )
    codec.encode(pa.array(["ONE! two! café!\nFour".encode()]))
    assert sorted(encode_calls) == ["\n", "!"]


def test_edge_case_encoding_and_decoding_match_reference(spark, both_readings):
    codec, tokenizer = both_readings
    rows = [*EDGE_CASE_ROWS, (9, "a" * 5001), (10, "<|endoftext|>" * 200)]
    encoded = checkpoint(
        encode_documents(make_docs_df(spark, rows), codec, leaf_bytes=500, decode=True)
    )
    expected = [(row[0], reference_token_ids(tokenizer, row[1])) for row in rows]
    texts = [tokenizer.decode(ids, skip_special_tokens=False) for _, ids in expected]
    assert_same_rows(
        encoded.collect(),
        [
            (doc_id, packed(ids), text, len(ids))
            for (doc_id, ids), text in zip(expected, texts)
        ],
    )
    assert_same_rows(
        decode_documents(encoded, codec).collect(),
        [(row[0], text) for row, text in zip(rows, texts)],
    )


def test_encode_documents_handles_empty_input(spark):
    assert (
        encode_documents(make_docs_df(spark, []), Codec.load(WORD_VOCABULARY)).collect()
        == []
    )


def test_sample_corpus_digests_match_reference(spark, sample_dir, libraries):
    tokenizer = libraries[WORD_VOCABULARY]
    expected = []
    for doc_id, text in read_parquet_rows(sample_dir, "documents", "doc_id", "text"):
        ids = reference_token_ids(tokenizer, text)
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(packed(ids)).hexdigest(),
                sha256(decoded).hexdigest(),
            )
        )
    assert_same_rows(bpe_round_trip(spark, sample_dir).collect(), expected)
