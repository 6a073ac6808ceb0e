from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from seatwise.llm.codec import Codec
from seatwise.llm.grammar import compress
from seatwise.llm.queries import token_shard_contents
from seatwise.llm.recipe import BYTE_VOCABULARY
from seatwise.llm.token_shards import Shard, TokenShards, write_token_shards
from tests.comparison import assert_same_rows
from tests.llm.documents import EDGE_CASE_ROWS, make_docs_df, read_parquet_rows

_PHRASES = st.tuples(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), min_size=1, max_size=5),
    st.integers(1, 300),
)


def make_single_doc_shard(token_ids: np.ndarray) -> Shard:
    return Shard(
        pa.BufferReader(
            Shard.pack(pa.array([1]), token_ids, np.array([0, len(token_ids)]))
        ),
        0,
    )


@settings(max_examples=150, deadline=None, database=None)
@given(phrases=st.lists(_PHRASES, min_size=1, max_size=20), data=st.data())
def test_shard_round_trips_any_token_range(phrases, data):
    token_ids = np.array(
        [token for phrase, repeats in phrases for token in phrase * repeats], "<u4"
    )
    start = data.draw(st.integers(0, len(token_ids)))
    stop = data.draw(st.integers(start, len(token_ids)))
    shard = make_single_doc_shard(token_ids)
    assert shard.read(0, len(token_ids)).tolist() == token_ids.tolist()
    assert shard.read(start, stop).tolist() == token_ids[start:stop].tolist()


def test_grammar_rules_nest_and_record_expansion_lengths():
    grammar, sequence = compress(np.tile(np.array([5, 9, 5, 7], "<u4"), 4096))
    assert len(sequence) < 40 and len(grammar.rules) < 20
    for symbol, length in enumerate(grammar.lengths, len(grammar.terminals)):
        assert (
            length
            == grammar.symbol_lengths()[
                grammar.rules[symbol - len(grammar.terminals)]
            ].sum()
        )


def test_compresses_when_distinct_token_count_exceeds_uint16_range():
    token_ids = np.concatenate([np.arange(70_000), np.tile([3, 4, 5], 30_000)]).astype(
        "<u4"
    )
    assert len(compress(token_ids)[1]) < 71_000
    assert (
        make_single_doc_shard(token_ids).read(60_000, 90_000).tolist()
        == token_ids[60_000:90_000].tolist()
    )


def test_edge_case_rows_are_stored_in_id_order_and_support_random_access(
    spark, tmp_path, libraries
):
    shard_dir = tmp_path / "some shards"
    write_token_shards(
        make_docs_df(spark, EDGE_CASE_ROWS),
        str(shard_dir),
        Codec.load(BYTE_VOCABULARY),
        7,
        shard_tokens=300,
    )
    (shard_dir / "000000-abandoned.rpg").write_bytes(b"what a lost task left behind")
    shards = TokenShards(spark, str(shard_dir))

    stored = sorted(shards.documents().collect(), key=lambda row: row.start)
    expected = [
        (row[0], [*libraries[BYTE_VOCABULARY].encode(row[1] or "").ids, 7])
        for row in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored],
        expected,
    )
    assert [row.doc_id for row in stored] == [None] * 3 + sorted(
        row[0] for row in EDGE_CASE_ROWS if row[0] is not None
    )
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]

    stream = np.frombuffer(b"".join(row.ids for row in stored), "<u4")
    for start, stop in (
        (0, 1),
        (250, 2500),
        (50_000, 50_010),
        (len(stream) - 3, len(stream) + 9),
    ):
        assert shards.read(start, stop).tolist() == stream[start:stop].tolist()


def test_empty_input_produces_no_shards(spark, tmp_path):
    shards = write_token_shards(
        make_docs_df(spark, []), str(tmp_path), Codec.load(BYTE_VOCABULARY)
    )
    assert shards.documents().collect() == [] and len(shards.read(0, 10)) == 0


def test_sample_corpus_round_trips_and_is_smaller_than_uncompressed_ids(
    spark, sample_dir, tmp_path, libraries
):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    ):
        token_ids = np.array(
            [*libraries[BYTE_VOCABULARY].encode(text, add_special_tokens=False).ids, 0],
            "<u4",
        )
        expected.append(
            (doc_id, start, len(token_ids), zlib.crc32(token_ids.tobytes()))
        )
        start += len(token_ids)
    assert_same_rows(
        token_shard_contents(spark, sample_dir, str(tmp_path)).collect(), expected
    )
    assert sum(file.stat().st_size for file in tmp_path.glob("*.rpg")) < 0.7 * 2 * start
