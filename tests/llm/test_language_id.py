from __future__ import annotations

import math
import random
import string
import zlib
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from seatwise.llm import ngram_table, ngrams
from seatwise.llm.corpus import to_utf8
from seatwise.llm.language_id import LanguageModel, identify_languages
from seatwise.llm.queries import language_predictions
from tests.comparison import assert_same_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_docs_df,
    generate_text,
    read_parquet_rows,
    write_corpus,
)

ORDER = 3


def get_context_byte_pairs(text: str) -> list[tuple[bytes, int]]:
    padded = b"\xff" * ORDER + text.encode()
    return [(padded[i - ORDER : i], padded[i]) for i in range(ORDER, len(padded))]


def reference_code_lengths(train_texts: list[str], texts: list[str]) -> list[float]:
    """Compute each text's code length in bits, byte by byte, using PPM method C with exclusions."""
    context_counts = defaultdict(Counter)
    for (context, byte), count in Counter(
        pair for text in train_texts for pair in get_context_byte_pairs(text)
    ).items():
        for start in range(ORDER + 1):
            context_counts[context[start:]][byte] += count

    def compute_code_length(context: bytes, byte: int) -> float:
        total_bits, excluded = 0.0, set()
        for start in range(ORDER + 1):
            counts = {
                symbol: count
                for symbol, count in context_counts[context[start:]].items()
                if symbol not in excluded
            }
            if counts:
                total_bits += math.log2(
                    (sum(counts.values()) + len(counts)) / counts.get(byte, len(counts))
                )
            if byte in counts:
                return total_bits
            excluded.update(counts)
        return total_bits + math.log2(256 - len(excluded))

    return [
        sum(compute_code_length(*pair) for pair in get_context_byte_pairs(text))
        for text in texts
    ]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return LanguageModel.fit(make_docs_df(spark, EDGE_CASE_ROWS), ORDER)


def test_code_lengths_match_reference_ppm_across_block_boundaries(model, monkeypatch):
    monkeypatch.setattr(ngrams, "_BLOCK_BYTES", 37)
    texts = ["", generate_text(9, 40), "k", "", "学校 kalo? Two kaka wordsel", "ka"]
    for language, bits in zip(
        model.trees, model.code_lengths(pa.array([text.encode() for text in texts]))
    ):
        assert bits == pytest.approx(
            reference_code_lengths(
                [row[1] for row in EDGE_CASE_ROWS if row[2] == language], texts
            )
        )


@pytest.mark.parametrize("context", [b"kal", b"?ka", b"???", b"\xff\xff\xff"])
def test_next_byte_probabilities_sum_to_one(model, context):
    grams = int.from_bytes(b"\x01" + context + b"\x00", "big") + np.arange(256)
    tree = model.trees["aa"]
    assert [
        np.exp2(-coder(grams)).sum() for coder in (tree.escape_bits, tree.smoothed_bits)
    ] == pytest.approx([1, 1])


def test_model_over_max_grams_keeps_all_ngrams_and_valid_probabilities(spark, model):
    tree = LanguageModel.fit(
        make_docs_df(spark, EDGE_CASE_ROWS), ORDER, max_grams=400
    ).trees["aa"]
    assert len(tree.grams) > 400 and np.array_equal(tree.grams, model.trees["aa"].grams)
    grams = int.from_bytes(b"\x01ren\x00", "big") + np.arange(256)
    assert np.exp2(-tree.escape_bits(grams)).sum() == pytest.approx(1)


def test_max_grams_does_not_change_code_lengths(spark, model):
    tree = LanguageModel.fit(
        make_docs_df(spark, EDGE_CASE_ROWS), ORDER, max_grams=1000
    ).trees["aa"]
    max_order_grams = tree.grams[ngrams.gram_length(tree.grams) == ORDER + 1]
    assert len(max_order_grams) > 50 and len(tree.grams) == len(model.trees["aa"].grams)
    assert tree.escape_bits(max_order_grams) == pytest.approx(
        model.trees["aa"].escape_bits(max_order_grams)
    )
    successors = (max_order_grams[:, None] >> 8 << 8 | np.arange(256)).ravel()
    for coder in (tree.escape_bits, tree.smoothed_bits):
        assert np.exp2(-coder(successors)).reshape(-1, 256).sum(
            axis=1
        ) == pytest.approx(1)


def test_max_grams_does_not_penalise_language_with_many_rare_ngrams(spark):
    rng = random.Random(1)
    words = [
        "ka" + rng.choice(["n", rng.choice(string.ascii_lowercase)])
        for _ in range(60_000)
    ]
    docs = make_docs_df(
        spark, [(1, " ".join(words), "rich"), (2, "kan kan kat", "poor")]
    )
    bounded_model = LanguageModel.fit(docs, ORDER, max_grams=80)
    assert bounded_model.predict(pa.array([" ".join(words[:200]).encode()])).field(
        "lang"
    ).to_pylist() == ["rich"]


def test_model_too_large_to_broadcast_gives_same_code_lengths(
    spark, model, monkeypatch
):
    monkeypatch.setattr(ngram_table, "_GRAMS_PER_PART", 500)
    monkeypatch.setattr(ngram_table, "SLICE_BYTES", 300)
    texts = ["", generate_text(9, 40), "k", "", "学校 kalo? Two kaka wordsel", "ka"]
    table = LanguageModel.fit(
        make_docs_df(spark, EDGE_CASE_ROWS), ORDER, max_grams=10
    ).trees
    steps = [
        lambda trees: lambda batch: pa.array(
            LanguageModel(ORDER, trees).code_lengths(batch).T.tolist()
        )
    ]
    docs = make_docs_df(spark, enumerate(texts)).select(
        "doc_id", to_utf8().alias("text")
    )
    actual = sorted(
        table.map_texts(
            docs, ngrams.ContextTree.escape_bits, steps, "array<double>"
        ).collect()
    )
    assert [row.value for row in actual] == model.code_lengths(
        pa.array([text.encode() for text in texts])
    ).T.tolist()


def test_model_too_large_to_broadcast_gives_same_predictions_without_collect(
    spark, model, monkeypatch
):
    docs = make_docs_df(spark, [*EDGE_CASE_ROWS, (9, "ne"), (10, "two ka")])
    expected = identify_languages(docs, model).collect()
    monkeypatch.delattr(ngram_table.NgramTable, "_collected")
    distributed_model = LanguageModel.fit(docs, ORDER, max_grams=10)
    assert Counter(identify_languages(docs, distributed_model).collect()) == Counter(
        expected
    )
    assert identify_languages(
        make_docs_df(spark, [(1, None)]), distributed_model
    ).collect() == [(1, "und", 0.0)]
    assert (
        identify_languages(make_docs_df(spark, []), distributed_model).collect() == []
    )


def test_cached_code_lengths_are_correct_despite_slot_collisions(model, monkeypatch):
    monkeypatch.setattr(ngrams.CachedCoder, "SLOT_BITS", 4)
    tree = model.trees["aa"]
    cached_coder = ngrams.CachedCoder(tree.smoothed_bits)
    for grams in (
        tree.grams,
        tree.grams[::-1],
        tree.grams[:5].repeat(3),
        tree.grams[:0],
    ):
        assert cached_coder(grams) == pytest.approx(tree.smoothed_bits(grams))


def test_predicts_language_or_undetermined_for_edge_cases(spark, model):
    predicted = identify_languages(make_docs_df(spark, EDGE_CASE_ROWS), model).collect()
    expected = [
        (row[0], row[2] if any(map(str.isalpha, row[1] or "")) else "und")
        for row in EDGE_CASE_ROWS
    ]
    assert_same_rows([row[:2] for row in predicted], expected)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        for row in predicted
    )


def test_fit_and_predict_handle_empty_input(spark, model):
    empty_model = LanguageModel.fit(make_docs_df(spark, []))
    assert identify_languages(
        make_docs_df(spark, [(1, "text")]), empty_model
    ).collect() == [(1, "und", 0.0)]
    assert identify_languages(make_docs_df(spark, []), model).collect() == []


def test_predicts_held_out_documents_without_label_leakage(spark, sample_dir, tmp_path):
    rows = read_parquet_rows(sample_dir, "documents", "doc_id", "text", "lang")
    held_out = {
        doc_id: lang
        for doc_id, _, lang in rows
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    masked_rows = [
        (doc_id, text, "xx" if doc_id in held_out else lang)
        for doc_id, text, lang in rows
    ]
    predicted = (
        language_predictions(spark, write_corpus(tmp_path, masked_rows))
        .filter("held_out")
        .collect()
    )
    assert {row.doc_id for row in predicted} == held_out.keys()
    assert fmean(row.lang_pred == held_out[row.doc_id] for row in predicted) >= 0.98
