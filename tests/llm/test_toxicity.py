"""Tests for toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

from __future__ import annotations

import random
import zlib
from itertools import product
from statistics import fmean

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from seatwise.llm.corpus import to_utf8
from seatwise.llm.deobfuscation import INSERTED_SPACE_COST, Deobfuscator, build_lattice
from seatwise.llm.ngram_table import NgramTable, build_ngram_table
from seatwise.llm.ngrams import compute_total_bits
from seatwise.llm.queries import toxicity_scores
from seatwise.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from seatwise.results import create_summary_df
from tests.comparison import assert_same_rows
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_checking_passthrough,
    make_docs_df,
    generate_text,
    read_parquet_rows,
    write_corpus,
)

INSULTS = ("idiot", "stupid", "worthless", "loser")
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "IDIOT!!!": "idiot",
    "i d i o t": "idiot",
    "id iot": "idiot",
    "1d 10 t": "idiot",
    "105 3r": "loser",
    "worthl 3$$": "worthless",
    "st up id": "stupid",
    "w0rth l3ss": "worthless",
    "wo rt\nhl ess": "worthless",
    "l.o.s.e.r": "loser",
    "1o$er,": "loser",
    "stuuuupid": "stupid",
    "stu-pid": "stupid",
    "5 t u p 1 d.": "stupid",
    "w0rthl3$$": "worthless",
    "ｌｏｓｅｒ": "loser",
    "id​iot": "idiot",
}


def to_binary_array(*texts: str) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.binary())


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(4)
    insults = {n: "" if n % 5 else rng.choice(INSULTS) for n in range(9, 600)}
    rows = [
        (n, f"{generate_text(n, rng.choice([3, 30, 300]))} {insult} a good dot")
        for n, insult in insults.items()
    ]
    labels = [*((n, int(n % 5 == 0)) for n, _ in rows), (10, 1), (11, None), (None, 1)]
    return ToxicityModel.fit(
        make_docs_df(spark, [*rows, *EDGE_CASE_ROWS]),
        create_summary_df(spark, labels, "doc_id long, toxic int"),
    )


@pytest.mark.parametrize("disguise", OBFUSCATED_INSULTS)
def test_obfuscated_insult_is_restored_and_scores_same_as_plain_text(model, disguise):
    obfuscated, plain = (
        f"kalo {word} miren" for word in (disguise, OBFUSCATED_INSULTS[disguise])
    )
    assert model.restorer.restore(to_binary_array(obfuscated)).to_pylist() == [
        f" {plain}".encode()
    ]
    scores = model.score(to_binary_array(obfuscated, plain)).to_pylist()
    assert scores[0] == scores[1] >= 0.7


def test_deobfuscation_preserves_plain_words_and_document_boundaries(model):
    restored = model.restorer.restore(
        to_binary_array("A good dot, 2024 kalo.\nMiren i d", "i o t", "")
    )
    assert restored.to_pylist() == [b" a good dot kalo miren i d", b" iot", b""]


def test_viterbi_finds_minimum_cost_path(spark):
    text_col = lit(f" {' '.join(INSULTS)} {generate_text(1, 200)} ".encode())
    ngram_tree = build_ngram_table(
        spark.range(1).select(lit("x").alias("label"), text_col.alias("text")), 3, 10**6
    )["x"]
    for word in ("1d!0t", "l0.s3r", "stuu-p1d", "k4l0!"):
        paths = list(product(*build_lattice(word)))
        candidates = [
            b"".join(decoded for decoded, _ in path).split() for path in paths
        ]
        (bits,) = compute_total_bits(
            pa.array([b" ".join([b"", *words, b""]) for words in candidates]),
            3,
            [ngram_tree.smoothed_bits],
        )
        bits += [sum(cost for _, cost in path) for path in paths]
        assert (
            Deobfuscator(ngram_tree).best_path(build_lattice(word)).split()
            == candidates[bits.argmin()]
        )


def test_decodes_symbol_only_words_but_not_numbers(spark):
    deobfuscator = Deobfuscator.fit(
        make_docs_df(
            spark, [(n, f"{generate_text(n, 50)} ass sees") for n in range(50)]
        )
    )
    restored = deobfuscator.restore(
        to_binary_array("@$$", "kalo @$$ 2024 miren", "$€€$", "--- 2024")
    )
    assert restored.to_pylist() == [b" ass", b" kalo ass miren", b" sees", b""]


@pytest.mark.parametrize("order", [1, 3, 5])
def test_finds_minimum_cost_word_segmentation(spark, order):
    text_col = lit(f" {' '.join(INSULTS * 20)} {generate_text(1, 2000)} ".encode())
    ngram_tree = build_ngram_table(
        spark.range(1).select(lit("x").alias("label"), text_col.alias("text")),
        order,
        10**6,
    )["x"]
    rng, texts = random.Random(order), []
    for n in range(200):
        letters = list(rng.choice([*INSULTS, "kalémiren"]).replace("ss", "s"))
        for i in rng.sample(range(1, len(letters)), rng.randint(2, 3)):
            letters[i] = f" {letters[i]}"
        words = f"{generate_text(n, n % 2)} {''.join(letters)} {generate_text(n, n % 3)}".split()
        if sum(len(word.encode()) == 1 or word == "é" for word in words) < 2:
            texts.append(words)

    for words, restored in zip(
        texts,
        Deobfuscator(ngram_tree)
        .restore(to_binary_array(*map(" ".join, texts)))
        .to_pylist(),
    ):
        separator_combinations = product([" "], *[[" ", ""]] * (len(words) - 1))
        candidates = [
            "".join(sep + word for sep, word in zip(separators, words)) + " "
            for separators in separator_combinations
        ]
        (bits,) = compute_total_bits(
            to_binary_array(*candidates), order, [ngram_tree.smoothed_bits]
        )
        bits -= [INSERTED_SPACE_COST * candidate.count(" ") for candidate in candidates]
        assert bits[candidates.index(f"{restored.decode()} ")] == pytest.approx(
            bits.min()
        )


def test_flags_insult_at_end_of_long_text_but_not_edge_case_rows(spark, model):
    docs_df = make_docs_df(spark, [*EDGE_CASE_ROWS, (9, f"{LONG_TEXT} you 1d10t")])
    scored = score_toxicity(docs_df, model).collect()
    assert_same_rows(
        [(row.doc_id, row.predicted) for row in scored],
        [*((row[0], 0) for row in EDGE_CASE_ROWS), (9, 1)],
    )
    assert all(0 <= row.score <= 1 for row in scored)
    assert_same_rows(
        collect_checking_passthrough(drop_toxic(docs_df, model)), EDGE_CASE_ROWS
    )


def test_distributed_model_matches_broadcast_model_without_collecting_to_driver(
    spark, monkeypatch
):
    rows = [
        (n, f"{generate_text(n, 30)} {'' if n % 5 else INSULTS[n % 4]}")
        for n in range(10, 300)
    ]
    labels_df = create_summary_df(
        spark, [(n, int(n % 5 == 0)) for n, _ in rows], "doc_id long, toxic int"
    )
    obfuscated_rows = list(enumerate(OBFUSCATED_INSULTS, 1000))
    docs_df = make_docs_df(spark, [*rows, *obfuscated_rows, *EDGE_CASE_ROWS])
    broadcast_model = ToxicityModel.fit(docs_df, labels_df)
    expected_texts = broadcast_model.restorer.restore(
        to_binary_array(*OBFUSCATED_INSULTS)
    ).to_pylist()
    expected_scores = score_toxicity(docs_df, broadcast_model).collect()
    expected_retained = collect_checking_passthrough(
        drop_toxic(docs_df, broadcast_model)
    )

    monkeypatch.delattr(NgramTable, "_collected")
    distributed_model = ToxicityModel.fit(docs_df, labels_df, max_grams=10)
    texts_df = make_docs_df(spark, obfuscated_rows).select(
        "doc_id", to_utf8().alias("text")
    )
    restored_df = distributed_model.restorer.map_restored(
        texts_df, lambda batch: batch.cast(pa.binary()), "binary"
    )
    assert [row.value for row in sorted(restored_df.collect())] == expected_texts
    assert_same_rows(
        score_toxicity(docs_df, distributed_model).collect(), expected_scores
    )
    assert_same_rows(
        collect_checking_passthrough(drop_toxic(docs_df, distributed_model)),
        expected_retained,
    )
    assert len(expected_retained) < len(expected_scores)


def test_lexicon_excludes_benign_words_from_near_duplicate_toxic_documents(spark):
    rows = [
        (n, f"{generate_text(n, 30)} {'' if n % 4 else 'stupid idiot loser'}")
        for n in range(200)
    ]
    near_duplicates = [
        (
            1000 + n,
            f"{generate_text(999, 100)} stupid idiot loser {generate_text(n, 1)}",
        )
        for n in range(200)
    ]
    labels_df = create_summary_df(
        spark,
        [(n, int("idiot" in text)) for n, text in rows + near_duplicates],
        "doc_id long, toxic int",
    )
    trained_model = ToxicityModel.fit(
        make_docs_df(spark, rows + near_duplicates), labels_df
    )
    assert sorted(trained_model.lexicon.terms) == [b" idiot ", b" loser ", b" stupid "]


def test_empty_training_set_gives_neutral_scores(spark):
    empty_model = ToxicityModel.fit(
        make_docs_df(spark, []), create_summary_df(spark, [], "doc_id long, toxic int")
    )
    assert empty_model.score(to_binary_array("1d10t", "")).to_pylist() == [0.5, 0.5]
    assert score_toxicity(make_docs_df(spark, []), empty_model).collect() == []


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, large_dir):
    labels = dict(read_parquet_rows(large_dir, "labels", "doc_id", "toxic"))
    scored = [
        row
        for row in toxicity_scores(spark, large_dir).filter("held_out").collect()
        if row.doc_id in labels
    ]
    assert all(zlib.crc32(str(row.doc_id).encode()) % 3 == 1 for row in scored)
    # About 5% of the sample documents labeled toxic contain no toxic words, which limits recall.
    assert fmean(row.predicted for row in scored if labels[row.doc_id]) >= 0.92
    assert fmean(row.predicted for row in scored if not labels[row.doc_id]) <= 0.005


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    labels = read_parquet_rows(small_dir, "labels", "doc_id", "toxic")
    flipped_labels = [
        (n, 1 - toxic if zlib.crc32(str(n).encode()) % 3 == 1 else toxic)
        for n, toxic in labels
    ]
    flipped_dir = write_corpus(
        tmp_path,
        read_parquet_rows(small_dir, "documents", "doc_id", "text"),
        flipped_labels,
    )
    assert_same_rows(
        toxicity_scores(spark, flipped_dir).collect(),
        toxicity_scores(spark, small_dir).collect(),
    )
