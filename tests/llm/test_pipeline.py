from __future__ import annotations

import contextlib
import io
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from seatwise.llm import queries
from seatwise.llm.__main__ import main
from seatwise.llm.recipe import WORD_VOCABULARY
from seatwise.llm.simhash import fingerprint
from tests.comparison import assert_same_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    collect_checking_passthrough,
    make_docs_df,
    read_parquet_rows,
    split_words,
    write_corpus,
)


def test_each_stage_processes_previous_stage_output(
    spark, sample_dir, tmp_path, libraries
):
    columns = ("doc_id", "text", "lang", "source")
    documents = read_parquet_rows(sample_dir, "documents", *columns)
    documents += [
        (5000 + doc_id, f"{text} end", *rest) for doc_id, text, *rest in documents[:40]
    ]
    labels = dict(read_parquet_rows(sample_dir, "labels", "doc_id", "toxic"))
    data_dir = write_corpus(tmp_path / "corpus", documents, labels.items())

    encoded = corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()
    filtered, exact_deduped, near_deduped, mixed = (
        read_parquet_rows(tmp_path, name, *columns)
        for name, _ in corpus_pipeline.STAGES[:4]
    )
    assert (
        set(documents)
        > set(filtered)
        > set(exact_deduped)
        > set(near_deduped)
        > set(mixed)
    )

    counts_before, counts_after = (
        Counter(labels.get(row[0]) for row in rows) for rows in (documents, filtered)
    )
    assert (
        counts_after[1] <= 0.15 * counts_before[1]
        and counts_after[0] >= 0.99 * counts_before[0]
    )

    assert sorted(exact_deduped) == sorted(
        {row[1]: row for row in sorted(filtered)}.values()
    )
    fingerprints = [fingerprint(row[1].encode(), 3) for row in near_deduped]
    assert (
        min(
            (a ^ b).bit_count()
            for i, a in enumerate(fingerprints)
            for b in fingerprints[:i]
        )
        > 2
    )

    words_before, words_after = (
        sum(len(split_words(row[1])) for row in rows) for rows in (near_deduped, mixed)
    )
    assert (
        words_after == pytest.approx(1.5 * words_before, rel=0.03)
        and max(Counter(mixed).values()) == 2
    )
    assert_same_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in encoded],
        [
            (
                row[0],
                libraries[WORD_VOCABULARY].encode(row[1], add_special_tokens=False).ids,
            )
            for row in mixed
        ],
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_all_stages_handle_edge_case_and_empty_inputs(spark, tmp_path, rows):
    data_dir = write_corpus(tmp_path, rows)
    docs_df = make_docs_df(spark, rows)
    for name, stage in corpus_pipeline.STAGES:
        retained_rows = collect_checking_passthrough(docs_df)
        assert set(retained_rows) <= set(rows)
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
    assert bool(retained_rows) == bool(rows)
    assert_same_rows(
        docs_df.select("doc_id").collect(), [row[:1] for row in retained_rows]
    )


def test_quality_rules_run_without_shuffle_or_python_udfs(spark, small_dir):
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        queries.quality_verdicts(spark, small_dir).explain()
    assert not re.search("Exchange|Python|Arrow", plan.getvalue())


def test_cli_saves_job_output(spark, small_dir, tmp_path):
    main(["exact_duplicates", small_dir, "--save", str(tmp_path / "saved.parquet")])
    assert sorted(read_parquet_rows(tmp_path, "saved", "doc_id")) == sorted(
        read_parquet_rows(small_dir, "documents", "doc_id")
    )
