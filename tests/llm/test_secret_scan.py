"""Tests for secret scanning. All credentials are fake."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from seatwise.llm.queries import secret_spans
from seatwise.llm.secret_scan import scan_secrets
from tests.comparison import assert_same_rows
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_docs_df,
    read_parquet_rows,
    write_corpus,
)

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def reference_span_labels(text: str | None) -> list[str]:
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [label for *_, label in sorted(spans)]


def test_spans_match_reference_regexes(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    fragments = ["ToKen", "api_key", "secret", "ſecret", "=", " : ", '"']
    fragments += ["AKIAW3ZP8R", "Q7Q7Q7", "0a1b2c3d4e5f6a7b", "😀", "\n"]
    rows = [(100 + n, "".join(rng.choices(fragments, k=40))) for n in range(300)]
    rows += [*EDGE_CASE_ROWS, *[(None, f"{LONG_TEXT} passwd=zq81mmv0x")] * 2]
    rows += read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    result = secret_spans(spark, write_corpus(tmp_path, rows)).collect()

    def build_expected_row(doc_id: int | None, text: str | None, *_) -> tuple:
        spans = reference_span_labels(text)
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_PATTERNS
        ]
        return doc_id, *counts, sha256(",".join(spans).encode()).hexdigest(), spans

    actual = [
        (*row[:5], re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans))
        for row in result
    ]
    assert_same_rows(actual, [build_expected_row(*row) for row in rows])
    assert all(
        sum(row[column] for row in result) > 20
        for column in ("n_assign", "n_access", "n_hex", "n_live")
    )


def test_assignment_span_includes_key_and_live_span_covers_only_value(spark, tmp_path):
    rows = [
        (1, "😀 Token = 'k8Jw2pXq5v'"),
        (2, "secret:" + "0f" * 16),
        (3, "password = short"),
    ]
    result_df = secret_spans(spark, write_corpus(tmp_path, rows)).select(
        "doc_id", "spans"
    )
    assert_same_rows(
        result_df.collect(),
        [(1, "assign:2:21,live:11:21"), (2, "assign:0:39,hex:7:39"), (3, "")],
    )


def test_owner_count_distinguishes_examples_from_live_secrets(
    spark, split_small_groups
):
    rows = [(n, "token=tut0rial9key7", None, f"owner {n % 40}") for n in range(200)]
    rows += [(200 + n, "see token=k8Jw2pXq5v", None, "one owner") for n in range(30)]
    rows += [
        (300, "token=b0th4ofUs9", None, "a"),
        (301, "token=b0th4ofUs9", None, None),
    ] * 8
    rows += [
        (302, "token=changeme123", None, "a"),
        (303, "db://app:w7Rq9zLm2@host gh_9fK2xQ7mW4zR8tY1bN6c", None, "a"),
    ]
    findings = dict(
        scan_secrets(
            make_docs_df(spark, rows), repository="doc_id", owner="source"
        ).collect()
    )

    def summarize_findings(doc_id: int) -> list[tuple]:
        return [
            (finding.kind, finding.repositories, finding.owners, finding.verdict)
            for finding in findings[doc_id]
        ]

    assert summarize_findings(0) == [("assign", 200, 40, "example")]
    assert summarize_findings(200) == [("assign", 30, 1, "live")]
    assert summarize_findings(301) == [("assign", 2, 2, "shared")]
    assert summarize_findings(302) == [("assign", 1, 1, "placeholder")]
    assert summarize_findings(303) == [
        ("url_password", 1, 1, "live"),
        ("opaque", 1, 1, "live"),
    ]


def test_broad_pattern_matches_add_spans_only_when_owner_specific(spark, tmp_path):
    rows = [(n, "x gh_9fK2xQ7mW4zR8tY1bN6c", None, str(n)) for n in range(3)] + [
        (3, "x gh_5dH3yP8nV2kS7uA4eM9g")
    ]
    result_df = secret_spans(spark, write_corpus(tmp_path, rows)).select(
        "doc_id", "spans", "n_example"
    )
    assert_same_rows(
        result_df.collect(), [(0, "", 1), (1, "", 1), (2, "", 1), (3, "live:2:25", 0)]
    )


def test_empty_input_returns_no_findings(spark):
    assert scan_secrets(make_docs_df(spark, []), "doc_id", "source").collect() == []
