from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from seatwise.llm.exact_dedup import (
    BucketLayout,
    TextIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from seatwise.llm.hash_directory import KEY_BITS, HashDirectory
from seatwise.llm.queries import exact_duplicates
from seatwise.specifications import get_job_sql
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    collect_checking_passthrough,
    make_docs_df,
    generate_text,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (100 + n, generate_text(n % 90 if n % 3 else 0, 12), None, None)
        for n in range(300)
    ),
]


def group_rows_by_text(rows: list[tuple]) -> dict[str, list[tuple]]:
    """Group rows by text, ordered so that the row retained by deduplication is last in each group."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        groups[row[1] or ""].append(row)
    return groups


def test_directory_doubles_and_splits_only_overfull_buckets():
    directory = HashDirectory().split_overfull(
        np.array([6, 6, 1, 1, 1, 1, 1, 1]), capacity=8
    )
    assert directory.local_depths.tolist() == [3, 3, 2, 2, 1, 1, 1, 1]
    assert directory.buckets_of(np.arange(8) << (KEY_BITS - 3)).tolist() == [
        0,
        1,
        2,
        2,
        3,
        3,
        3,
        3,
    ]

    expanded = directory.split_overfull(np.array([99, 6, 1, 1, 3, 3, 3, 3]), capacity=8)
    assert (
        expanded.local_depths.tolist() == [3, 3, 2, 2, 2, 2, 2, 2]
        and expanded.bucket_count == 5
    )


@pytest.mark.parametrize("hash_bits", [KEY_BITS, 2])
def test_groups_by_exact_bytes_despite_hash_collisions(spark, hash_bits):
    expected = [
        (
            row[0],
            rows[-1][0],
            len(rows),
            row_number == len(rows),
            sha256(text.encode()).hexdigest(),
        )
        for text, rows in group_rows_by_text(ROWS).items()
        for row_number, row in enumerate(rows, 1)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    layout = BucketLayout(bucket_bytes=3000, max_depth=3, hash_bits=hash_bits)
    assert_same_rows(
        find_exact_duplicates(make_docs_df(session, ROWS), layout).collect(), expected
    )


def test_deduplication_leaves_retained_rows_unchanged(spark):
    deduplicated = drop_exact_duplicates(make_docs_df(spark, ROWS))
    assert_same_rows(
        collect_checking_passthrough(deduplicated),
        [rows[-1] for rows in group_rows_by_text(ROWS).values()],
    )


def test_incremental_index_splits_buckets_and_matches_full_build(spark, tmp_path):
    rows = [(n, generate_text(n % 150, 12)) for n in range(200)]
    layout = BucketLayout(bucket_bytes=3000)
    base_index = TextIndex.build(
        make_docs_df(spark, rows[:50]), str(tmp_path / "first"), layout
    )
    TextIndex.build(
        make_docs_df(spark, rows[50:]),
        str(tmp_path / "second"),
        layout,
        extend=base_index,
    )

    extended_index = TextIndex(spark, str(tmp_path / "second"))
    entries = extended_index.entries().collect()
    bucket_sizes = Counter()
    for entry in entries:
        assert extended_index.directory().buckets_of(np.array([entry.key])) == [
            entry.bucket
        ]
        bucket_sizes[entry.bucket] += len(entry.text)
    assert (
        extended_index.directory().depth > base_index.directory().depth
        and max(bucket_sizes.values()) <= 3000
    )
    expected = [
        (group[-1][0], len(group)) for group in group_rows_by_text(rows).values()
    ]
    assert_same_rows([(entry.keep_id, entry.group_size) for entry in entries], expected)


def test_find_exact_duplicates_handles_empty_input(spark):
    assert find_exact_duplicates(make_docs_df(spark, [])).collect() == []


def test_sample_corpus_duplicates_match_sql_spec(spark, sample_dir):
    assert_matches_sql(
        exact_duplicates(spark, sample_dir), get_job_sql("exact_duplicates"), sample_dir
    )
