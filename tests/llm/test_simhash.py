from __future__ import annotations

import random
import re
from collections.abc import Iterable

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from seatwise.llm.components import connected_components
from seatwise.llm.gray_index import GrayIndex
from seatwise.llm.queries import near_duplicates
from seatwise.llm.simhash import drop_near_duplicates, find_near_duplicates, fingerprint
from seatwise.results import create_summary_df
from tests.comparison import assert_same_rows
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_checking_passthrough,
    make_docs_df,
    generate_text,
    read_parquet_rows,
    split_words,
    write_corpus,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def close_pairs(
    fingerprints: Iterable[int], max_distance: int
) -> list[tuple[int, int]]:
    distinct = set(fingerprints)
    return [
        (a, b)
        for a in distinct
        for b in distinct
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_component_roots(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each non-root node to its root, the smallest node in its connected component."""
    parents = {}

    def find_root(node: int) -> int:
        while node in parents:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        if min_root != max_root:
            parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "a b", "É A B c\x1cd\x0be f", "x y z w", LONG_TEXT * 3],
    ids=len,
)
def test_fingerprint_bits_are_set_by_strict_majority_vote(text):
    assert fingerprint(text.encode(), 3) == reference_fingerprint(text)


@pytest.mark.parametrize(
    "index",
    [GrayIndex(2, block_size=16, fan_out=6), GrayIndex(4), GrayIndex(0)],
    ids=repr,
)
def test_index_components_match_brute_force(spark, index):
    rng = random.Random(2)
    fingerprints = [
        0,
        1,
        2**63,
        2**64 - 1,
        2**63 - 1,
        *(rng.getrandbits(64) for _ in range(150)),
    ]
    for _ in range(600):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
    fingerprints += [fingerprints[9] ^ rng.getrandbits(14) for _ in range(400)]
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()

    edges = index.links(
        create_summary_df(spark, zip(signed_fingerprints), "fingerprint long")
    ).collect()
    assert all(parent < node for node, parent in edges)
    assert find_component_roots(edges) == find_component_roots(
        close_pairs(signed_fingerprints, index.max_distance)
    )


def test_connected_components_handles_long_paths_and_large_star_graphs(spark):
    path = random.Random(3).sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1000, 1300)),
        (5000, 5001),
        (5000, 5001),
    ]
    edges_df = create_summary_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, parent long"
    )
    assert dict(connected_components(edges_df).collect()) == find_component_roots(edges)


def test_clusters_match_brute_force_on_sample_and_edge_case_rows(
    spark, sample_dir, tmp_path, split_small_groups
):
    rows = [
        *EDGE_CASE_ROWS,
        *read_parquet_rows(sample_dir, "documents", "doc_id", "text"),
        *((2000 + n, "") for n in range(99)),
    ]
    rows += [
        (3000 + n, f"{generate_text(7, 3000)} {generate_text(n, n // 4)}")
        for n in range(40)
    ]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    roots = find_component_roots(close_pairs(fingerprints, 2))
    clusters = [roots.get(fp, fp) for fp in fingerprints]
    ids_by_cluster = {
        cluster: [
            row[0]
            for row, row_cluster in zip(rows, clusters)
            if row_cluster == cluster and row[0] is not None
        ]
        for cluster in clusters
    }

    actual = near_duplicates(spark, write_corpus(tmp_path, rows)).collect()
    expected = [
        (row[0], f"{fp:016x}", min(ids_by_cluster[cluster], default=None))
        for row, fp, cluster in zip(rows, fingerprints, clusters)
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert roots and sum(row.kept for row in actual) == len(ids_by_cluster)


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    deduped_df = drop_near_duplicates(
        make_docs_df(spark, [*EDGE_CASE_ROWS, (9, f"{LONG_TEXT} and one more")])
    )
    assert_same_rows(
        collect_checking_passthrough(deduped_df),
        [EDGE_CASE_ROWS[i] for i in (0, 2, 4, 7, 9, 10, 11, 12, 14, 15)],
    )


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(make_docs_df(spark, [])).collect() == []
