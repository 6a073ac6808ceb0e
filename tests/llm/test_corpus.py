from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, least, lit, spark_partition_id, when

from seatwise.llm import corpus
from tests.comparison import assert_same_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    collect_checking_passthrough,
    make_docs_df,
    generate_text,
)

COPIES_BY_SOURCE = {"web": 2, "books": 0}


def resample_by_source(docs: DataFrame) -> DataFrame:
    copies = coalesce(
        *(
            when(col("source") == name, count)
            for name, count in COPIES_BY_SOURCE.items()
        ),
        lit(1),
    )
    return corpus.replicate_rows(
        docs, docs.select(corpus.row_key(docs).alias("row_key"), copies.alias("copies"))
    )


@pytest.mark.parametrize("max_broadcast", [0, 100])
@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS, list(dict.fromkeys(EDGE_CASE_ROWS)), []],
    ids=["repeats", "distinct", "empty"],
)
def test_replicates_same_rows_with_broadcast_and_shuffle_joins(
    spark, monkeypatch, rows, max_broadcast
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_DECISIONS", max_broadcast)
    expected = [row for row in rows for _ in range(COPIES_BY_SOURCE.get(row[3], 1))]
    assert_same_rows(
        collect_checking_passthrough(resample_by_source(make_docs_df(spark, rows))),
        expected,
    )


@pytest.mark.parametrize(("max_broadcast", "shuffles"), [(20, 0), (19, 2)])
def test_distinct_rows_are_not_sorted_and_shuffle_only_above_broadcast_limit(
    spark, monkeypatch, max_broadcast, shuffles
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_DECISIONS", max_broadcast)
    rows = [
        (n, generate_text(n, 5), None, source)
        for n, source in enumerate(["web", "books", "code"] * 10)
    ]
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        resample_by_source(make_docs_df(spark, rows)).explain()
    assert (
        "Sort" not in plan.getvalue()
        and plan.getvalue().count("Exchange hashpartitioning") == shuffles
    )


def test_duplicates_do_not_repartition_unique_rows(spark):
    # Four input partitions of 25 rows each; the last contains only duplicates of doc_id 75.
    ids = spark.range(100, numPartitions=4).select(least("id", lit(75)).alias("doc_id"))
    docs = ids.withColumns(
        {"text": col("doc_id").cast("string"), "source": lit("code")}
    )
    resampled = (
        resample_by_source(docs).select("doc_id", spark_partition_id()).collect()
    )
    assert sorted(row for row in resampled if row.doc_id < 75) == [
        (n, n // 25) for n in range(75)
    ]
    assert sum(row.doc_id == 75 for row in resampled) == 25
