"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from seatwise.results import create_summary_df

COLUMNS = ("doc_id", "text", "lang", "source")

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "predicted",
        "kept",
        "keep_id",
        "group_size",
        "text_sha256",
        "fingerprint",
        "component_id",
    ),
    *(
        "size",
        "target",
        "taken",
        "copies",
        "ids",
        "n_tokens",
        "start",
        "words",
        "n_words",
        "lang_pred",
        "findings",
    ),
    *(
        "row",
        "row_key",
        "key",
        "bucket",
        "number",
        "position",
        "label",
        "toxic",
        "col",
        "_salt",
        "_slice",
        "a.b c",
    ),
)

_SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "vas", "ne", "dor", "pi", "sel", "é", "gu")


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", text or "")


LONG_TEXT = generate_text(0, 30_000)

# Covers nulls in every column; empty, blank and long texts; duplicate rows; and duplicate or extreme IDs.
EDGE_CASE_ROWS = [
    (1, generate_text(1, 80), "aa", "web"),
    (1, generate_text(1, 80), "aa", "web"),
    (1, generate_text(2, 70), "aa", "web"),
    (2, generate_text(1, 80), "aa", "books"),
    (3, None, None, None),
    (4, "", "aa", "web"),
    (5, " \t\n", "bb", "blank"),
    (6, LONG_TEXT, "aa", "books"),
    (6, LONG_TEXT, "aa", "books"),
    (7, "学校 😀 İstanbul ΟΔΟΣ é x\x00y", "bb", None),
    (8, "12 345", None, "web"),
    (None, generate_text(3, 90), "aa", "web"),
    (None, generate_text(4, 60), "aa", None),
    (None, None, None, None),
    (2**63 - 1, "One", "bb", "é"),
    (-(2**63), "two words", "bb", "Z"),
]


def make_docs_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame of ``COLUMNS``, padding short rows with nulls, and append ``CONFLICTING_COLUMNS``."""
    padded = [(*row, *[None] * (len(COLUMNS) - len(row))) for row in rows]
    docs = create_summary_df(
        spark, padded, "doc_id long, text string, lang string, source string"
    )
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_checking_passthrough(docs: DataFrame) -> list[tuple]:
    """Collect the ``COLUMNS`` values, asserting that ``CONFLICTING_COLUMNS`` passed through unchanged."""
    assert docs.columns == [*COLUMNS, *CONFLICTING_COLUMNS]
    rows = docs.collect()
    assert all(row[len(COLUMNS) :] == CONFLICTING_COLUMNS for row in rows)
    return [row[: len(COLUMNS)] for row in rows]


def read_parquet_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def write_corpus(
    output_dir: Path, rows: Iterable[Sequence], labels: Iterable[Sequence] = ()
) -> str:
    docs_schema = pa.schema(
        zip(COLUMNS, (pa.int64(), pa.string(), pa.string(), pa.string()))
    )
    labels_schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    output_dir.mkdir(exist_ok=True)
    for name, schema, records in (
        ("documents", docs_schema, rows),
        ("labels", labels_schema, labels),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, record)) for record in records], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
