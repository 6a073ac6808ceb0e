"""Prepare a training corpus: filter toxic documents, remove exact and near duplicates, mix sources and tokenize.

Each stage processes the full output of the previous one. All stages except the last return input rows
unchanged, including any extra columns. Null text is treated as empty and long text is not truncated.
Null and duplicate ids are allowed, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from seatwise.llm import recipe
from seatwise.llm.bpe import encode_documents
from seatwise.llm.codec import Codec
from seatwise.llm.corpus import read_table
from seatwise.llm.exact_dedup import drop_exact_duplicates
from seatwise.llm.mixing import mix_sources
from seatwise.llm.simhash import drop_near_duplicates
from seatwise.llm.toxicity import drop_toxic
from seatwise.session import build_session, new_run_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled corpus in ``sf_dir``. Duplicates are kept."""
    return drop_toxic(docs, recipe.fit_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping a single row with the largest id even if that id is duplicated."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash near-duplicate cluster. Blank texts form one cluster."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.NEAR_DUPLICATE_INDEX)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, towards its target. Rows keep their ids and appear at most twice."""
    return mix_sources(docs, recipe.TRAINING_MIXTURE)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as packed token ids, with SHA-256 digests of the ids and decoded text."""
    encoded = encode_documents(docs, Codec.load(recipe.WORD_VOCABULARY), decode=True)
    digests = [
        sha2(column, 256).alias(f"{column}_sha256") for column in ("ids", "decoded")
    ]
    return encoded.select("doc_id", "n_tokens", *digests, "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result under ``output_dir`` and reading it back."""
    run_dir = output_dir or new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}.parquet")
        docs = read_table(spark, run_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
