"""Predefined corpus jobs. Each takes a Spark session and the directory containing the corpus tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    concat,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from seatwise.llm.bpe import encode_documents
from seatwise.llm.codec import Codec
from seatwise.llm.corpus import read_table
from seatwise.llm.exact_dedup import find_exact_duplicates
from seatwise.llm.language_id import LanguageModel, identify_languages
from seatwise.llm.mixing import MixtureConfig, plan_mixture
from seatwise.llm.quality_rules import assess_quality
from seatwise.llm.recipe import (
    BYTE_VOCABULARY,
    LANGUAGE_SPLIT,
    NEAR_DUPLICATE_INDEX,
    SHINGLE_WORDS,
    TOXICITY_SPLIT,
    TRAINING_MIXTURE,
    URL_RULES,
    WORD_VOCABULARY,
    fit_toxicity_model,
)
from seatwise.llm.secret_scan import BASE_DETECTORS, scan_secrets
from seatwise.llm.simhash import find_near_duplicates
from seatwise.llm.token_shards import write_token_shards
from seatwise.llm.toxicity import score_toxicity
from seatwise.llm.url_filter import classify_urls
from seatwise.session import new_run_dir


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations of secrets in each document as a list of ``kind:start:end`` spans.

    Every base detector match is reported in full. A ``live`` span is added for each candidate value, from the
    base or wide detectors, that looks real and belongs to a single owner. Each document is treated as a
    repository, and its source as the owner.
    """
    scanned_df = scan_secrets(
        read_table(spark, data_dir, "documents"), repository="doc_id", owner="source"
    )
    kinds = [detector.kind for detector in BASE_DETECTORS]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def build_span(kind: Column, start: Column, end: Column) -> Column:
        label = concat_ws(":", kind, start, end)
        rank = array_position(lit([*kinds, "live"]), kind)
        return struct(start.alias("start"), rank.alias("rank"), label.alias("label"))

    def format_spans(spans: Column) -> Column:
        return array_join(array_distinct(sort_array(spans)["label"]), ",")

    base_spans = transform(
        filter_findings("kind", *kinds),
        lambda finding: build_span(
            finding["kind"], finding["match_start"], finding["end"]
        ),
    )
    live_spans = transform(
        filter_findings("verdict", "live"),
        lambda finding: build_span(lit("live"), finding["start"], finding["end"]),
    )
    return scanned_df.select(
        "doc_id",
        *(
            size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(concat(base_spans, live_spans)).alias("spans"),
        *(
            size(array_distinct(filter_findings("verdict", verdict)["value_sha256"]))
            .cast("long")
            .alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
    )


def source_mix(
    spark: SparkSession, data_dir: str, mixture: MixtureConfig = TRAINING_MIXTURE
) -> DataFrame:
    """Return each document's sampled word count in the training mixture, with its source's size and target."""
    plan = plan_mixture(read_table(spark, data_dir, "documents"), mixture)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    return assess_quality(read_table(spark, data_dir, "documents")).drop("rejected_by")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    codec = Codec.load(WORD_VOCABULARY, tokenizer_dir)
    encoded_df = encode_documents(
        read_table(spark, data_dir, "documents"), codec, decode=True
    )
    digests = [
        sha2(column, 256).alias(f"{column}_sha256") for column in ("ids", "decoded")
    ]
    return encoded_df.select("doc_id", "n_tokens", *digests)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the canonical document with the same text and the number that share that text."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id among its near duplicates."""
    components = find_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, NEAR_DUPLICATE_INDEX
    )
    return components.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
        "kept",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents are held out from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, LanguageModel.fit(docs.filter(~LANGUAGE_SPLIT.is_held_out()))
    )
    return predictions.select(
        "doc_id", LANGUAGE_SPLIT.is_held_out().alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A third of the labels are held out from training for evaluation."""
    scored_df = score_toxicity(
        read_table(spark, data_dir, "documents"), fit_toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", TOXICITY_SPLIT.is_held_out().alias("held_out"), "score", "predicted"
    )


def token_shard_contents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token shards, then read them back and summarise each document."""
    shard_dir = output_dir or new_run_dir(spark, "token-shards")
    codec = Codec.load(BYTE_VOCABULARY, tokenizer_dir)
    shards = write_token_shards(
        read_table(spark, data_dir, "documents"), shard_dir, codec, end_id=0
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Mapping[str, str] = URL_RULES
) -> DataFrame:
    """Classify each page as allowed or blocked, and report the matching rule, if any."""
    return classify_urls(read_table(spark, data_dir, "pages"), rules)
