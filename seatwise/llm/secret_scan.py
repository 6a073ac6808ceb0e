"""Secret scanning by corpus-wide ownership frequency, using only DataFrame functions.

A key from a tutorial appears under many owners, while a leaked one belongs to a single owner.
Candidates are therefore hashed and classified by their distinct repository and owner counts across
the whole corpus. Raw secret values are never shuffled, stored or returned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from seatwise.llm.corpus import doc_id, evaluate_once, text_or_empty
from seatwise.operators.joins import salted_lookup_join
from seatwise.session import checkpoint


@dataclass(frozen=True)
class SecretDetector:
    """Detects one kind of secret from the leftmost non-overlapping matches of a Java regular expression.

    The candidate value is capture group ``group``, which must end where the match ends. Values
    shorter than ``min_length`` are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Patterns worth reporting regardless of ownership: password assignments, cloud access keys and long hex strings.
BASE_DETECTORS = (
    SecretDetector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretDetector("access", r"AKIA[A-Z0-9]{12,}"),
    SecretDetector("hex", r"[0-9a-f]{32,}"),
)

# Lower-precision patterns that are only meaningful with ownership counts: opaque tokens and passwords in URLs.
EXTENDED_DETECTORS = (
    SecretDetector("opaque", r"(?<![\w-])(?=[\w-]{20})[A-Za-z_-]*+[0-9][\w-]*"),
    SecretDetector(
        "url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", group=1, min_length=8
    ),
)

# Common placeholders used instead of real secrets.
PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx|123456|abcdef"
MIN_DISTINCT_CHARACTERS = 6


def scan_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    detectors: Sequence[SecretDetector] = BASE_DETECTORS + EXTENDED_DETECTORS,
    min_example_owners: int = 3,
    min_example_repositories: int = 10,
) -> DataFrame:
    """Detect and classify candidate secrets in each document. ``repository`` and ``owner`` are column names.

    Returns ``doc_id`` and ``findings`` for every input row. Findings are ordered by start, then by
    detector. Each has the ``start`` and ``end`` of its value (code points, end exclusive), the ``match_start``
    of the full match (including, say, the name a password is assigned to), ``kind``, ``value_sha256``,
    the corpus-wide counts of ``repositories`` and ``owners`` for its value, and a ``verdict``:

    * ``example``: at least ``min_example_owners`` owners, or two across ``min_example_repositories`` repositories.
    * ``shared``: multiple owners, but below the example thresholds.
    * ``live``: one owner, in any number of repositories, and the value looks randomly generated.
    * ``placeholder``: one owner, and the value does not look randomly generated.

    A null or empty text has no findings, and long texts are not truncated. Null counts as one
    repository and one owner. Duplicate rows and rows with null ids each get their findings, and
    duplicates do not inflate the counts. Other columns are ignored, and empty input returns no rows.
    """
    text = text_or_empty()
    scanned = checkpoint(
        docs.select(
            struct(doc_id(), xxhash64(text).alias("content")).alias("document"),
            col(repository).alias("repository"),
            col(owner).alias("owner"),
            concat(*(_extract_matches(text, detector) for detector in detectors)).alias(
                "matches"
            ),
        )
    )
    matches = scanned.select(
        "document",
        "repository",
        "owner",
        posexplode("matches").alias("position", "match"),
    )
    matches = matches.select("document", "repository", "owner", "position", "match.*")

    # Checkpoint the counts so that Spark's adaptive skew join can also split them.
    ownership = checkpoint(_count_owners_and_repositories(matches))
    classified = salted_lookup_join(
        _with_match_offsets(matches),
        ownership,
        "value_sha256",
        "inner",
        spread_by="document",
    ).withColumn(
        "verdict",
        when(col("owners") >= min_example_owners, "example")
        .when(
            (col("owners") > 1) & (col("repositories") >= min_example_repositories),
            "example",
        )
        .when(col("owners") > 1, "shared")
        .when(col("looks_live"), "live")
        .otherwise("placeholder"),
    )

    finding = struct(
        "start",
        "end",
        "kind",
        "value_sha256",
        "repositories",
        "owners",
        "verdict",
        "match_start",
    )
    sorted_findings = sort_array(
        collect_list(struct("start", "position", finding.alias("finding")))
    )
    findings = classified.groupBy("document").agg(
        sorted_findings["finding"].alias("findings")
    )
    docs_with_findings = salted_lookup_join(
        scanned.select("document"), findings, "document", "left", spread_by="document"
    )
    return docs_with_findings.select(
        "document.doc_id", coalesce("findings", array()).alias("findings")
    )


def _extract_matches(text: Column, detector: SecretDetector) -> Column:
    """Return one struct per match, where ``step`` is the distance from the previous match's end to its own."""
    pattern = lit(detector.pattern)

    def build_match_struct(match: Column) -> Column:
        value = match["value"]
        return struct(
            lit(detector.kind).alias("kind"),
            (length(match["gap"]) + length(match["whole"])).alias("step"),
            length(match["whole"]).alias("match_length"),
            length(value).alias("length"),
            when(length(value) >= detector.min_length, sha2(value, 256)).alias(
                "value_sha256"
            ),
            _is_likely_live(value).alias("looks_live"),
        )

    def build_match_array(full_matches: Column) -> Column:
        values = (
            regexp_extract_all(text, pattern, detector.group)
            if detector.group
            else full_matches
        )
        gaps = F.slice(split(text, detector.pattern), 1, size(full_matches))
        zipped = arrays_zip(
            gaps.alias("gap"), full_matches.alias("whole"), values.alias("value")
        )
        # Most texts have no match, so skip the extra regex scans for them.
        return when(
            size(full_matches) > 0, transform(zipped, build_match_struct)
        ).otherwise(array())

    return evaluate_once(regexp_extract_all(text, pattern, 0), build_match_array)


def _is_likely_live(value: Column) -> Column:
    has_enough_distinct_chars = (
        size(array_distinct(split(value, ""))) >= MIN_DISTINCT_CHARACTERS
    )
    return (
        value.rlike("[A-Za-z]")
        & value.rlike("[0-9]")
        & ~value.rlike(PLACEHOLDER_PATTERN)
        & has_enough_distinct_chars
    )


def _count_owners_and_repositories(matches: DataFrame) -> DataFrame:
    """Compute exact distinct counts per value, aggregating in stages to avoid skew from very common values."""
    distinct_sources = (
        matches.filter("value_sha256 IS NOT NULL")
        .select("value_sha256", "owner", "repository")
        .distinct()
    )
    by_owner = distinct_sources.groupBy("value_sha256", "owner").count()
    return by_owner.groupBy("value_sha256").agg(
        F.sum("count").alias("repositories"), count("*").alias("owners")
    )


def _with_match_offsets(matches: DataFrame) -> DataFrame:
    """Add offsets and drop matches below the minimum length. Each window partition covers a single text."""
    end = F.sum("step").over(Window.partitionBy("document", "kind").orderBy("position"))
    distinct_matches = matches.drop("repository", "owner").distinct()
    offsets = {
        "match_start": end - col("match_length"),
        "start": end - col("length"),
        "end": end,
    }
    return checkpoint(
        distinct_matches.withColumns(offsets).filter("value_sha256 IS NOT NULL")
    )
