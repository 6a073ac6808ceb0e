"""Behavioural segmentation: cluster companies by usage volume and category mix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    log,
)

from seatwise.operators.ordered import with_row_number
from seatwise.results import create_summary_df
from seatwise.vocabulary import USAGE_CATEGORIES

Centroid = tuple[float, ...]

_CATEGORY_SHARE_COLUMNS = {
    f"{category.lower()}_share": category for category in USAGE_CATEGORIES
}
FEATURES = ("log_events", *_CATEGORY_SHARE_COLUMNS)


def build_usage_profiles(usage_df: DataFrame) -> DataFrame:
    """Compute each company's log event count and share of events per usage category."""
    event_count = count("*")
    category = col("usage_category")
    shares = [
        (count_if(category == value) / event_count).alias(name)
        for name, value in _CATEGORY_SHARE_COLUMNS.items()
    ]
    valid_df = usage_df.filter(isnotnull("company_id"))
    return valid_df.groupBy("company_id").agg(
        log(event_count + 1).alias("log_events"), *shares
    )


def fit_centroids(
    profiles_df: DataFrame,
    num_segments: int = 5,
    settled: float = 0.01,
    max_passes: int = 100,
) -> DataFrame:
    """Fit k-means centroids, numbered by ascending usage volume.

    Lloyd's algorithm is initialised from equal-sized volume buckets, so the result is deterministic
    and never fits worse than those buckets; MLlib's random initialisation guarantees neither.
    Fewer centroids are returned if there are too few distinct profiles.

    Each iteration runs one aggregation. The fit converges when the fraction of companies that
    another iteration would reassign is at most ``settled``. Raises ``ArithmeticError`` if it does
    not converge within ``max_passes`` iterations.
    """
    num_companies = profiles_df.count()
    ranked_df = with_row_number(profiles_df, [], ["log_events", "company_id"], "rank")
    centroids, _ = _update_centroids(
        ranked_df, _ntile_bucket(col("rank") - 1, num_companies, num_segments)
    )
    labels = _nearest_centroid(centroids)
    next_centroids, _ = _update_centroids(profiles_df, labels)
    for _ in range(max_passes):
        next_labels = _nearest_centroid(next_centroids)
        updated_centroids, num_reassigned = _update_centroids(
            profiles_df, next_labels, labels
        )
        if num_reassigned <= settled * num_companies:
            break
        centroids, labels, next_centroids = (
            next_centroids,
            next_labels,
            updated_centroids,
        )
    else:
        raise ArithmeticError(f"the segments did not settle in {max_passes} passes")

    schema = ", ".join(["segment bigint", *(f"{name} double" for name in FEATURES)])
    return create_summary_df(
        profiles_df.sparkSession,
        [(i, *centroid) for i, centroid in enumerate(centroids)],
        schema,
    )


def assign_segments(profiles_df: DataFrame, centroids_df: DataFrame) -> DataFrame:
    """Add the ``segment`` of the nearest centroid. Also works on profiles not seen during fitting."""
    centroids = [
        row[1:] for row in sorted(centroids_df.select("segment", *FEATURES).collect())
    ]
    return profiles_df.withColumn("segment", _nearest_centroid(centroids))


def _ntile_bucket(row_index: Column, num_rows: int, num_buckets: int) -> Column:
    """Return the zero-based NTILE bucket for ``row_index``. Earlier buckets take the remainder rows."""
    size, remainder = divmod(num_rows, num_buckets)
    return greatest(
        floor(row_index / (size + 1)), floor((row_index - remainder) / max(size, 1))
    )


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    distances = ", ".join(
        " + ".join(
            f"pow({name} - {value!r}D, 2)" for name, value in zip(FEATURES, centroid)
        )
        for centroid in centroids
    )
    return expr(
        f"array_position(array({distances}), array_min(array({distances}))) - 1"
        if centroids
        else "0L"
    )


def _update_centroids(
    profiles_df: DataFrame, labels: Column, previous_labels: Column | None = None
) -> tuple[list[Centroid], int]:
    """Return the mean profile of each cluster, sorted ascending, and the number of reassigned rows."""
    is_reassigned = lit(False) if previous_labels is None else labels != previous_labels
    clusters = (
        profiles_df.groupBy(labels.alias("label"))
        .agg(count_if(is_reassigned), *map(avg, FEATURES))
        .collect()
    )
    return sorted(cluster[2:] for cluster in clusters), sum(
        cluster[1] for cluster in clusters
    )
