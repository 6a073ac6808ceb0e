"""Column expressions for sums, ratios and banding."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    try_divide,
    try_element_at,
    when,
)

from seatwise.functions.columns import as_column
from seatwise.settings import Bands


def zero_if_null(value: Column | str) -> Column:
    """Return ``value``, or 0 if it is null."""
    return coalesce(value, lit(0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are none."""
    return zero_if_null(
        F.sum(value if where is None else when(where, as_column(value)))
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return try_divide(as_column(numerator).cast("double"), denominator)


def round_double(value: Column, places: int) -> Column:
    """Round a double by its binary value, with ties rounded away from zero.

    Spark's ``round`` uses the decimal string representation and rounds 23/40 to 0.58. That double is
    just under 0.575, so this function returns 0.57, matching SQL engines that scale before rounding.
    """
    scale = 10**places
    return F.round(value * scale) / scale


def assign_band(value: Column, bands: Bands) -> Column:
    """Return the label of the band containing ``value``, or null if ``value`` is null."""
    label = when(value < bands.edges[0], bands.labels[0])
    for edge, name in reversed(list(zip(bands.edges, bands.labels[1:]))):
        label = label.when(value >= edge, name)
    return label


def map_lookup(key: Column | str, mapping: Mapping) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    if not mapping:
        return lit(None)
    return try_element_at(
        create_map(*(lit(part) for entry in mapping.items() for part in entry)), key
    )
