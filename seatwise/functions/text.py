"""Whitespace and case normalisation for manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, initcap, lit, lower, nullif, upper

# Unicode space separators (category Zs). Excludes tabs and line breaks.
SPACE_SEPARATORS = "".join(
    map(chr, (0x0020, 0x00A0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000))
)


def trim_spaces(text: Column | str) -> Column:
    """Trim leading and trailing space separators from ``text``."""
    return btrim(text, lit(SPACE_SEPARATORS))


def blank_to_null(text: Column | str) -> Column:
    """Trim ``text``, returning null if the result is empty."""
    return nullif(trim_spaces(text), lit(""))


def lower_case(text: Column | str) -> Column:
    """Trim ``text`` and convert it to lower case."""
    return lower(trim_spaces(text))


def upper_case(text: Column | str) -> Column:
    """Trim ``text`` and convert it to upper case."""
    return upper(trim_spaces(text))


def title_case(text: Column | str) -> Column:
    """Trim ``text`` and capitalise each space-separated word: 'x-ray' becomes 'X-ray'."""
    return initcap(trim_spaces(text))
