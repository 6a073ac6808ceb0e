from __future__ import annotations

import sys
import unicodedata
from datetime import date

import pytest
from pyspark.sql.functions import lit

from seatwise import Bands, Settings
from seatwise.functions import dates, numbers, text
from seatwise.models.staging import STANDARDIZATION_RULES


def evaluate(spark, *expressions) -> list:
    return list(spark.range(1).select(*expressions).first())


def test_space_separators_match_unicode_zs_category():
    zs_chars = {
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code)) == "Zs"
    }
    assert set(text.SPACE_SEPARATORS) == zs_chars


def test_title_case_splits_words_only_on_ascii_spaces(spark):
    cases = {
        " PRIVATE education ": "Private Education",
        "x-ray": "X-ray",
        "two  spaces": "Two  Spaces",
        "\N{IDEOGRAPHIC SPACE}éCOLE\N{NO-BREAK SPACE}": "École",
        "no\N{NO-BREAK SPACE}break": "No\N{NO-BREAK SPACE}break",
        "\tSMALL\n": "\tsmall\n",
        "": "",
        None: None,
    }
    assert evaluate(
        spark, *(text.title_case(lit(raw).cast("string")) for raw in cases)
    ) == list(cases.values())


def test_fast_path_values_are_already_standardized(spark):
    cases = [
        (rule.style, value)
        for rules in STANDARDIZATION_RULES.values()
        for rule in rules.values()
        for value in rule.usual
    ]
    assert evaluate(
        spark, *(standardize(lit(value)) for standardize, value in cases)
    ) == [value for _, value in cases]


def test_months_spanned_counts_calendar_months(spark):
    periods = [
        ("2024-01-31", "2024-02-01"),
        ("2023-12-01", "2024-12-31"),
        ("2024-05-01", "2024-01-01"),
        (None, "2024-01-01"),
    ]
    counts = [
        dates.months_spanned(lit(start).cast("date"), lit(end).cast("date"))
        for start, end in periods
    ]
    assert evaluate(spark, *counts) == [2, 13, 1, 1]


def test_month_numbers_agree_between_python_and_spark(spark):
    days = [date(1999, 12, 31), date(2024, 2, 1), date(2026, 6, 15)]
    month_ends = evaluate(
        spark, *(dates.month_end(dates.month_number(lit(day))) for day in days)
    )
    assert (
        month_ends
        == [dates.month_end_of(day) for day in days]
        == [date(1999, 12, 31), date(2024, 2, 29), date(2026, 6, 30)]
    )


def test_elapsed_seconds_ignore_daylight_saving(spark):
    start, end = (
        lit(ts).cast("timestamp_ntz")
        for ts in ("2026-03-08 01:00:00.9", "2026-03-08 04:00:00")
    )
    assert evaluate(spark, dates.seconds_between(start, end)) == [3 * 3600 - 1]


def test_round_double_uses_binary_floating_point_value(spark):
    rounded = [
        numbers.round_double(lit(value), 2) for value in (23 / 40, 0.125, -0.125)
    ]
    assert evaluate(spark, *rounded) == [0.57, 0.13, -0.13]


def test_boundary_value_is_assigned_to_higher_band(spark):
    labels = evaluate(
        spark,
        *(
            numbers.assign_band(lit(v), Settings().engagement_bands)
            for v in (1.999, 2, 4, 6, None)
        ),
    )
    assert labels == ["<2", "2-3.9", "4-5.9", "6+", None]


@pytest.mark.parametrize(
    "make",
    [
        lambda: Bands(("a", "b"), (1, 2)),
        lambda: Bands(("a", "b", "c"), (2, 1)),
        lambda: Settings(eur_gbp_rate=0),
        lambda: Settings(payment_recovery_days=0),
    ],
)
def test_invalid_settings_raise_value_error(make):
    with pytest.raises(ValueError):
        make()
