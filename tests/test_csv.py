"""Tests for CSV extracts and deliveries, using synthetic malformed lines to cover each failure mode."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from seatwise.sources.csv_files import read_csv, write_csv
from seatwise.sources.deliveries import LoadedDelivery, parse_delivery
from seatwise.sources.schemas import CUSTOMERS, EXTRACT_LINES, USAGE
from tests.comparison import assert_same_rows
from tests.rows import collect_by_key, customer, make_file_lines, make_df

HEADER = ",".join(USAGE.columns)


def make_usage_line(**fields: str) -> str:
    return ",".join(
        ({"usage_id": "1"} | fields).get(name, "") for name in USAGE.columns
    )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    names = [
        None,
        "",
        " ",
        ' a "b", c ',
        '"',
        '""',
        "\\",
        'end\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "#1",
        "null",
        "\\N",
        "学校" * 500,
    ]
    timestamps = ["2026-03-08 02:30:00.123456", "1500-01-01", "9999-12-31 23:59:59"]
    rows = [
        customer(i, company_name=name, region=name, created_at=timestamps[i % 3])
        for i, name in enumerate(names)
    ]
    customers_df = make_df(spark, CUSTOMERS, [*rows, {"company_id": -(2**63)}])
    write_csv(customers_df, str(tmp_path), CUSTOMERS)
    assert_same_rows(
        read_csv(spark, str(tmp_path), CUSTOMERS).collect(), customers_df.collect()
    )


def test_gzipped_extract_is_split_into_part_files_and_round_trips(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("seatwise.sources.csv_files.ROWS_PER_GZIP_FILE", 2)
    names = [None, "", ' a "b", c ', "a\r\nb", "学校"]
    customers_df = make_df(
        spark,
        CUSTOMERS,
        [customer(i, company_name=name) for i, name in enumerate(names)],
    ).coalesce(1)
    for _ in range(2):
        write_csv(customers_df, str(tmp_path), CUSTOMERS, append=True, gzip=True)
    assert len(list(tmp_path.glob("customer_data.csv/part-*.csv.gz"))) == 6
    assert_same_rows(
        read_csv(spark, str(tmp_path), CUSTOMERS).collect(), customers_df.collect() * 2
    )


@pytest.mark.parametrize("multi_line", [True, False])
def test_read_csv_resolves_columns_by_name(spark, tmp_path, multi_line):
    line = make_usage_line(
        usage_id="U-1",
        company_id="C-7",
        credit_amount="2.5",
        usage_datetime="2026-06-01 09:00:00",
    )
    reordered_lines = [
        ",".join(["note", *reversed(text.split(","))]) for text in (HEADER, line)
    ]
    (tmp_path / "usage_data.csv").write_text("\r\n".join(reordered_lines) + "\r\n")
    (row,) = read_csv(
        spark, str(tmp_path), USAGE, multi_line=multi_line, text_ids=True
    ).collect()
    assert row[:4] == ("U-1", "C-7", datetime(2026, 6, 1, 9), Decimal("2.5"))


def test_large_file_is_split_into_partitions_unless_field_contains_newline(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    for last_note, expect_split in (('a "b", c', True), ("a\nb", False)):
        notes = dict(enumerate([*["plain"] * 2000, last_note]))
        quoted_notes = {
            n: '"' + note.replace('"', '""') + '"' for n, note in notes.items()
        }
        lines = [
            make_usage_line(usage_id=str(n), usage_subcategory=note)
            for n, note in quoted_notes.items()
        ]
        (tmp_path / "usage_data.csv").write_text("\n".join([HEADER, *lines]))
        usage_df = read_csv(session, str(tmp_path), USAGE)
        assert collect_by_key(usage_df, "usage_id", "usage_subcategory") == notes
        assert (
            usage_df.selectExpr("spark_partition_id()").distinct().count() > 3
        ) == expect_split


def test_read_csv_raises_on_missing_schema_column(spark, tmp_path):
    (tmp_path / "usage_data.csv").write_text(HEADER.replace("credit_amount", "credits"))
    with pytest.raises(ValueError, match="credit_amount"):
        read_csv(spark, str(tmp_path), USAGE)


def test_read_csv_raises_on_malformed_value_instead_of_returning_null(spark, tmp_path):
    (tmp_path / "usage_data.csv").write_text(
        f"{HEADER}\n{make_usage_line(credit_amount='lots')}\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(spark, str(tmp_path), USAGE).collect()


def test_parse_delivery_validates_each_line_independently(spark):
    expected_reasons = {
        make_usage_line(usage_id="-9223372036854775808", company_id="007"): None,
        make_usage_line(usage_id='"12"', credit_amount="-1234567890123456.7"): None,
        make_usage_line(usage_id="", created_at="2024-02-29 23:59:59"): None,
        make_usage_line(usage_subcategory='"' + '""x,' * 20_000 + '"'): None,
        make_usage_line(usage_id="9223372036854775808"): "unreadable_usage_id",
        make_usage_line(company_id=" 1"): "unreadable_company_id",
        make_usage_line(
            company_id="\N{ARABIC-INDIC DIGIT ONE}"
        ): "unreadable_company_id",
        make_usage_line(credit_amount="1.234"): "unreadable_credit_amount",
        make_usage_line(credit_amount="1."): "unreadable_credit_amount",
        make_usage_line(created_at="2026-02-29 00:00:00"): "unreadable_created_at",
        make_usage_line(created_at="2026-02-28"): "unreadable_created_at",
        make_usage_line(created_at="2026-02-28 00:00:00\n"): "unreadable_created_at",
        make_usage_line(usage_category='"open'): "unclosed_or_stray_quote",
        make_usage_line() + ",": "wrong_field_count",
        " ": "wrong_field_count",
    }
    lines_df = make_df(
        spark,
        EXTRACT_LINES,
        make_file_lines(USAGE, "a.csv", [HEADER, *expected_reasons, ""]),
    )
    assert collect_by_key(
        parse_delivery(lines_df, USAGE), "line_number", "reject_reason"
    ) == dict(enumerate(expected_reasons.values(), 2))


def test_invalid_header_rejects_only_its_own_file(spark):
    lines = [
        *make_file_lines(
            USAGE,
            "quoted",
            [
                HEADER.replace("usage_id", '"usage_id"') + ",,x,x",
                make_usage_line() + ",,,",
            ],
        ),
        *make_file_lines(USAGE, "lacking", [HEADER.upper(), make_usage_line()]),
        *make_file_lines(
            USAGE, "repeating", [HEADER + ",company_id", make_usage_line() + ","]
        ),
        *make_file_lines(USAGE, "unclosed", ['"' + HEADER, make_usage_line()]),
        *make_file_lines(USAGE, "headless", [make_usage_line()], first_line=2),
        *make_file_lines(CUSTOMERS, "headless", [HEADER]),
    ]
    assert collect_by_key(
        parse_delivery(make_df(spark, EXTRACT_LINES, lines), USAGE),
        "file_name",
        "reject_reason",
    ) == {
        "quoted": None,
        "lacking": "header_lacks_or_repeats_usage_id",
        "repeating": "header_lacks_or_repeats_company_id",
        "unclosed": "unreadable_header",
        "headless": "missing_header",
    }


def test_loaded_delivery_persists_typed_rows_and_quarantines_rejected_lines(
    spark, tmp_path
):
    valid_line = make_usage_line(
        usage_category='" a ""b"", c\\"',
        usage_subcategory='""',
        academic_period=" x\\ ",
    )
    lines_df = make_df(
        spark,
        EXTRACT_LINES,
        make_file_lines(USAGE, "a.csv", [HEADER, valid_line, "cut,short"]),
    )
    LoadedDelivery(spark, str(tmp_path), USAGE).load(lines_df)

    delivery = LoadedDelivery(spark, str(tmp_path), USAGE)
    accepted_values = collect_by_key(
        delivery.accepted(),
        "usage_id",
        "usage_category",
        "usage_subcategory",
        "academic_period",
    )
    assert accepted_values == {1: (' a "b", c\\', None, " x\\ ")}
    assert_same_rows(
        delivery.quarantine().drop("line_id").collect(),
        [("a.csv", 3, "cut,short", "wrong_field_count")],
    )
