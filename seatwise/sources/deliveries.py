"""Load CSV deliveries that may be malformed.

A delivery is a table of text lines with their file name and line number. Its files may have
reordered columns, extra columns or malformed lines. Each line is validated independently against
its file's header, so a malformed line does not affect other lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructField

from seatwise.operators.joins import salted_lookup_join
from seatwise.sources.schemas import (
    AMOUNT,
    DATE,
    EXTRACT_LINES,
    INTEGER,
    TIMESTAMP,
    TEXT,
    Source,
)
from seatwise.sources.tables import Table

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
VALID_CSV_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_FIELD_AND_COMMA_PATTERN = rf"\G({_FIELD_PATTERN}),"

# These formats are stricter than Spark's casts, which also accept e.g. padding, '2026-7' or '1e3'.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_PATTERNS_BY_TYPE = {
    INTEGER: r"-?\d+",
    AMOUNT: r"-?\d{1,16}(?:\.\d\d?)?",
    DATE: _DATE_PATTERN,
    TIMESTAMP: _DATE_PATTERN + r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d",
}


def parse_delivery(
    lines: DataFrame, source: Source, *, require_id: bool = False
) -> DataFrame:
    """Parse each non-empty data line of ``source`` into a row with its file location and typed values.

    A malformed line gets a ``reject_reason`` and keeps its ``line_text``; its values are
    null. With ``require_id``, lines without an id are also rejected.
    """
    source_lines = lines.filter(col("source_name") == source.name)
    is_header = col("line_number") == 1
    data_lines = source_lines.filter(~is_header & (col("line_text") != ""))
    headers = _parse_column_positions(source_lines.filter(is_header), source)
    tokenized = salted_lookup_join(
        data_lines, headers, "file_name", "left", spread_by="line_id"
    ).withColumn("fields", _split_fields(col("line_text")))

    raw_cols = {name: f"text_{name}" for name in source.columns}
    raw = tokenized.select(
        *EXTRACT_LINES.columns,
        when(col("header_line").isNull(), "missing_header")
        .when(col("header_fault").isNotNull(), col("header_fault"))
        .when(col("fields").isNull(), "unclosed_or_stray_quote")
        .when(size("fields") != col("header_width"), "wrong_field_count")
        .alias("reject_reason"),
        *(
            get("fields", col("positions")[i]).alias(raw_cols[name])
            for i, name in enumerate(source.columns)
        ),
    )
    typed = raw.withColumns(
        {
            field.name: _cast_field(col(raw_cols[field.name]), field)
            for field in source.schema
        }
    )

    reject_reasons = [
        when(
            isnull(field.name) & (col(raw_cols[field.name]) != ""),
            f"unreadable_{field.name}",
        )
        for field in source.schema
        if field.dataType != TEXT
    ]
    if require_id:
        reject_reasons.append(when(isnull(source.id_column), "missing_id"))
    validated = typed.withColumn(
        "reject_reason", coalesce("reject_reason", *reject_reasons)
    )

    is_rejected = isnotnull("reject_reason")
    is_accepted = isnull("reject_reason")
    return validated.select(
        "line_id",
        "file_name",
        "line_number",
        when(is_rejected, col("line_text")).alias("line_text"),
        "reject_reason",
        is_rejected.alias("is_rejected"),
        *(when(is_accepted, col(name)).alias(name) for name in source.columns),
    )


class LoadedDelivery:
    """One source's delivery, stored as accepted typed rows and quarantined lines.

    Both are partitions of a single table, so lines are parsed once and the two partitions are
    published atomically.
    """

    def __init__(self, spark: SparkSession, output_dir: str, source: Source):
        self.source = source
        self._table = Table(
            spark,
            f"{output_dir}/delivered_{source.name}",
            partition_by="is_rejected",
            regroup=False,
        )

    def load(self, lines: DataFrame, *, require_id: bool = False) -> LoadedDelivery:
        """Parse ``lines`` and overwrite the previously stored delivery."""
        self._table.replace(parse_delivery(lines, self.source, require_id=require_id))
        return self

    def lines(self) -> DataFrame:
        """Return the ``line_id``, ``is_rejected`` flag and values of every data line."""
        return self._table.read().select("line_id", "is_rejected", *self.source.columns)

    def accepted(self) -> DataFrame:
        """Return the accepted, typed rows with their ``line_id``."""
        return self._table.read(["false"]).select("line_id", *self.source.columns)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their file location, raw text and reject reason."""
        return self._table.read(["true"]).select(
            "line_id", "file_name", "line_number", "line_text", "reject_reason"
        )


def _parse_column_positions(header_lines: DataFrame, source: Source) -> DataFrame:
    """Return the position of each declared column, and any header error, per file."""
    headers = header_lines.groupBy("file_name").agg(
        min_by("line_text", "line_id").alias("header_line")
    )
    parsed_headers = headers.withColumn("names", _split_fields(col("header_line")))
    expected = lit(source.columns)
    invalid_columns = F.filter(
        expected,
        lambda column: size(F.filter("names", lambda name: name == column)) != 1,
    )
    return parsed_headers.select(
        "file_name",
        "header_line",
        size("names").alias("header_width"),
        transform(
            expected, lambda column: (array_position("names", column) - 1).cast("int")
        ).alias("positions"),
        when(col("names").isNull(), "unreadable_header")
        .when(
            size(invalid_columns) > 0,
            concat(lit("header_lacks_or_repeats_"), invalid_columns[0]),
        )
        .alias("header_fault"),
    )


def _split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if it has unclosed or stray quotes."""
    fields = transform(
        regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA_PATTERN), 1),
        _unquote,
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(VALID_CSV_LINE_PATTERN), fields
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _cast_field(text: Column, field: StructField) -> Column:
    """Cast ``text`` to the field's type, or return null if it is empty or does not match the type's format."""
    if field.dataType == TEXT:
        return when(text != "", text)
    return when(
        text.rlike(rf"\A{_PATTERNS_BY_TYPE[field.dataType]}\z"),
        text.try_cast(field.dataType),
    )
