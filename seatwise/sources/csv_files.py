"""Read and write CSV sources with headers, one ``<name>.csv`` file or directory each under a data directory.

Fields are comma-separated and double-quoted where needed, with embedded quotes escaped by doubling.
An empty field is null and ``""`` is the empty string, so strings round-trip unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from seatwise.sources.deliveries import VALID_CSV_LINE_PATTERN
from seatwise.sources.schemas import TEXT, Source

ROWS_PER_GZIP_FILE = 250_000

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads both an empty field and ``nullValue`` as null. Setting ``nullValue`` to a pair of Unicode
# non-characters, which do not occur in real text, prevents "" from also being read as null.
_SENTINEL_VALUE = chr(0xFDD0) + chr(0xFDD1)


def csv_path(data_dir: str, source: Source) -> str:
    """Return the CSV path of ``source`` under ``data_dir``."""
    return f"{data_dir}/{source.name}.csv"


def read_csv(
    spark: SparkSession,
    data_dir: str,
    source: Source,
    *,
    multi_line: bool | None = None,
    text_ids: bool = False,
) -> DataFrame:
    """Read ``source`` with its declared types, matching columns by header name and ignoring unknown ones.

    The read fails if a column is missing, a value is malformed or headers differ between files in
    the directory. Use ``seatwise.sources.deliveries`` to load such files.

    Spark splits large files across tasks unless quoted fields contain line breaks, in which case each
    file is read by a single task. This is detected per source with a parallel text scan unless
    ``multi_line`` is given. Set ``text_ids`` for source systems with non-numeric ids.
    """
    path = csv_path(data_dir, source)
    if multi_line is None:
        # The first line of a multi-line record has an unclosed quote.
        line = col("value")
        multi_line = (
            not spark.read.text(path)
            .filter(line.contains('"') & ~line.rlike(VALID_CSV_LINE_PATTERN))
            .isEmpty()
        )
    options = {**_DIALECT, "multiLine": multi_line, "nullValue": _SENTINEL_VALUE}
    header = spark.read.options(**options).csv(path).columns
    missing_columns = [name for name in source.columns if name not in header]
    if missing_columns:
        raise ValueError(
            f"the header of {path} lacks or repeats {', '.join(missing_columns)}"
        )

    declared_types = {
        f.name: f.dataType
        for f in source.schema
        if not (text_ids and f.name.endswith("_id"))
    }
    file_schema = StructType(
        [StructField(name, declared_types.get(name, TEXT)) for name in header]
    )
    reader = spark.read.schema(file_schema).options(
        **options, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path).select(*source.columns)


def write_csv(
    df: DataFrame,
    data_dir: str,
    source: Source,
    *,
    append: bool = False,
    gzip: bool = False,
) -> None:
    """Write ``df`` as a new extract, or ``append`` to one, in a format that round-trips through ``read_csv``.

    ``gzip`` compresses the output. Gzip is not splittable, so a large extract is written as multiple files.
    """
    writer = source.conform(df).write.options(
        **_DIALECT, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    if gzip:
        writer = writer.options(
            compression="gzip", maxRecordsPerFile=ROWS_PER_GZIP_FILE
        )
    writer.csv(csv_path(data_dir, source), mode="append" if append else "errorifexists")
