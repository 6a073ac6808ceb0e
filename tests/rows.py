"""Test data builders for small raw tables. All companies, people and amounts in the tests are fictional."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from seatwise import Settings, Warehouse
from seatwise.settings import DEFAULT_SETTINGS
from seatwise.sources import schemas
from seatwise.sources.schemas import Source

_ids = count(10**10)
_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal": Decimal,
}


def customer(company_id, status="active", **columns) -> dict:
    defaults = {
        "industry": "School",
        "current_plan_name": "Small",
        "current_seat_count": 50,
    }
    return {
        "company_id": company_id,
        "subscription_status": status,
        **defaults,
        **columns,
    }


def event(company_id, event_type, created_at, mrr=None, **columns) -> dict:
    """Build a subscription event row. IDs increase in creation order."""
    return {
        "subscription_event_id": next(_ids),
        "company_id": company_id,
        "event_type": event_type,
        "created_at": created_at,
        "monthly_recurring_revenue": mrr,
        "currency": "GBP",
        **columns,
    }


def make_trial(company_id, started_at, end_date, **columns) -> dict:
    return event(
        company_id, "trial_start", started_at, trial_end_date=end_date, **columns
    )


def make_conversion(company_id, conversion_date, mrr=100, **columns) -> dict:
    return (
        event(
            company_id,
            "converted",
            conversion_date,
            mrr,
            subscription_start_date=conversion_date,
        )
        | columns
    )


def use(company_id, used_at, credits=1, category="Cognitive", **columns) -> dict:
    return {
        "usage_id": next(_ids),
        "company_id": company_id,
        "usage_datetime": used_at,
        "credit_amount": credits,
        "usage_category": category,
        "user_count_in_event": 1,
        "created_at": used_at,
        **columns,
    }


def update(company_id, updated_at, status="active", **columns) -> dict:
    cdc_metadata = {
        "update_id": next(_ids),
        "updated_at": updated_at,
        "is_deleted": False,
        "synced_at": "2026-07-10",
    }
    return customer(company_id, status) | cdc_metadata | columns


def make_file_lines(
    source: Source, file_name: str, lines: Iterable[str], first_line: int = 1
) -> list[dict]:
    file_metadata = {"source_name": source.name, "file_name": file_name}
    return [
        {
            "line_id": next(_ids),
            **file_metadata,
            "line_number": line_number,
            "line_text": text,
        }
        for line_number, text in enumerate(lines, first_line)
    ]


def make_arrow_table(source: Source, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the source's schema. Dates, timestamps and decimals may be passed as strings."""
    parsers = {
        field.name: _PARSERS.get(field.dataType.typeName()) for field in source.schema
    }

    def parse_value(name: str, value):
        return (
            parsers[name](str(value)) if parsers[name] and value is not None else value
        )

    records = [
        {name: parse_value(name, value) for name, value in row.items()} for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(source.schema))


def make_df(spark: SparkSession, source: Source, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(source, rows), source.schema)


def make_warehouse(
    spark: SparkSession,
    customers=(),
    events=(),
    usage=(),
    settings: Settings = DEFAULT_SETTINGS,
) -> Warehouse:
    tables = zip(schemas.EXTRACTS, (customers, events, usage))
    return Warehouse.from_frames(
        {source.name: make_df(spark, source, rows) for source, rows in tables}, settings
    )


def write_sources(
    folder: Path, customers=(), events=(), usage=(), updates=(), lines=(), rates=()
) -> str:
    """Write all six source tables as Parquet and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    sources = (
        *schemas.EXTRACTS,
        schemas.CUSTOMER_UPDATES,
        schemas.EXTRACT_LINES,
        schemas.FX_RATES,
    )
    for source, rows in zip(sources, (customers, events, usage, updates, lines, rates)):
        pq.write_table(
            make_arrow_table(source, rows), folder / f"{source.name}.parquet"
        )
    return str(folder)


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by ``key``. Values are tuples, or scalars for a single column."""
    rows = df.select(key, *columns).collect()
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key
