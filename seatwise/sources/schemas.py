"""The declared schema of each source."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INTEGER = LongType()
TEXT = StringType()
AMOUNT = DecimalType(18, 2)
DATE = DateType()
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class Source:
    """The name and schema of a raw table. The first column is the row identifier."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def id_column(self) -> str:
        return self.columns[0]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns in schema order. ID columns keep their input type."""

        def cast_field(field: StructField):
            skip_cast = (
                field.name.endswith("_id")
                or df.schema[field.name].dataType == field.dataType
            )
            return field.name if skip_cast else col(field.name).cast(field.dataType)

        return (
            df if df.schema == self.schema else df.select(*map(cast_field, self.schema))
        )


def _define_source(name: str, **columns: DataType) -> Source:
    return Source(
        name,
        StructType([StructField(column, dtype) for column, dtype in columns.items()]),
    )


CUSTOMERS = _define_source(
    "customer_data",
    company_id=INTEGER,
    company_name=TEXT,
    industry=TEXT,
    region=TEXT,
    trial_start_date=DATE,
    subscription_status=TEXT,
    current_plan_name=TEXT,
    current_seat_count=INTEGER,
    organisation_size_band=TEXT,
    sales_channel=TEXT,
    customer_success_owner=TEXT,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)

SUBSCRIPTION_EVENTS = _define_source(
    "subscription_events",
    subscription_event_id=INTEGER,
    company_id=INTEGER,
    event_type=TEXT,
    plan_name=TEXT,
    previous_plan_name=TEXT,
    payment_date=DATE,
    subscription_start_date=DATE,
    sub_end_date=DATE,
    trial_end_date=DATE,
    billing_period=TEXT,
    seat_count=INTEGER,
    monthly_recurring_revenue=AMOUNT,
    invoice_amount=AMOUNT,
    currency=TEXT,
    payment_status=TEXT,
    created_at=TIMESTAMP,
)

USAGE = _define_source(
    "usage_data",
    usage_id=INTEGER,
    company_id=INTEGER,
    usage_datetime=TIMESTAMP,
    credit_amount=AMOUNT,
    usage_category=TEXT,
    usage_subcategory=TEXT,
    user_count_in_event=INTEGER,
    seat_count_at_time=INTEGER,
    academic_period=TEXT,
    source_system=TEXT,
    created_at=TIMESTAMP,
)

# Usage for a few high-volume accounts, metered separately. Not used by any mart.
METERED_USAGE = Source("metered_usage", USAGE.schema)

CUSTOMER_UPDATES = _define_source(
    "customer_updates",
    update_id=INTEGER,
    **{field.name: field.dataType for field in CUSTOMERS.schema},
    is_deleted=BooleanType(),
    synced_at=TIMESTAMP,
)

EXTRACT_LINES = _define_source(
    "extract_lines",
    line_id=INTEGER,
    source_name=TEXT,
    file_name=TEXT,
    line_number=INTEGER,
    line_text=TEXT,
)

FX_RATES = _define_source(
    "fx_rates",
    rate_date=DATE,
    currency=TEXT,
    gbp_rate=DecimalType(12, 6),
    published_at=TIMESTAMP,
)

# The three extracts from which the warehouse is built.
EXTRACTS = (CUSTOMERS, SUBSCRIPTION_EVENTS, USAGE)
