"""Revenue recognition: prorate invoices daily over their service periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
)

from seatwise.functions.columns import alias_columns
from seatwise.functions.dates import (
    month_end,
    month_end_of,
    month_number,
    month_number_of,
)
from seatwise.functions.numbers import total
from seatwise.models.lifecycle import event_date
from seatwise.settings import DEFAULT_SETTINGS, Settings

# Payment statuses that count as invoiced. Failed payments are excluded.
INVOICED_STATUSES = ("paid", "pending", "refunded")
# Default period lengths, used when the end date is missing or precedes the start date.
ANNUAL_DAYS, OTHER_DAYS = 365, 30


def get_invoice_periods(events: DataFrame) -> DataFrame:
    """Return distinct dated invoices with their GBP ``amount`` and service period (``first_day`` and ``days``)."""
    stated_days = datediff("sub_end_date", event_date()) + 1
    default_days = when(col("billing_period") == "annual", ANNUAL_DAYS).otherwise(
        OTHER_DAYS
    )
    invoices = events.filter(col("payment_status").isin(*INVOICED_STATUSES)).select(
        "subscription_event_id",
        "billing_period",
        col("invoice_amount_gbp").alias("amount"),
        event_date().alias("first_day"),
        when(stated_days > 0, stated_days).otherwise(default_days).alias("days"),
    )
    return invoices.dropna(subset=["amount", "first_day"]).distinct()


def build_revenue_schedule(
    events: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly billed and recognised revenue and the month-end deferred balance, by billing period.

    Rounding is applied to cumulative revenue rather than monthly amounts, so they sum exactly to the
    invoice amount. Each invoice is exploded only over the months of its service period.
    """
    first_month = month_number_of(settings.first_month)
    last_month = month_number_of(settings.as_of)
    month = col("month")
    amount = col("amount")
    days = col("days")

    def compute_cumulative_revenue(through_month: Column) -> Column:
        elapsed_days = greatest(
            least(datediff(month_end(through_month), "first_day") + 1, days), lit(0)
        )
        return F.round(amount * elapsed_days / days, 2)

    start_month = greatest(month_number("first_day"), lit(first_month))
    end_month = greatest(
        least(month_number(date_add("first_day", days - 1)), lit(last_month)),
        start_month,
    )
    started_invoices = get_invoice_periods(events).filter(
        (col("first_day") <= month_end_of(settings.as_of)) & (first_month <= last_month)
    )
    measures = {
        "billed_gbp": total(amount, month == month_number("first_day")),
        "earned_gbp": total(
            compute_cumulative_revenue(month) - compute_cumulative_revenue(month - 1)
        ),
        "deferred_gbp": total(amount - compute_cumulative_revenue(month)),
    }
    invoice_months = started_invoices.withColumn(
        "month", explode(sequence(start_month, end_month))
    )
    monthly_totals = invoice_months.groupBy("billing_period", "month").agg(
        *alias_columns(measures)
    )

    next_active_month = lead("month", 1, last_month + 1).over(
        Window.partitionBy("billing_period").orderBy("month")
    )
    month_spans = monthly_totals.withColumn("until", next_active_month - 1)
    return month_spans.withColumn("shown", explode(sequence(month, "until"))).select(
        month_end(col("shown")).alias("month_end"),
        "billing_period",
        *(
            when(col("shown") == month, col(name)).otherwise(0).alias(name)
            for name in measures
        ),
    )
