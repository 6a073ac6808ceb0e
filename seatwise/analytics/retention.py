"""Customer and revenue retention.

Each window partition covers one company's months or days, so its size is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    months_between,
    product,
    sequence,
    struct,
    when,
)

from seatwise.functions.dates import days_between, month_end
from seatwise.functions.numbers import safe_divide, total
from seatwise.models.customers import months_subscribed
from seatwise.models.mrr import get_daily_closing_mrr, is_paying
from seatwise.operators.spans import explode_months, aggregate_spans_by_month
from seatwise.settings import DEFAULT_SETTINGS, Settings


def compute_cohort_retention(spans: DataFrame) -> DataFrame:
    """Compute customer and revenue retention at each month-end for each monthly cohort of new paying customers."""
    company_window = Window.partitionBy("company_id").orderBy("from_month")
    first_paid = first(
        when(is_paying(), struct("from_month", "mrr")), ignorenulls=True
    ).over(company_window)
    converted_spans = (
        spans.filter(isnotnull("company_id"))
        .withColumn("entry", first_paid)
        .filter(isnotnull("entry"))
    )
    measures = {
        "cohort_companies": lit(1),
        "cohort_mrr": col("entry.mrr"),
        "active_companies": is_paying().cast("long"),
        "mrr": greatest("mrr", lit(0)),
    }
    cohort_spans = converted_spans.withColumn(
        "cohort_month_end", month_end(col("entry.from_month"))
    )
    return aggregate_spans_by_month(
        cohort_spans, measures, by=["cohort_month_end"]
    ).select(
        "cohort_month_end",
        "month_end",
        months_between("month_end", "cohort_month_end")
        .cast("long")
        .alias("months_since"),
        *measures,
        safe_divide("active_companies", "cohort_companies").alias("customer_retention"),
        safe_divide("mrr", "cohort_mrr").alias("revenue_retention"),
    )


def compute_revenue_retention(spans: DataFrame, lookback_months: int = 12) -> DataFrame:
    """Compute month-end revenue retention for companies that were paying ``lookback_months`` earlier.

    Net retention includes expansion. Gross retention caps each company at its earlier MRR.
    """
    company_window = Window.partitionBy("company_id").orderBy("month_end")
    monthly_mrr = explode_months(spans.filter(isnotnull("company_id"))).select(
        "month_end",
        greatest("mrr", lit(0)).alias("present"),
        lag("mrr", lookback_months).over(company_window).alias("earlier"),
    )
    base_mrr = F.sum("earlier")
    return (
        monthly_mrr.filter(col("earlier") > 0)
        .groupBy("month_end")
        .agg(
            count("*").alias("base_companies"),
            base_mrr.alias("base_mrr"),
            count_if(col("present") > 0).alias("retained_companies"),
            safe_divide(F.sum("present"), base_mrr).alias("net_retention"),
            safe_divide(F.sum(least("present", "earlier")), base_mrr).alias(
                "gross_retention"
            ),
        )
    )


def find_paying_periods(
    events: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each company's continuous paying periods up to ``as_of``, with the gap in days between them."""
    mrr_changes = get_daily_closing_mrr(events, ["event_type"]).filter(
        col("effective_date") <= settings.as_of
    )
    company_window = Window.partitionBy("company_id").orderBy("effective_date")
    unbounded_window = company_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Keep only transitions between paying and not paying. Starts and ends alternate, so for each start,
    # lag gives the end of the previous period and lead gives the end of the current one.
    transitions = mrr_changes.withColumns(
        {
            "is_turn": is_paying() != lag(is_paying(), 1, False).over(company_window),
            "level_before": lag("mrr").over(company_window),
            "final_level": last("mrr").over(unbounded_window),
        }
    ).filter("is_turn")

    end_date = lead("effective_date").over(company_window)
    return transitions.select(
        "company_id",
        count_if(is_paying()).over(company_window).alias("spell_number"),
        col("effective_date").alias("start_date"),
        end_date.alias("end_date"),
        lead("event_type").over(company_window).alias("end_type"),
        days_between("effective_date", coalesce(end_date, lit(settings.as_of))).alias(
            "spell_days"
        ),
        col("mrr").alias("opening_mrr"),
        coalesce(lead("level_before").over(company_window), "final_level").alias(
            "closing_mrr"
        ),
        days_between(
            lag("effective_date").over(company_window), "effective_date"
        ).alias("days_away"),
    ).filter(col("opening_mrr") > 0)


def estimate_survival_by_first_plan(
    accounts: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the monthly Kaplan-Meier subscription survival curve for each first paid plan."""
    durations = (
        accounts.filter(col("first_paid_date") <= settings.as_of)
        .groupBy("first_paid_plan", months_subscribed(settings).alias("duration"))
        .agg(count("*").alias("companies"), count("churn_date").alias("churners"))
    )
    is_final_month = col("month_number") == col("duration")
    life_table = (
        durations.withColumn("month_number", explode(sequence(lit(1), "duration")))
        .groupBy("first_paid_plan", "month_number")
        .agg(
            F.sum("companies").alias("at_risk"),
            total("churners", is_final_month).alias("churned"),
            total(col("companies") - col("churners"), is_final_month).alias("censored"),
        )
    )
    monthly_survival_rate = safe_divide(col("at_risk") - col("churned"), "at_risk")
    plan_window = Window.partitionBy("first_paid_plan").orderBy("month_number")
    return life_table.withColumn(
        "survival", product(monthly_survival_rate).over(plan_window)
    )
