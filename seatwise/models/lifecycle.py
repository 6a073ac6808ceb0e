"""Company lifecycle milestones, derived from the cleaned subscription events.

Ties are broken by recorded time and then by event id, so results never depend on row order.
Events with a null company id are grouped as a single company.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    to_date,
)

from seatwise.models.staging import EVENT_RECORDED_ORDER
from seatwise.operators.ordered import with_previous_values
from seatwise.operators.picks import earliest, latest
from seatwise.sources.schemas import SUBSCRIPTION_EVENTS
from seatwise.vocabulary import BILLING_TYPES, CHURN_TYPES


def is_event_type(*event_types: str) -> Column:
    """Return whether a cleaned event has one of the given types."""
    return col("event_type").isin(*event_types)


def event_date() -> Column:
    """Return the event's subscription start date, falling back to the date it was recorded."""
    return coalesce("subscription_start_date", to_date("created_at"))


@dataclass(frozen=True)
class Milestone:
    """Defines how to select a company's milestone event, and its output columns as SQL expressions."""

    name: str
    event_types: Sequence[str]
    pick: Callable[..., Column]
    order: Sequence[str]
    columns: Mapping[str, str]

    def aggregate(self) -> Column:
        """Aggregate to a struct of the output columns, or null if the company has no matching event."""
        fields = ", ".join(
            f"{expression} AS {name}" for name, expression in self.columns.items()
        )
        output_struct = expr(f"struct({fields}) AS report")
        return self.pick(self.order, [output_struct], is_event_type(*self.event_types))[
            "report"
        ].alias(self.name)


TRIAL = Milestone(
    "trial",
    ["trial_start"],
    earliest,
    EVENT_RECORDED_ORDER,
    {"trial_started_at": "created_at", "trial_end_date": "trial_end_date"},
)
CONVERSION = Milestone(
    "conversion",
    ["converted"],
    earliest,
    ["subscription_start_date", *EVENT_RECORDED_ORDER],
    {
        "first_paid_date": "subscription_start_date",
        "first_paid_plan": "plan_name",
        "first_billing_period": "billing_period",
        "first_mrr": "monthly_recurring_revenue_gbp",
        "first_paid_seats": "seat_count",
    },
)
CHURN = Milestone(
    "churn",
    CHURN_TYPES,
    latest,
    EVENT_RECORDED_ORDER,
    {
        "churn_type": "event_type",
        "churn_date": "coalesce(sub_end_date, to_date(created_at))",
        "mrr_at_churn": "monthly_recurring_revenue_gbp",
    },
)
LAST_BILL = Milestone(
    "last_bill",
    BILLING_TYPES,
    latest,
    EVENT_RECORDED_ORDER,
    {
        "subscription_event_id": "subscription_event_id",
        "current_mrr": "monthly_recurring_revenue_gbp",
        "current_billing_period": "billing_period",
        "latest_billed_plan": "plan_name",
        "mrr_as_of_date": "to_date(created_at)",
    },
)


def aggregate_milestones(events: DataFrame, *milestones: Milestone) -> DataFrame:
    """Return one row per company that reached any of ``milestones``, with a struct column for each.

    The events are scanned and shuffled once, regardless of the number of milestones.
    """
    event_types = sorted(
        {event_type for milestone in milestones for event_type in milestone.event_types}
    )
    return (
        events.filter(is_event_type(*event_types))
        .groupBy("company_id")
        .agg(*(m.aggregate() for m in milestones))
    )


def get_trial_periods(events: DataFrame) -> DataFrame:
    """Return the start and end of each company's first recorded trial."""
    return aggregate_milestones(events, TRIAL).select("company_id", "trial.*")


def get_first_conversions(events: DataFrame) -> DataFrame:
    """Return each company's first paid period."""
    return aggregate_milestones(events, CONVERSION).select("company_id", "conversion.*")


def get_latest_churns(events: DataFrame) -> DataFrame:
    """Return each company's latest recorded churn, even if it has since reactivated."""
    return aggregate_milestones(events, CHURN).select("company_id", "churn.*")


def get_last_bills(events: DataFrame) -> DataFrame:
    """Return each company's latest billing event, with its MRR, plan and billing period."""
    return aggregate_milestones(events, LAST_BILL).select("company_id", "last_bill.*")


def get_trial_outcomes(events: DataFrame) -> DataFrame:
    """Return the rows of ``get_trial_periods`` with an ``ever_converted`` flag."""
    milestone_events = events.filter(
        is_event_type(*TRIAL.event_types, *CONVERSION.event_types)
    )
    outcomes = milestone_events.groupBy("company_id").agg(
        TRIAL.aggregate(),
        bool_or(is_event_type(*CONVERSION.event_types)).alias("ever_converted"),
    )
    return outcomes.filter(isnotnull("trial")).select(
        "company_id", "trial.*", "ever_converted"
    )


def count_upgrades(events: DataFrame) -> DataFrame:
    """Count ``previous_upgrades`` for each company that has upgraded, including duplicate rows."""
    return (
        events.filter(is_event_type("upgrade"))
        .groupBy("company_id")
        .agg(count("*").alias("previous_upgrades"))
    )


def with_company_history(
    events: DataFrame, order_by: Sequence[Column | str], values: Mapping[str, Column]
) -> DataFrame:
    """Deduplicate events and add the last non-null ``values`` from the company's preceding events.

    ``order_by`` must end with the event id, so that duplicates are adjacent and can be dropped
    without an extra shuffle.
    """
    event_id = col("subscription_event_id")
    with_history = with_previous_values(
        events, ["company_id"], order_by, {**values, "_previous_id": event_id}
    )
    return with_history.filter(~event_id.eqNullSafe(col("_previous_id"))).drop(
        "_previous_id"
    )


def build_subscription_event_fact(events: DataFrame) -> DataFrame:
    """Return all events for auditing, with each GBP amount next to its native-currency amount."""
    ordered_columns = [
        name
        for source_column in SUBSCRIPTION_EVENTS.columns
        for name in (source_column, f"{source_column}_gbp")
    ]
    return events.select(*(name for name in ordered_columns if name in events.columns))
