"""The 17 published relations, with their layers and upstream dependencies."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

STAGING, INTERMEDIATE, MARTS = LAYERS = ("staging", "intermediate", "marts")


@dataclass(frozen=True)
class Relation:
    """A published relation. It is valid only if all its upstream dependencies (``rests_on``) are valid."""

    name: str
    layer: str
    rests_on: tuple[str, ...] = ()
    partition_by: str | None = None

    @property
    def is_stored(self) -> bool:
        """Whether the relation is materialized. Marts are tables; all other relations are views."""
        return self.layer == MARTS


_EVENT_DEPENDENCIES = ("stg_subscription_events",)
_ACCOUNT_ACTIVITY_DEPENDENCIES = (
    "dim_customers",
    "fct_subscription_events",
    "fct_usage_events",
)

# Relations within a step depend only on earlier steps, so they can be built concurrently.
BUILD_STEPS = (
    (
        Relation("stg_customers", STAGING),
        Relation("stg_subscription_events", STAGING),
        Relation("stg_usage_events", STAGING),
    ),
    (
        Relation("int_trial_periods", INTERMEDIATE, _EVENT_DEPENDENCIES),
        Relation(
            "int_trial_usage", INTERMEDIATE, (*_EVENT_DEPENDENCIES, "stg_usage_events")
        ),
        Relation("int_conversions", INTERMEDIATE, _EVENT_DEPENDENCIES),
        Relation("int_churns", INTERMEDIATE, _EVENT_DEPENDENCIES),
        Relation("int_mrr_change_events", INTERMEDIATE, _EVENT_DEPENDENCIES),
        Relation("int_latest_mrr", INTERMEDIATE, _EVENT_DEPENDENCIES),
        Relation(
            "dim_customers",
            MARTS,
            ("stg_customers", *_EVENT_DEPENDENCIES, "stg_usage_events"),
        ),
        Relation("fct_subscription_events", MARTS, _EVENT_DEPENDENCIES),
        Relation(
            "fct_usage_events",
            MARTS,
            (*_EVENT_DEPENDENCIES, "stg_usage_events"),
            partition_by="usage_month",
        ),
        Relation("fct_mrr_monthly", MARTS, _EVENT_DEPENDENCIES),
    ),
    (
        Relation(
            "rpt_trial_activation",
            MARTS,
            ("stg_customers", *_EVENT_DEPENDENCIES, "fct_usage_events"),
        ),
        Relation("rpt_churn_signals", MARTS, _ACCOUNT_ACTIVITY_DEPENDENCIES),
        Relation("rpt_expansion_candidates", MARTS, _ACCOUNT_ACTIVITY_DEPENDENCIES),
    ),
    (
        Relation(
            "rpt_customer_health",
            MARTS,
            (
                "dim_customers",
                "fct_usage_events",
                "rpt_churn_signals",
                "rpt_expansion_candidates",
            ),
        ),
    ),
)

RELATIONS = {relation.name: relation for step in BUILD_STEPS for relation in step}

# Map each source to its staging relation and its mart.
STAGING_BY_SOURCE = {
    "customer_data": "stg_customers",
    "subscription_events": "stg_subscription_events",
    "usage_data": "stg_usage_events",
}
MART_BY_SOURCE = {
    "customer_data": "dim_customers",
    "subscription_events": "fct_subscription_events",
    "usage_data": "fct_usage_events",
}


def list_relations_in_layers(*layers: str) -> list[str]:
    """Return the names of the relations in the given layers, in build order."""
    return [name for name, relation in RELATIONS.items() if relation.layer in layers]


def with_upstream(names: Iterable[str]) -> set[str]:
    """Return the given relation names plus their direct and transitive dependencies."""
    required = set(names)
    for name in reversed(RELATIONS):
        if name in required:
            required.update(RELATIONS[name].rests_on)
    return required
