"""Run parameters and business thresholds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from decimal import Decimal


@dataclass(frozen=True)
class Bands:
    """Labelled numeric bins. ``edges[i]`` is the inclusive lower bound of ``labels[i + 1]``."""

    labels: tuple[str, ...]
    edges: tuple[float, ...]

    def __post_init__(self) -> None:
        if not self.edges or len(self.labels) != len(self.edges) + 1:
            raise ValueError(
                "bands need at least one edge, and one more label than edges"
            )
        if list(self.edges) != sorted(set(self.edges)):
            raise ValueError("band edges must rise")


@dataclass(frozen=True)
class Settings:
    """All parameters that, together with the input data, determine a job's output.

    ``as_of`` is the calendar end date and anchors trailing windows. It is not a point-in-time filter:
    a company's status, latest bill and upgrade count always reflect the full input.
    """

    as_of: date = date(2026, 6, 30)
    first_month: date = date(2023, 7, 1)
    eur_gbp_rate: Decimal = Decimal("0.86")

    # Maximum seats per plan. Plans not listed have no cap.
    plan_seat_caps: Mapping[str, int] = field(
        default_factory=lambda: {"Small": 100, "Medium": 500, "Large": 1000}
    )
    trial_usage_bands: Bands = Bands(("0", "1-3", "4-6", "7-10", "11+"), (1, 4, 7, 11))
    engagement_bands: Bands = Bands(("<2", "2-3.9", "4-5.9", "6+"), (2, 4, 6))

    activation_min_days: int = 4
    activation_min_categories: int = 3
    expansion_min_capacity: float = 0.9
    expansion_min_events: int = 5
    expansion_min_active_days: int = 3
    silent_after_days: int = 60
    payment_recovery_days: int = 21

    def __post_init__(self) -> None:
        # Coerce to Decimal: a float rate would make every converted amount a float and sums inexact.
        object.__setattr__(self, "eur_gbp_rate", Decimal(str(self.eur_gbp_rate)))
        if self.eur_gbp_rate <= 0:
            raise ValueError("eur_gbp_rate must be positive")
        for name in (
            "activation_min_days",
            "activation_min_categories",
            "payment_recovery_days",
        ):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")

    def to_record(self) -> dict:
        """Return the settings as a JSON-serializable dict."""
        return asdict(self) | {
            name: str(getattr(self, name))
            for name in ("as_of", "first_month", "eur_gbp_rate")
        }

    @classmethod
    def from_record(cls, record: Mapping) -> Settings:
        """Deserialize settings from the output of ``to_record``."""
        dates = {
            name: date.fromisoformat(record[name]) for name in ("as_of", "first_month")
        }
        bands = {
            name: Bands(tuple(record[name]["labels"]), tuple(record[name]["edges"]))
            for name in ("trial_usage_bands", "engagement_bands")
        }
        return cls(**{**record, **dates, **bands})

    @property
    def gbp_rates(self) -> dict[str, Decimal]:
        """Static exchange rates in GBP per currency unit. Unlisted currencies are treated as GBP."""
        return {"EUR": self.eur_gbp_rate}


DEFAULT_SETTINGS = Settings()
