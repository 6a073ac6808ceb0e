"""Synthetic source data covering the edge cases that the schemas allow.

Values are sampled from short lists near business rule boundaries, so ties, nulls, duplicates and boundary
cases are common. The data is skewed: one company makes up a third of each log, and one event a sixth of usage.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

from seatwise import vocabulary
from seatwise.sources.schemas import EXTRACTS, Source
from tests.rows import make_file_lines, write_sources

HOT_COMPANY_ID = 1
_ANCHOR_DATES = (
    "2023-05-28",
    "2023-06-27",
    "2024-01-28",
    "2024-02-25",
    "2025-06-26",
    "2025-12-28",
    "2026-04-27",
    "2026-05-29",
    "2026-06-06",
    "2026-06-26",
)
_TIMES = (
    time(0),
    time(0),
    time(0, 0, 1),
    time(2, 30),
    time(12, 0, 0, 500_000),
    time(23, 59, 59),
)
_PADDING = (" ", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}", "\N{THIN SPACE} ", "\t")
_AMOUNTS = ("0", "0.01", "0.25", "-0.25", "1.75", "99.99", "100", "250.05", "-40")
_MALFORMED_VALUES = (
    "n/a",
    " 7",
    "1e3",
    "+1",
    "2026-02-30",
    "2026-7-1",
    "2026-07-01 24:00:00",
    "9223372036854775808",
    "1.234",
)


class _EdgeCaseGenerator(random.Random):
    def one(self, *values, null: float = 0.08):
        return None if self.random() < null else self.choice(values)

    def spelling(self, *values: str) -> str | None:
        value = self.one(*values, *values, *values, "", "x-ray  école", null=0.05)
        if value is None or self.random() < 0.7:
            return value
        return (
            self.choice(_PADDING)
            + self.choice([str.upper, str.lower, str.swapcase])(value)
            + self.choice(("", " "))
        )

    def company(self) -> int | None:
        return (
            HOT_COMPANY_ID
            if self.random() < 1 / 3
            else self.one(*range(2, 66), null=0.04)
        )

    def day(self, company_id: int | None, null: float = 0.1) -> date | None:
        """Sample a date. Half of a company's dates share one anchor so that its usage overlaps its trial."""
        anchor = (
            _ANCHOR_DATES[(company_id or 0) % len(_ANCHOR_DATES)]
            if self.random() < 0.5
            else self.choice(_ANCHOR_DATES)
        )
        return self.one(
            date.fromisoformat(anchor) + timedelta(days=self.randrange(7)), null=null
        )

    def moment(self, company_id: int | None, null: float = 0.06) -> datetime | None:
        day = self.day(company_id, null)
        return day and datetime.combine(day, self.choice(_TIMES))

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def customer(self, company_id: int) -> dict:
        return {
            "company_id": company_id,
            "company_name": self.one(
                "Plain School", 'The "Quoted", Academy', "Back\\slash", "", " 学校 "
            ),
            "industry": self.spelling(*vocabulary.INDUSTRIES),
            "region": self.spelling("North", "South"),
            "trial_start_date": self.day(company_id),
            "subscription_status": self.spelling(
                *vocabulary.STATUSES, "active", "active"
            ),
            "current_plan_name": self.spelling(*vocabulary.PLANS, "Small"),
            "current_seat_count": self.one(0, 40, 89, 90, 450, 1200, 1200),
            "organisation_size_band": self.one("1-49", "50-249", " 1-49"),
            "sales_channel": self.spelling("referral", "self_serve"),
            "customer_success_owner": self.spelling("Owner A", "Owner B"),
            "created_at": self.moment(company_id),
            "updated_at": self.moment(company_id),
        }

    def event(self, event_id: int) -> dict:
        company_id = self.company()
        common_types = (
            "trial_start",
            "converted",
            "converted",
            "payment_failed",
            "payment_failed",
        )
        return {
            "subscription_event_id": event_id,
            "company_id": company_id,
            "event_type": self.spelling(*vocabulary.EVENT_TYPES, *common_types),
            "plan_name": self.spelling(*vocabulary.PLANS),
            "previous_plan_name": self.spelling("Small", "Large"),
            **{
                name: self.day(company_id, 0.2)
                for name in ("payment_date", "subscription_start_date", "sub_end_date")
            },
            "trial_end_date": self.day(company_id),
            "billing_period": self.spelling("monthly", "annual"),
            "seat_count": self.one(0, 2, 95),
            "monthly_recurring_revenue": self.one(*_AMOUNTS),
            "invoice_amount": self.one(*_AMOUNTS),
            "currency": self.spelling("GBP", "GBP", "EUR", "USD"),
            "payment_status": self.spelling("paid", "paid", "failed"),
            "created_at": self.moment(company_id),
        }

    def use(self, usage_id: int) -> dict:
        company_id = self.company()
        return {
            "usage_id": usage_id,
            "company_id": company_id,
            "usage_datetime": self.moment(company_id),
            "credit_amount": self.one(*_AMOUNTS[:5]),
            "usage_category": self.spelling(*vocabulary.USAGE_CATEGORIES),
            "usage_subcategory": self.spelling("drill", "quiz, timed"),
            "user_count_in_event": self.one(1, 23),
            "seat_count_at_time": self.one(10, 20),
            "academic_period": self.one("Holiday", "Spring 2026", "holiday"),
            "source_system": self.spelling("web", "api"),
            "created_at": self.moment(None, 0.15),
        }

    def delivery(self, source: Source, rows: list[dict]) -> list[dict]:
        """Generate malformed CSV files with reordered or extra columns, truncated rows and invalid headers."""
        columns, lines = source.columns, []
        headers = [
            columns,
            [*reversed(columns), "note"],
            ["note", *sorted(columns), "note"],
            columns[1:],
            [*columns, columns[2]],
        ]
        for file_index, header in enumerate(headers):
            data_lines = [
                self._line(header, row)
                for row in self.choices(rows, k=60 if file_index < 3 else 3)
            ]
            lines += make_file_lines(
                source,
                f"part_{file_index}.csv",
                [_format_csv_line(header), *data_lines],
            )
        return lines + make_file_lines(
            source, "headless.csv", [self._line(columns, rows[0])], first_line=2
        )

    def _line(self, header: list[str], row: dict) -> str:
        line = _format_csv_line(
            [
                (
                    self.choice(_MALFORMED_VALUES)
                    if self.random() < 0.02
                    else row.get(name)
                )
                for name in header
            ]
        )
        return self.choice(
            [line] * 16
            + ["", line + ",extra", line.rpartition(",")[0], line + ',"open']
        )


def _format_csv_line(values: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def write_edge_case_sources(output_dir: Path, seed: int = 1) -> str:
    """Write the edge-case source tables to ``output_dir``. The output is deterministic for a given seed."""
    rng = _EdgeCaseGenerator(seed)
    ids = iter(rng.sample(range(-5_000, 5_000), 10_000))

    customers = [rng.customer(company_id) for company_id in range(1, 60)]
    events = [rng.event(next(ids)) for _ in range(900)]
    events += [
        row | {"subscription_event_id": next(ids)} for row in rng.choices(events, k=60)
    ]

    usage = [rng.use(next(ids)) for _ in range(2_000)]
    hot_event = usage[0] | {"company_id": HOT_COMPANY_ID}
    for row in rng.choices(usage, k=300) + [hot_event] * 250:
        usage.append(
            row
            | {
                "usage_id": next(ids),
                "created_at": rng.moment(None, 0.15),
                "source_system": "retry",
            }
        )
    usage += [usage[-1]] * 250

    updates = []
    for company_id in filter(None, (rng.company() for _ in range(300))):
        change = (
            customers[company_id % 59] | {"company_id": company_id}
            if rng.random() < 0.6
            else rng.customer(company_id)
        )
        is_deleted = rng.random() < 0.15
        cdc_fields = {
            "update_id": next(ids),
            "is_deleted": is_deleted,
            "synced_at": rng.moment(None, 0),
        }
        updates.append(
            ({"company_id": company_id} if is_deleted else change)
            | cdc_fields
            | {"updated_at": rng.moment(company_id)}
        )

    lines = []
    for source, existing_rows, make_row in zip(
        EXTRACTS, (customers, events, usage), (rng.customer, rng.event, rng.use)
    ):
        corrected = [make_row(row[source.id_column]) for row in existing_rows[20:35]]
        lines += rng.delivery(
            source,
            [
                *existing_rows[:30],
                *corrected,
                *map(make_row, [None, *range(7_000, 7_015)]),
            ],
        )

    rate_keys = {
        (
            rng.day(None, 0),
            rng.choice(("EUR", "USD", "GBP", "eur")),
            rng.moment(None, 0),
        )
        for _ in range(120)
    }
    rates = [
        {
            "rate_date": day,
            "currency": currency,
            "published_at": published_at,
            "gbp_rate": rng.one("0.75", "0.843217", "0.9"),
        }
        for day, currency, published_at in sorted(rate_keys)
    ]
    return write_sources(
        output_dir,
        customers,
        *map(rng.with_copies, (events, usage, updates)),
        lines,
        rates,
    )
