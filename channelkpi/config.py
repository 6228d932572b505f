"""Run configuration shared by all jobs: the run date and the reporting regions."""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start time (UTC) of scheduled runs, Monday to Friday.
RUN_TIME = time(7)


def shift_month_start(day: date, months: int) -> date:
    """Return the first day of the month that is ``months`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    @classmethod
    def of_month(cls, day: date) -> Period:
        """Return the calendar month that contains ``day``."""
        return cls(shift_month_start(day, 0), shift_month_start(day, 1))

    @property
    def last_day(self) -> date:
        """The last day included in the period."""
        return self.end - timedelta(days=1)

    def holds(self, column: str = "invoice_date") -> Column:
        """Return a date range predicate on ``column``, using literals for predicate pushdown."""
        return F.expr(f"{column} >= DATE'{self.start}' AND {column} < DATE'{self.end}'")


@dataclass(frozen=True)
class Run:
    """One reporting run. ``regions=None`` reports on the whole network."""

    run_date: date
    regions: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        if isinstance(self.regions, str):
            raise TypeError(
                "regions must be a sequence of region names, not one string"
            )

    @property
    def name(self) -> str:
        """A path-safe identifier derived from the run date and regions."""
        return f"{self.run_date}-{self.regions_name}"

    @property
    def regions_name(self) -> str:
        """A path-safe hash of the set of regions."""
        regions = "all" if self.regions is None else repr(sorted(self.regions))
        return f"{zlib.crc32(regions.encode()):08x}"

    @property
    def processed_at(self) -> datetime:
        """The scheduled start time of the run."""
        return datetime.combine(self.run_date, RUN_TIME)

    def month(self, months_ago: int) -> date:
        """Return the first day of an earlier month; ``month(1)`` is the last full month."""
        return shift_month_start(self.run_date, -months_ago)

    def last_months(self, count: int) -> Period:
        """Return the period covering the last ``count`` full months."""
        return Period(self.month(count), self.month(0))

    def in_month(self, months_ago: int) -> Column:
        """Return a predicate for invoice lines dated ``months_ago`` months before the run."""
        return Period.of_month(self.month(months_ago)).holds()

    def in_feed_month(self, months_ago: int) -> Column:
        """Return a predicate for finance feed rows booked ``months_ago`` months before the run."""
        month = self.month(months_ago)
        return F.expr(f"cal_year = {month.year} AND cal_month = {month.month}")

    def in_regions(self) -> Column:
        """Return a predicate for rows whose ``region`` is included in the run."""
        return (
            F.lit(True) if self.regions is None else F.col("region").isin(*self.regions)
        )


# Used when a job is called without a run. The date is fixed so that results are reproducible.
DEFAULT_RUN = Run(date(2026, 7, 15), ("UK IR",))
