"""Calendar date ranges."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `start` to `end`."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"a period cannot start on {self.start} and end on {self.end}"
            )

    def __str__(self) -> str:
        return f"{self.start}..{self.end}"

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a day, a month or a range of either: `2018-06-05`, `2018-06`, `2018-03..2018-05`."""
        first, _, last = text.partition("..")
        return cls(cls._day_or_month(first).start, cls._day_or_month(last or first).end)

    @classmethod
    def _day_or_month(cls, text: str) -> Period:
        if text.count("-") == 1:
            return cls.month_of(date.fromisoformat(f"{text}-01"))
        day = date.fromisoformat(text)
        return cls(day, day)

    @classmethod
    def month_of(cls, day: date) -> Period:
        """Return the calendar month that contains `day`."""
        return cls(
            day.replace(day=1),
            day.replace(day=calendar.monthrange(day.year, day.month)[1]),
        )

    @classmethod
    def spanning(cls, *periods: Period) -> Period:
        """Return the shortest period that covers all of `periods`."""
        return cls(
            min(period.start for period in periods),
            max(period.end for period in periods),
        )

    @property
    def n_days(self) -> int:
        return (self.end - self.start).days + 1

    def with_lead_in(self, days: int) -> Period:
        """Return this period extended back by `days`, to include the history that lookback features need."""
        return Period(self.start - timedelta(days), self.end)

    def overlap(self, other: Period) -> Period | None:
        """Return the intersection of the two periods, or None if they are disjoint."""
        start = max(self.start, other.start)
        end = min(self.end, other.end)
        return Period(start, end) if start <= end else None

    def months(self) -> list[Period]:
        """Return the full calendar months that overlap this period, in order."""
        months = [Period.month_of(self.start)]
        while months[-1].end < self.end:
            months.append(Period.month_of(months[-1].end + timedelta(1)))
        return months

    def holds(self, date_col: str = "dt") -> str:
        """Return a SQL predicate that checks whether `date_col` falls within this period."""
        return f"({date_col} BETWEEN DATE '{self.start}' AND DATE '{self.end}')"


# The full range of valid dates for a reading or a file.
ALL_DAYS = Period(date(1000, 1, 1), date.max)
