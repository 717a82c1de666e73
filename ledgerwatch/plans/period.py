"""The period an audit run covers."""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass


def month_end(year: int, month: int) -> dt.date:
    return dt.date(year, month, calendar.monthrange(year, month)[1])


def shift_months(d: dt.date, months: int) -> dt.date:
    """Same day ``months`` later (or earlier), clamped to the month's last day."""
    idx = d.year * 12 + d.month - 1 + months
    y, m = divmod(idx, 12)
    return dt.date(y, m + 1, min(d.day, calendar.monthrange(y, m + 1)[1]))


@dataclass(frozen=True)
class AuditPeriod:
    """A monthly close: the current extract and the extracts it is compared with.

    ``cutoff`` is the current extract's month end. The previous extract is the
    prior month end, the closing file is last year's December 31, and the run
    year is the cutoff's year.
    """

    cutoff: dt.date

    @classmethod
    def of(cls, cutoff: str | dt.date) -> "AuditPeriod":
        return cls(cutoff if isinstance(cutoff, dt.date) else dt.date.fromisoformat(cutoff))

    @property
    def previous(self) -> dt.date:
        first = self.cutoff.replace(day=1)
        return first - dt.timedelta(days=1)

    @property
    def closing(self) -> dt.date:
        return dt.date(self.cutoff.year - 1, 12, 31)

    @property
    def run_year(self) -> int:
        return self.cutoff.year

    @property
    def year_start(self) -> dt.date:
        return dt.date(self.cutoff.year, 1, 1)

    @property
    def month_start(self) -> dt.date:
        return self.cutoff.replace(day=1)

    @property
    def closed_before(self) -> dt.date:
        """Upper bound (exclusive) of the closed period: the cutoff moved back a month."""
        return shift_months(self.cutoff, -1)

    @property
    def previous_month_end(self) -> dt.date:
        return self.previous

    @property
    def tag(self) -> str:
        return f"r{self.cutoff:%Y-%m}"


# The close the registered jobs run: June 2025 against May 2025 and the 2024 closing file.
JUNE_2025 = AuditPeriod.of("2025-06-30")
