"""Run-wide parameters of the booking jobs.

Jobs never read the wall clock: ``as_of`` stands in for "now", and its date is
"today".  Opening hours, the refund cutoff and the expiry age of unpaid pending
bookings are facility settings.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

DEFAULT_AS_OF = dt.datetime(2024, 6, 15, 12, 0, 0)

# Revenue look-back periods, in months; any other value means 6 months.
MONTH_PERIODS = {"1month": 1, "3months": 3, "1year": 12}
DEFAULT_MONTHS = 6

# Utilization look-back periods, in days; any other value means 30 days.
DAY_PERIODS = {"7days": 7, "14days": 14, "90days": 90}
DEFAULT_DAYS = 30


@dataclass(frozen=True)
class Settings:
    as_of: dt.datetime = DEFAULT_AS_OF
    opens: int = 6 * 3600
    closes: int = 22 * 3600
    cutoff_hours: int = 2
    expire_minutes: int = 15

    @property
    def today(self) -> dt.date:
        return self.as_of.date()

    @property
    def time_of_day(self) -> int:
        t = self.as_of
        return t.hour * 3600 + t.minute * 60 + t.second

    @property
    def open_hours(self) -> int:
        """Whole opening hours per court and day; minutes are dropped."""
        return self.closes // 3600 - self.opens // 3600


def months_back(period: str | None) -> int:
    return MONTH_PERIODS.get(period or "", DEFAULT_MONTHS)


def days_back(period: str | None) -> int:
    return DAY_PERIODS.get(period or "", DEFAULT_DAYS)
