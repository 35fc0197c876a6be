"""Look-back windows and slot timestamps.

Look-backs have an inclusive lower bound and no upper bound: future bookings and
payments count.  Month look-backs clamp to month end (31 Aug minus 6 months is
29 Feb), as ``add_months`` does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.settings import days_back, months_back


def wall_clock(moment: dt.datetime) -> Column:
    """A moment as the facility's clock shows it, whatever the session's time zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def payments_since(as_of: dt.datetime, period: str | None) -> Column:
    """Midnight of as_of's date minus the period's months, as timestamp_ntz."""
    start = F.add_months(F.lit(as_of.date()), -months_back(period))
    return start.cast("timestamp_ntz")


def bookings_since(as_of: dt.datetime, period: str | None) -> Column:
    return F.date_sub(F.lit(as_of.date()), days_back(period))


def slot_timestamp(date_col, seconds_col) -> Column:
    """Wall-clock timestamp of a time of day on a date."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    s = F.col(seconds_col) if isinstance(seconds_col, str) else seconds_col
    return d.cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), s.cast("decimal(18,6)")
    )
