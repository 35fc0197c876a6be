"""Exact money and hour arithmetic on decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_for_minutes(rate, minutes) -> Column:
    """rate x minutes / 60, rounded half up to cents, computed on whole cents.

    ``rate`` has two decimals, so rate*100*minutes is an integer n and the price
    in cents is floor(n/60 + 1/2) = floor((2n + 60) / 120).
    """
    n = (_col(rate) * 100).cast("long") * _col(minutes).cast("long")
    cents = F.floor((n * 2 + 60) / F.lit(120).cast("decimal(3,0)"))
    return (cents.cast("decimal(20,0)") / 100).cast("decimal(12,2)")


def round_half_up(x, scale: int = 0) -> Column:
    """Round halves toward positive infinity, like JavaScript's ``Math.round``."""
    f = 10 ** scale
    return F.floor(_col(x) * f + F.lit(0.5).cast("decimal(2,1)")) / f


def zero_if_null(c, dtype: str = "decimal(20,2)") -> Column:
    return F.coalesce(_col(c), F.lit(0).cast(dtype)).cast(dtype)
