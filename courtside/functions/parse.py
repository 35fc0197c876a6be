"""Parsing of request bodies, whose ids, dates, times and amounts arrive as text.

Every parser returns null for text that breaks its rule, so a job can test the
result for null to decide whether a field is well formed.  Patterns end in ``\\z``:
``$`` would also match before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_PATTERN = r"^[0-9]+\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"^([0-9]{2}):([0-9]{2})(:([0-9]{2}))?\z"
DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
EMAIL_PATTERN = r"^[^\s@]+@[^\s@]+\.[^\s@]+\z"

# Exact decimal used to judge amounts before they become money.
WIDE_DECIMAL = "decimal(30,10)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_id(c) -> Column:
    """Digits only with value at least 1, as bigint; else null."""
    c = _col(c)
    v = F.when(c.rlike(ID_PATTERN), c.try_cast("bigint"))
    return F.when(v >= 1, v)


def parse_date(c) -> Column:
    """A real calendar date written YYYY-MM-DD; else null."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_time(c) -> Column:
    """HH:MM or HH:MM:SS with minutes and seconds at most 59, as seconds since midnight."""
    c = _col(c)
    hh = F.regexp_extract(c, TIME_PATTERN, 1).try_cast("int")
    mm = F.regexp_extract(c, TIME_PATTERN, 2).try_cast("int")
    ss = F.regexp_extract(c, TIME_PATTERN, 4)
    ss = F.when(ss == "", F.lit(0)).otherwise(ss.try_cast("int"))
    ok = c.rlike(TIME_PATTERN) & (mm <= 59) & (ss <= 59)
    return F.when(ok, hh * 3600 + mm * 60 + ss)


def parse_decimal(c) -> Column:
    """Plain non-negative decimal text (digits, optional point and digits); else null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(WIDE_DECIMAL))


def is_valid_email(c) -> Column:
    """No white space, one '@' with text before it and a dot inside the text after it."""
    c = _col(c)
    return F.coalesce(c.rlike(EMAIL_PATTERN), F.lit(False))


def trim_ws(c) -> Column:
    """Strip leading and trailing white space, tabs included (``trim`` keeps tabs)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def empty_to_null(c) -> Column:
    c = _col(c)
    return F.when(trim_ws(c) != "", c)


def whole_minutes(seconds) -> Column:
    """Minutes of a time of day, ignoring its seconds."""
    return F.floor(_col(seconds) / 60).cast("int")
