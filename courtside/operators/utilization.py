"""Court utilization, peak hours and booking trends.

"Used" reservations are confirmed or completed.  Utilization look-backs count
reservations dated on or after as_of's date minus the period's days, with no
upper bound, so future bookings count.  Identical copies of rows count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.money import round_half_up
from courtside.functions.periods import bookings_since
from courtside.settings import DEFAULT_AS_OF, Settings
from courtside.sources.tables import Tables, unique_table

USED = ("confirmed", "completed")
HOURS_SUM = "decimal(14,2)"


def used_reservations(t: Tables, as_of: dt.datetime | None, period: str | None, cols) -> DataFrame:
    r = t.reservations.filter(F.col("status").isin(*USED))
    if as_of is not None:
        r = r.filter(F.col("reservation_date") >= bookings_since(as_of, period))
    return unique_table(t.replace(reservations=r), "reservations", cols)


def _hours_by_court(t: Tables, as_of, period) -> DataFrame:
    return (
        used_reservations(t, as_of, period, ["court_id", "duration_hours"])
        .groupBy("court_id")
        .agg(F.sum("duration_hours").alias("booked_hours"), F.count("*").alias("total_bookings"))
    )


def court_utilization(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, period: str | None = None) -> DataFrame:
    """Used hours and bookings per available court, keeping courts with none."""
    courts = t.courts.filter(F.col("status") == "available").select(
        F.col("id").alias("court_id"), "court_number", "sport_type")
    return courts.join(_hours_by_court(t, as_of, period), "court_id", "left").select(
        "court_id", "court_number", "sport_type",
        F.coalesce("booked_hours", F.lit(0)).cast(HOURS_SUM).alias("booked_hours"),
        F.coalesce("total_bookings", F.lit(0)).cast("bigint").alias("total_bookings"),
    )


def sport_utilization(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, period: str | None = None) -> DataFrame:
    """Used hours and bookings per sport over courts of every status."""
    per_court = t.courts.select(F.col("id").alias("court_id"), "sport_type").join(
        _hours_by_court(t, as_of, period), "court_id", "left")
    return per_court.groupBy("sport_type").agg(
        F.coalesce(F.sum("booked_hours"), F.lit(0)).cast(HOURS_SUM).alias("booked_hours"),
        F.coalesce(F.sum("total_bookings"), F.lit(0)).cast("bigint").alias("total_bookings"),
    )


def peak_hours(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, period: str | None = None) -> DataFrame:
    """Used bookings by starting hour; a long booking counts once."""
    r = used_reservations(t, as_of, period, ["start_time"])
    return r.groupBy(F.floor(F.col("start_time") / 3600).cast("int").alias("hour")).agg(
        F.count("*").alias("booking_count"))


def available_capacity_hours(t: Tables, settings: Settings = Settings()):
    """Scalar: available courts times whole opening hours."""
    return (
        t.courts.filter(F.col("status") == "available")
        .agg((F.count("*") * settings.open_hours).cast("bigint").alias("capacity_hours"))
        .scalar()
    )


def utilization_pct(booked, capacity):
    pct = round_half_up(booked * 100 / F.when(capacity > 0, capacity))
    return F.coalesce(pct, F.lit(0)).cast("bigint")


def daily_utilization(t: Tables, settings: Settings = Settings()) -> DataFrame:
    """Used hours per reservation date as a whole percentage of available capacity.

    Hours on any court count, while capacity counts available courts only, so the
    figure can pass 100.
    """
    r = unique_table(t, "reservations", ["reservation_date", "status", "duration_hours"])
    daily = r.groupBy("reservation_date").agg(
        F.coalesce(
            F.sum(F.when(F.col("status").isin(*USED), F.col("duration_hours"))), F.lit(0)
        ).cast(HOURS_SUM).alias("booked_hours")
    )
    cap = available_capacity_hours(t, settings)
    return daily.select(
        "reservation_date", "booked_hours", cap.alias("capacity_hours"),
        utilization_pct(F.col("booked_hours"), cap).alias("utilization_pct"),
    )


def peak_heatmap(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, period: str | None = None) -> DataFrame:
    """Used bookings per weekday (1 = Monday) and every hour of day a booking occupies."""
    r = used_reservations(t, as_of, period, ["reservation_date", "start_time", "end_time"])
    first = F.floor(F.col("start_time") / 3600)
    last = F.ceil(F.col("end_time") / 3600) - 1
    lo, hi = F.greatest(first, F.lit(0)), F.least(last, F.lit(23))
    hours = F.when(lo <= hi, F.sequence(lo.cast("int"), hi.cast("int")))
    return (
        r.select((F.weekday("reservation_date") + 1).alias("weekday"), F.explode(hours).alias("hour"))
        .groupBy("weekday", "hour")
        .agg(F.count("*").alias("bookings"))
    )


def booking_trends(t: Tables) -> DataFrame:
    """Weekly kept and cancelled bookings per sport; weeks start on Monday."""
    r = unique_table(t, "reservations", ["court_id", "reservation_date", "status", "duration_hours"])
    courts = t.courts.select(F.col("id").alias("court_id"), "sport_type")
    kept = F.col("status") != "cancelled"
    weekly = (
        r.groupBy(F.date_sub("reservation_date", F.weekday("reservation_date")).alias("week_start"), "court_id")
        .agg(
            F.count_if(kept).alias("bookings"),
            F.count_if(~kept).alias("cancelled"),
            F.sum(F.when(kept, F.col("duration_hours"))).alias("hours"),
        )
    )
    return weekly.join(courts, "court_id").groupBy("week_start", "sport_type").agg(
        F.sum("bookings").cast("bigint").alias("bookings"),
        F.sum("cancelled").cast("bigint").alias("cancelled"),
        F.coalesce(F.sum("hours"), F.lit(0)).cast(HOURS_SUM).alias("hours"),
    )


def courts_by_sport(t: Tables) -> DataFrame:
    """Courts per sport, of every status."""
    return t.courts.groupBy("sport_type").agg(F.count_distinct("id").alias("count"))


def approx_active_players(t: Tables, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct players with used bookings per month (HyperLogLog++).

    Each month keeps a fixed-size sketch, so the estimate needs no shuffle of
    player ids and no per-month set of them.
    """
    r = t.reservations.filter(F.col("status").isin(*USED))
    return r.groupBy(F.date_format("reservation_date", "yyyy-MM").alias("month")).agg(
        F.approx_count_distinct("player_id", relative_sd).cast("double").alias("players"))


_BACK_30 = "DATE '2024-06-15' - INTERVAL 30 DAY"
_USED = f"(SELECT DISTINCT * FROM reservations WHERE status IN ('confirmed','completed') AND reservation_date >= {_BACK_30})"

COURT_UTILIZATION_SQL = f"""
SELECT c.id AS court_id, c.court_number, c.sport_type,
       CAST(coalesce(sum(r.duration_hours), 0) AS DECIMAL(14,2)) AS booked_hours,
       CAST(count(r.id) AS BIGINT) AS total_bookings
FROM courts c LEFT JOIN {_USED} r ON r.court_id = c.id
WHERE c.status = 'available'
GROUP BY c.id, c.court_number, c.sport_type
"""

SPORT_UTILIZATION_SQL = f"""
SELECT c.sport_type,
       CAST(coalesce(sum(r.duration_hours), 0) AS DECIMAL(14,2)) AS booked_hours,
       CAST(count(r.id) AS BIGINT) AS total_bookings
FROM courts c LEFT JOIN {_USED} r ON r.court_id = c.id
GROUP BY c.sport_type
"""

PEAK_HOURS_SQL = f"""
SELECT CAST(start_time // 3600 AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS booking_count
FROM {_USED} r GROUP BY 1
"""

DAILY_UTILIZATION_SQL = """
WITH r AS (SELECT DISTINCT * FROM reservations),
cap AS (SELECT CAST(count(*) * 16 AS BIGINT) AS capacity_hours FROM courts WHERE status = 'available'),
d AS (
  SELECT reservation_date,
         CAST(coalesce(sum(duration_hours) FILTER (WHERE status IN ('confirmed','completed')), 0) AS DECIMAL(14,2)) AS booked_hours
  FROM r GROUP BY reservation_date)
SELECT d.reservation_date, d.booked_hours, cap.capacity_hours,
       CAST(CASE WHEN cap.capacity_hours = 0 THEN 0
                 ELSE floor(d.booked_hours * 100 / cap.capacity_hours + 0.5) END AS BIGINT) AS utilization_pct
FROM d, cap
"""

PEAK_HEATMAP_SQL = f"""
SELECT CAST(isodow(r.reservation_date) AS INTEGER) AS weekday, CAST(h.hour AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS bookings
FROM {_USED} r, range(0, 24) AS h(hour)
WHERE r.start_time < 3600 * (h.hour + 1) AND r.end_time > 3600 * h.hour
GROUP BY 1, 2
"""

BOOKING_TRENDS_SQL = """
SELECT CAST(date_trunc('week', r.reservation_date) AS DATE) AS week_start, c.sport_type,
       CAST(count(*) FILTER (WHERE r.status <> 'cancelled') AS BIGINT) AS bookings,
       CAST(count(*) FILTER (WHERE r.status = 'cancelled') AS BIGINT) AS cancelled,
       CAST(coalesce(sum(r.duration_hours) FILTER (WHERE r.status <> 'cancelled'), 0) AS DECIMAL(14,2)) AS hours
FROM (SELECT DISTINCT * FROM reservations) r JOIN courts c ON c.id = r.court_id
GROUP BY 1, 2
"""

COURTS_BY_SPORT_SQL = """
SELECT sport_type, CAST(count(DISTINCT id) AS BIGINT) AS count FROM courts GROUP BY sport_type
"""
