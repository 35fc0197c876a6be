"""Headline figures for the admin and front-desk dashboards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.money import zero_if_null
from courtside.operators.common import HOLDING, OPEN, linked_payments
from courtside.operators.utilization import USED, available_capacity_hours, utilization_pct
from courtside.settings import DEFAULT_AS_OF, Settings
from courtside.sources.tables import Tables, unique_table


def _today(t: Tables, as_of: dt.datetime, cols) -> DataFrame:
    r = t.reservations.filter(F.col("reservation_date") == F.lit(as_of.date()))
    return unique_table(t.replace(reservations=r), "reservations", cols)


def admin_kpis(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row: all-time collections, staff and players, today's utilization and
    pending approvals (users plus reservations).  Each figure is a global
    aggregate evaluated once as a scalar subquery."""
    settings = Settings(as_of=as_of)
    collections = unique_table(t, "payments", ["amount_paid"]).agg(zero_if_null(F.sum("amount_paid"))).scalar()
    users = t.users.agg(
        F.count_if(F.col("role").isin("staff", "player")).alias("registered"),
        F.count_if(F.col("approval_status") == "pending").alias("pending"),
    )
    registered = users.select("registered").scalar()
    pending_users = users.select("pending").scalar()
    booked = (
        _today(t, as_of, ["status", "duration_hours"]).filter(F.col("status").isin(*USED))
        .agg(F.coalesce(F.sum("duration_hours"), F.lit(0)))
        .scalar()
    )
    pending_res = (
        unique_table(t.replace(reservations=t.reservations.filter(F.col("status") == "pending")), "reservations", [])
        .agg(F.count("*")).scalar()
    )
    cap = available_capacity_hours(t, settings)
    return t.spark.range(1).select(
        collections.cast("decimal(20,2)").alias("total_collections"),
        registered.cast("bigint").alias("registered_users"),
        utilization_pct(booked, cap).alias("utilization_pct"),
        (pending_users + pending_res).cast("bigint").alias("pending_approvals"),
    )


def courts_in_use(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, first_hour: int = 6, last_hour: int = 21) -> DataFrame:
    """Distinct courts with a confirmed booking in progress at each full hour of the day."""
    r = _today(t, as_of, ["court_id", "status", "start_time", "end_time"]).filter(F.col("status") == "confirmed")
    lo = F.greatest(F.ceil(F.col("start_time") / 3600), F.lit(first_hour))
    hi = F.least(F.ceil(F.col("end_time") / 3600) - 1, F.lit(last_hour))
    hours = F.when(lo <= hi, F.sequence(lo.cast("int"), hi.cast("int")))
    busy = r.select("court_id", F.explode(hours).alias("hour")).groupBy("hour").agg(
        F.count_distinct("court_id").alias("n"))
    day = F.to_timestamp_ntz(F.lit(as_of.date().isoformat()))
    instants = t.spark.range(first_hour, last_hour + 1).select(F.col("id").cast("int").alias("hour"))
    return instants.join(busy, "hour", "left").select(
        (day + F.make_dt_interval(F.lit(0), F.col("hour"))).alias("instant"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("courts_in_use"),
    )


def staff_kpis(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row of today's front-desk figures: holding bookings, open balances
    due on today's reservations, courts in use now and no-shows."""
    now = Settings(as_of=as_of).time_of_day
    r = _today(t, as_of, ["court_id", "status", "start_time", "end_time"])
    counts = r.agg(
        F.count_if(F.col("status").isin(*HOLDING)).alias("today_bookings"),
        F.count_distinct(F.when(
            (F.col("status") == "confirmed") & (F.col("start_time") <= now) & (F.col("end_time") > now),
            F.col("court_id"))).alias("courts_in_use"),
        F.count_if(F.col("status") == "no_show").alias("no_shows"),
    )
    bills = unique_table(t.replace(billings=t.billings.filter(F.col("status").isin(*OPEN))), "billings",
                         ["reservation_id", "balance"])
    due = bills.join(r.select(F.col("id").alias("reservation_id")), "reservation_id", "left_semi").agg(
        zero_if_null(F.sum("balance")).alias("expected_collections"))
    return counts.select(
        "today_bookings", due.scalar().alias("expected_collections"), "courts_in_use", "no_shows")


def recent_activity(t: Tables, n: int = 5) -> DataFrame:
    """The n latest payments overall with player name, court, sport and reservation date."""
    p = linked_payments(t, ["player_id", "amount_paid", "payment_date", "payment_method"],
                        with_court=["court_number", "sport_type"])
    users = t.users.select(F.col("id").alias("player_id"), "first_name", "last_name")
    top = p.join(users, "player_id").orderBy(F.col("payment_date").desc(), "payment_id").limit(n)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("payment_date").desc(), "payment_id")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "payment_id", "amount_paid", "payment_date",
        "payment_method", "first_name", "last_name", "court_number", "sport_type", "reservation_date")


_DP = "(SELECT DISTINCT * FROM payments)"
_DB = "(SELECT DISTINCT * FROM billings)"
_DR = "(SELECT DISTINCT * FROM reservations)"

ADMIN_KPIS_SQL = f"""
SELECT
  CAST((SELECT coalesce(sum(amount_paid), 0) FROM {_DP} p) AS DECIMAL(20,2)) AS total_collections,
  CAST((SELECT count(*) FROM users WHERE role IN ('staff','player')) AS BIGINT) AS registered_users,
  CAST(CASE WHEN cap = 0 THEN 0 ELSE floor(booked * 100 / cap + 0.5) END AS BIGINT) AS utilization_pct,
  CAST((SELECT count(*) FROM users WHERE approval_status = 'pending')
     + (SELECT count(*) FROM {_DR} r WHERE status = 'pending') AS BIGINT) AS pending_approvals
FROM (SELECT
  (SELECT coalesce(sum(duration_hours), 0) FROM {_DR} r WHERE reservation_date = DATE '2024-06-15'
     AND status IN ('confirmed','completed')) AS booked,
  (SELECT count(*) * 16 FROM courts WHERE status = 'available') AS cap)
"""

STAFF_KPIS_SQL = f"""
SELECT
  CAST((SELECT count(*) FROM {_DR} r WHERE reservation_date = DATE '2024-06-15'
        AND status IN ('pending','confirmed')) AS BIGINT) AS today_bookings,
  CAST((SELECT coalesce(sum(b.balance), 0) FROM {_DB} b WHERE b.status IN ('unpaid','overdue')
        AND b.reservation_id IN (SELECT id FROM reservations WHERE reservation_date = DATE '2024-06-15'))
       AS DECIMAL(20,2)) AS expected_collections,
  CAST((SELECT count(DISTINCT court_id) FROM reservations WHERE reservation_date = DATE '2024-06-15'
        AND status = 'confirmed' AND start_time <= 43200 AND end_time > 43200) AS BIGINT) AS courts_in_use,
  CAST((SELECT count(*) FROM {_DR} r WHERE reservation_date = DATE '2024-06-15'
        AND status = 'no_show') AS BIGINT) AS no_shows
"""

COURTS_IN_USE_SQL = """
SELECT CAST(TIMESTAMP '2024-06-15 00:00:00' + h.hour * INTERVAL 1 HOUR AS TIMESTAMP) AS instant,
       CAST(count(DISTINCT r.court_id) AS BIGINT) AS courts_in_use
FROM range(6, 22) AS h(hour)
LEFT JOIN reservations r ON r.reservation_date = DATE '2024-06-15' AND r.status = 'confirmed'
  AND r.start_time <= h.hour * 3600 AND r.end_time > h.hour * 3600
GROUP BY h.hour
"""

RECENT_ACTIVITY_SQL = f"""
SELECT CAST(rk AS INTEGER) AS rank, payment_id, amount_paid, payment_date, payment_method, first_name,
       last_name, court_number, sport_type, reservation_date FROM (
  SELECT p.id AS payment_id, p.amount_paid, p.payment_date, p.payment_method, u.first_name, u.last_name,
         c.court_number, c.sport_type, r.reservation_date,
         row_number() OVER (ORDER BY p.payment_date DESC, p.id) AS rk
  FROM {_DP} p JOIN users u ON u.id = p.player_id JOIN {_DB} b ON b.id = p.billing_id
  JOIN {_DR} r ON r.id = b.reservation_id JOIN courts c ON c.id = r.court_id)
WHERE rk <= 5
"""
