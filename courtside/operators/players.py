"""Player-facing reports: KPIs, next bookings, payment histories and rankings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.money import zero_if_null
from courtside.functions.periods import bookings_since, payments_since
from courtside.functions.text import collated
from courtside.operators.common import OPEN, first_per_group, linked_payments, top_n_per_group
from courtside.operators.utilization import used_reservations
from courtside.settings import DEFAULT_AS_OF
from courtside.sources.tables import Tables, unique_table


def _players(t: Tables, *cols) -> DataFrame:
    return t.users.filter(F.col("role") == "player").select(F.col("id").alias("player_id"), *cols)


def next_booking(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each player's earliest confirmed booking from today on (date, start, id)."""
    r = t.reservations.filter((F.col("status") == "confirmed") & (F.col("reservation_date") >= F.lit(as_of.date())))
    r = unique_table(t.replace(reservations=r), "reservations",
                     ["player_id", "court_id", "reservation_date", "start_time", "end_time"])
    courts = t.courts.select(F.col("id").alias("court_id"), "court_number", "sport_type")
    cand = r.withColumnRenamed("id", "reservation_id").join(courts, "court_id")
    return first_per_group(
        cand, ["player_id"], ["reservation_date", "start_time", "reservation_id"],
        ["reservation_id", "reservation_date", "start_time", "end_time", "court_number", "sport_type"],
    )


def player_kpis(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per player: upcoming confirmed bookings, outstanding balance (waived bills
    count), all-time paid and the next booking.  Each fact table is aggregated
    per player before it meets the player list."""
    today = F.lit(as_of.date())
    upcoming = t.reservations.filter((F.col("status") == "confirmed") & (F.col("reservation_date") >= today))
    upcoming = (
        unique_table(t.replace(reservations=upcoming), "reservations", ["player_id"])
        .groupBy("player_id").agg(F.count("*").alias("upcoming_bookings"))
    )
    owed = t.billings.filter(~F.col("status").isin("paid", "cancelled"))
    owed = (
        unique_table(t.replace(billings=owed), "billings", ["player_id", "balance"])
        .groupBy("player_id").agg(F.sum("balance").alias("outstanding_balance"))
    )
    paid = (
        unique_table(t, "payments", ["player_id", "amount_paid"])
        .groupBy("player_id").agg(F.sum("amount_paid").alias("total_paid"))
    )
    nxt = next_booking(t, as_of).select(
        "player_id", F.col("reservation_date").alias("next_date"),
        F.col("start_time").alias("next_start_time"), F.col("court_number").alias("next_court_number"))
    return (
        _players(t)
        .join(upcoming, "player_id", "left")
        .join(owed, "player_id", "left")
        .join(paid, "player_id", "left")
        .join(nxt, "player_id", "left")
        .select(
            "player_id",
            F.coalesce("upcoming_bookings", F.lit(0)).cast("bigint").alias("upcoming_bookings"),
            zero_if_null("outstanding_balance").alias("outstanding_balance"),
            zero_if_null("total_paid").alias("total_paid"),
            "next_date", "next_start_time", "next_court_number",
        )
    )


def player_recent_payments(t: Tables, n: int = 5) -> DataFrame:
    """Each player's n latest payments (date descending, id ascending) with the
    court and reservation date they paid for."""
    p = linked_payments(t, ["player_id", "amount_paid", "payment_date", "payment_method"])
    ranked = top_n_per_group(p, ["player_id"], [F.col("payment_date").desc(), F.col("payment_id")], n)
    return ranked.select("player_id", F.col("rank").cast("int"), "payment_id", "amount_paid", "payment_date",
                         "payment_method", "court_number", "reservation_date")


def top_players(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, period: str | None = None, n: int = 10) -> DataFrame:
    """The n players with most used bookings in the look-back.

    ``total_spent`` is spend times bookings, the figure the original report
    shows because it summed a per-player total once per booking;
    ``total_spent_actual`` is the spend itself.  Spend is computed for the n
    ranked players only, by joining the payments to that (broadcast) list.
    """
    r = used_reservations(t, as_of, period, ["player_id", "duration_hours"])
    counts = r.groupBy("player_id").agg(
        F.count("*").alias("total_bookings"), F.sum("duration_hours").cast("decimal(14,2)").alias("total_hours"))
    ranked = (
        counts.join(_players(t, "first_name", "last_name", "email"), "player_id")
        .orderBy(F.col("total_bookings").desc(), "player_id")
        .limit(n)
    )
    since = F.to_timestamp_ntz(F.date_format(bookings_since(as_of, period), "yyyy-MM-dd"))
    pays = t.payments.filter(F.col("payment_date") >= since)
    pays = unique_table(t.replace(payments=pays), "payments", ["player_id", "amount_paid"])
    ids = F.broadcast(ranked.select("player_id"))
    spent = pays.join(ids, "player_id").groupBy("player_id").agg(F.sum("amount_paid").alias("spent"))
    w = Window.orderBy(F.col("total_bookings").desc(), "player_id")
    return (
        ranked.join(spent, "player_id", "left")
        .withColumn("spent", zero_if_null("spent"))
        .select(
            F.row_number().over(w).cast("int").alias("rank"), "player_id", "first_name", "last_name", "email",
            "total_bookings", "total_hours",
            (F.col("spent") * F.col("total_bookings")).cast("decimal(30,2)").alias("total_spent"),
            F.col("spent").alias("total_spent_actual"),
        )
    )


def top_spenders(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, period: str | None = None, n: int = 10) -> DataFrame:
    """The n players who paid the most in the look-back (months)."""
    p = t.payments.filter(F.col("payment_date") >= payments_since(as_of, period))
    p = unique_table(t.replace(payments=p), "payments", ["player_id", "amount_paid"])
    sums = p.groupBy("player_id").agg(
        F.sum("amount_paid").cast("decimal(20,2)").alias("spent"), F.count("*").alias("payments"))
    ranked = (
        sums.join(_players(t, "first_name", "last_name"), "player_id")
        .orderBy(F.col("spent").desc(), "player_id")
        .limit(n)
    )
    w = Window.orderBy(F.col("spent").desc(), "player_id")
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "player_id", "first_name",
                         "last_name", "spent", "payments")


def _open_balance(t: Tables) -> DataFrame:
    b = t.billings.filter(F.col("status").isin(*OPEN))
    return (
        unique_table(t.replace(billings=b), "billings", ["player_id", "balance"])
        .groupBy("player_id").agg(F.sum("balance").alias("open"))
    )


def player_summary(t: Tables) -> DataFrame:
    """Per player: reservations of any status and open balance.

    ``unpaid_balance`` repeats the original list's figure, which joined bills and
    reservations together and so multiplied the balance by the reservation
    count; ``unpaid_balance_actual`` is the balance itself.
    """
    res = unique_table(t, "reservations", ["player_id"]).groupBy("player_id").agg(
        F.count("*").alias("total_reservations"))
    players = _players(t, "first_name", "last_name", "email", "status", "approval_status", "created_at")
    out = players.join(res, "player_id", "left").join(_open_balance(t), "player_id", "left")
    total = F.coalesce("total_reservations", F.lit(0)).cast("bigint")
    open_ = zero_if_null("open")
    return out.select(
        "player_id", "first_name", "last_name", "email", "status", "approval_status", "created_at",
        total.alias("total_reservations"),
        (open_ * F.greatest(total, F.lit(1))).cast("decimal(30,2)").alias("unpaid_balance"),
        open_.alias("unpaid_balance_actual"),
    )


def player_balance(t: Tables, emails: DataFrame | None = None) -> DataFrame:
    """Players found by email (case, accents and trailing spaces ignored) with
    their contact details, statuses and open balance (waived bills excluded)."""
    if emails is None:
        emails = t.user_changes.select(F.col("email").alias("lookup_email")).filter(
            F.col("lookup_email").isNotNull()).distinct()
    players = _players(t, "first_name", "last_name", "email", "contact_number", "status", "approval_status")
    found = emails.join(players, collated(emails.lookup_email) == collated(players.email))
    return found.join(_open_balance(t), "player_id", "left").select(
        "lookup_email", "player_id", "first_name", "last_name", "email", "contact_number", "status",
        "approval_status", zero_if_null("open").alias("unpaid_balance"),
    )


_DP = "(SELECT DISTINCT * FROM payments)"
_DB = "(SELECT DISTINCT * FROM billings)"
_DR = "(SELECT DISTINCT * FROM reservations)"

NEXT_BOOKING_SQL = f"""
SELECT player_id, reservation_id, reservation_date, start_time, end_time, court_number, sport_type FROM (
  SELECT r.player_id, r.id AS reservation_id, r.reservation_date, r.start_time, r.end_time,
         c.court_number, c.sport_type,
         row_number() OVER (PARTITION BY r.player_id ORDER BY r.reservation_date, r.start_time, r.id) AS rn
  FROM {_DR} r JOIN courts c ON c.id = r.court_id
  WHERE r.status = 'confirmed' AND r.reservation_date >= DATE '2024-06-15')
WHERE rn = 1
"""

PLAYER_KPIS_SQL = f"""
WITH nb AS ({NEXT_BOOKING_SQL})
SELECT u.id AS player_id,
  CAST((SELECT count(*) FROM {_DR} r WHERE r.player_id = u.id AND r.status = 'confirmed'
        AND r.reservation_date >= DATE '2024-06-15') AS BIGINT) AS upcoming_bookings,
  CAST(coalesce((SELECT sum(balance) FROM {_DB} b WHERE b.player_id = u.id
        AND b.status NOT IN ('paid','cancelled')), 0) AS DECIMAL(20,2)) AS outstanding_balance,
  CAST(coalesce((SELECT sum(amount_paid) FROM {_DP} p WHERE p.player_id = u.id), 0) AS DECIMAL(20,2)) AS total_paid,
  nb.reservation_date AS next_date, nb.start_time AS next_start_time, nb.court_number AS next_court_number
FROM users u LEFT JOIN nb ON nb.player_id = u.id
WHERE u.role = 'player'
"""

PLAYER_RECENT_PAYMENTS_SQL = f"""
SELECT player_id, CAST(rk AS INTEGER) AS rank, payment_id, amount_paid, payment_date, payment_method,
       court_number, reservation_date FROM (
  SELECT p.player_id, p.id AS payment_id, p.amount_paid, p.payment_date, p.payment_method,
         c.court_number, r.reservation_date,
         row_number() OVER (PARTITION BY p.player_id ORDER BY p.payment_date DESC, p.id) AS rk
  FROM {_DP} p JOIN {_DB} b ON b.id = p.billing_id JOIN {_DR} r ON r.id = b.reservation_id
  JOIN courts c ON c.id = r.court_id)
WHERE rk <= 5
"""

TOP_PLAYERS_SQL = f"""
WITH r AS (SELECT * FROM {_DR} x WHERE status IN ('confirmed','completed')
           AND reservation_date >= DATE '2024-06-15' - INTERVAL 30 DAY),
agg AS (SELECT u.id AS player_id, u.first_name, u.last_name, u.email, count(*) AS total_bookings,
               sum(r.duration_hours) AS total_hours
        FROM r JOIN users u ON u.id = r.player_id AND u.role = 'player'
        GROUP BY ALL),
spent AS (SELECT player_id, sum(amount_paid) AS spent FROM {_DP} p
          WHERE payment_date >= CAST(DATE '2024-06-15' - INTERVAL 30 DAY AS TIMESTAMP) GROUP BY 1),
ranked AS (SELECT agg.*, coalesce(spent.spent, 0) AS s,
                  row_number() OVER (ORDER BY total_bookings DESC, agg.player_id) AS rk
           FROM agg LEFT JOIN spent USING (player_id))
SELECT CAST(rk AS INTEGER) AS rank, player_id, first_name, last_name, email,
       CAST(total_bookings AS BIGINT) AS total_bookings, CAST(total_hours AS DECIMAL(14,2)) AS total_hours,
       CAST(s * total_bookings AS DECIMAL(30,2)) AS total_spent, CAST(s AS DECIMAL(20,2)) AS total_spent_actual
FROM ranked WHERE rk <= 10
"""

TOP_SPENDERS_SQL = f"""
WITH s AS (SELECT u.id AS player_id, u.first_name, u.last_name, sum(p.amount_paid) AS spent, count(*) AS payments
           FROM {_DP} p JOIN users u ON u.id = p.player_id AND u.role = 'player'
           WHERE p.payment_date >= CAST(DATE '2024-06-15' - INTERVAL 6 MONTH AS TIMESTAMP)
           GROUP BY ALL),
r AS (SELECT *, row_number() OVER (ORDER BY spent DESC, player_id) AS rk FROM s)
SELECT CAST(rk AS INTEGER) AS rank, player_id, first_name, last_name, CAST(spent AS DECIMAL(20,2)) AS spent,
       CAST(payments AS BIGINT) AS payments
FROM r WHERE rk <= 10
"""

PLAYER_SUMMARY_SQL = f"""
WITH rc AS (SELECT player_id, count(*) AS n FROM {_DR} r GROUP BY 1),
ob AS (SELECT player_id, sum(balance) AS open FROM {_DB} b WHERE status IN ('unpaid','overdue') GROUP BY 1)
SELECT u.id AS player_id, u.first_name, u.last_name, u.email, u.status, u.approval_status, u.created_at,
       CAST(coalesce(rc.n, 0) AS BIGINT) AS total_reservations,
       CAST(coalesce(ob.open, 0) * greatest(coalesce(rc.n, 0), 1) AS DECIMAL(30,2)) AS unpaid_balance,
       CAST(coalesce(ob.open, 0) AS DECIMAL(20,2)) AS unpaid_balance_actual
FROM users u LEFT JOIN rc ON rc.player_id = u.id LEFT JOIN ob ON ob.player_id = u.id
WHERE u.role = 'player'
"""

PLAYER_BALANCE_SQL = f"""
WITH e AS (SELECT DISTINCT email AS lookup_email FROM user_changes WHERE email IS NOT NULL),
ob AS (SELECT player_id, sum(balance) AS open FROM {_DB} b WHERE status IN ('unpaid','overdue') GROUP BY 1)
SELECT e.lookup_email, u.id AS player_id, u.first_name, u.last_name, u.email, u.contact_number, u.status,
       u.approval_status, CAST(coalesce(ob.open, 0) AS DECIMAL(20,2)) AS unpaid_balance
FROM e JOIN users u ON u.role = 'player'
  AND strip_accents(lower(rtrim(e.lookup_email, ' '))) = strip_accents(lower(rtrim(u.email, ' ')))
LEFT JOIN ob ON ob.player_id = u.id
"""
