"""Listings: reservations, bills and payments joined to their players and courts,
court and user searches, id lookups and per-caller visibility."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.parse import parse_id
from courtside.functions.text import term_matches
from courtside.operators.common import linked_payments
from courtside.operators.paging import numbered, pages_of, paginate
from courtside.settings import DEFAULT_AS_OF
from courtside.sources.tables import Tables, unique_table

RESERVATION_LIST_COLUMNS = [
    "reservation_id", "billing_id", "player_id", "court_id", "reservation_date", "start_time", "end_time",
    "status", "first_name", "last_name", "email", "court_number", "sport_type", "hourly_rate", "amount_due",
    "balance", "billing_status",
]


def reservation_list(t: Tables, player_id: int | None = None, court_id: int | None = None,
                     status: str | None = None, date_from: dt.date | None = None,
                     date_to: dt.date | None = None, reservations: DataFrame | None = None) -> DataFrame:
    """Reservations with player, court and each of their bills (one row per bill,
    or one row with null bill columns).  Filters are optional and combined with
    AND; they are applied to the reservations before any join, so they reach the
    parquet scan."""
    r = t.reservations if reservations is None else reservations
    for col, val in (("player_id", player_id), ("court_id", court_id), ("status", status)):
        if val is not None:
            r = r.filter(F.col(col) == val)
    if date_from is not None:
        r = r.filter(F.col("reservation_date") >= F.lit(date_from))
    if date_to is not None:
        r = r.filter(F.col("reservation_date") <= F.lit(date_to))
    r = unique_table(t.replace(reservations=r), "reservations",
                     ["player_id", "court_id", "reservation_date", "start_time", "end_time", "status"])
    users = t.users.select(F.col("id").alias("player_id"), "first_name", "last_name", "email")
    courts = t.courts.select(F.col("id").alias("court_id"), "court_number", "sport_type", "hourly_rate")
    bills = unique_table(t, "billings", ["amount_due", "balance", "status"], cluster_by="reservation_id").select(
        F.col("id").alias("billing_id"), "reservation_id", "amount_due", "balance",
        F.col("status").alias("billing_status"))
    return (
        r.withColumnRenamed("id", "reservation_id")
        .join(users, "player_id")
        .join(courts, "court_id")
        .join(bills, "reservation_id", "left")
        .select(*RESERVATION_LIST_COLUMNS)
    )


def pending_queue(t: Tables) -> DataFrame:
    """Pending reservations of any date awaiting approval."""
    return reservation_list(t, status="pending")


def day_sheet(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Today's reservations of every status, for the front desk."""
    return reservation_list(t, date_from=as_of.date(), date_to=as_of.date())


def paginate_listing(t: Tables, page: int = 1, limit: int = 10) -> DataFrame:
    """A page of the unfiltered reservation list, newest slot first."""
    rows = reservation_list(t)
    order = [F.col("reservation_date").desc(), F.col("start_time").desc(), F.col("reservation_id").asc(),
             F.col("billing_id").asc_nulls_first()]
    return paginate(rows, order, page, limit).select(
        "position", "reservation_id", "billing_id", "reservation_date", "start_time", "status", "total",
        "total_pages")


def billing_list(t: Tables, status: str | None = None, term: str | None = None, more: Sequence[str] = ()) -> DataFrame:
    """Bills with player, reservation slot and status, and court; ``more`` names further columns of the bills."""
    b = t.billings if status is None else t.billings.filter(F.col("status") == status)
    b = unique_table(t.replace(billings=b), "billings",
                     ["player_id", "reservation_id", "amount_due", "downpayment", "balance", "due_date", "status", *more])
    users = t.users.select(F.col("id").alias("player_id"), "first_name", "last_name")
    res = unique_table(t, "reservations", ["court_id", "reservation_date", "start_time", "end_time", "status"]).select(
        F.col("id").alias("reservation_id"), "court_id", "reservation_date", "start_time", "end_time",
        F.col("status").alias("reservation_status"))
    courts = t.courts.select(F.col("id").alias("court_id"), "court_number")
    out = (
        b.withColumnRenamed("id", "billing_id").join(users, "player_id").join(res, "reservation_id")
        .join(courts, "court_id")
    )
    cond = term_matches(term, "first_name", "last_name", "court_number")
    if cond is not None:
        out = out.filter(cond)
    return out.select("billing_id", "player_id", "first_name", "last_name", "reservation_id", "reservation_date",
                      "start_time", "end_time", "reservation_status", "court_number", "amount_due", "downpayment",
                      "balance", "due_date", "status", *more)


def payment_ledger(t: Tables, term: str | None = None) -> DataFrame:
    """Every payment with player, amount due, slot, court and receiving staff."""
    p = linked_payments(
        t, ["player_id", "amount_paid", "payment_type", "payment_date", "payment_method", "reference_number",
            "received_by_staff_id"],
        with_reservation=["reservation_date", "start_time"], with_bill=["amount_due"])
    users = t.users.select(F.col("id").alias("player_id"), "first_name", "last_name")
    staff = t.users.select(F.col("id").alias("received_by_staff_id"), F.col("first_name").alias("staff_first_name"),
                           F.col("last_name").alias("staff_last_name"))
    out = p.join(users, "player_id").join(staff, "received_by_staff_id", "left")
    cond = term_matches(term, "first_name", "last_name", "court_number", "reference_number")
    if cond is not None:
        out = out.filter(cond)
    return out.select("payment_id", "player_id", "first_name", "last_name", "amount_paid", "payment_type",
                      "payment_date", "payment_method", "reference_number", "amount_due", "reservation_date",
                      "start_time", "court_number", "staff_first_name", "staff_last_name")


def player_payments(t: Tables, players: DataFrame | None = None) -> DataFrame:
    """Full payment history of each requested player, with amount due, slot and court."""
    if players is None:
        players = t.payment_requests.select(parse_id("player_id").alias("player_id")).filter(
            F.col("player_id").isNotNull()).distinct()
    pays = t.payments.join(players, "player_id", "left_semi")
    p = linked_payments(
        t, ["player_id", "amount_paid", "payment_type", "payment_date", "payment_method"],
        with_reservation=["reservation_date", "start_time", "end_time"], with_bill=["amount_due"], payments=pays)
    return p.select("player_id", "payment_id", "amount_paid", "payment_type", "payment_date", "payment_method",
                    "amount_due", "reservation_date", "start_time", "end_time", "court_number")


COURT_COLUMNS = ["id", "court_number", "sport_type", "location", "size_sqm", "hourly_rate", "image", "status",
                 "description"]


def court_search(t: Tables, sport_type: str | None = None, status: str | None = None,
                 term: str | None = "hall") -> DataFrame:
    """Courts matching optional sport, status and a free-text term over number,
    location and description."""
    c = t.courts
    if sport_type:
        c = c.filter(F.col("sport_type") == sport_type)
    if status:
        c = c.filter(F.col("status") == status)
    cond = term_matches(term, "court_number", "location", "description")
    if cond is not None:
        c = c.filter(cond)
    return c.select(*COURT_COLUMNS, "created_at")


def public_courts(t: Tables) -> DataFrame:
    """Every court not closed (maintenance shown), without its creation time."""
    return t.courts.filter(~F.coalesce(F.col("status") == "closed", F.lit(False))).select(*COURT_COLUMNS)


def user_search(t: Tables, role: str | None = None, term: str | None = "ra") -> DataFrame:
    """Users matching an optional role and a term over names and email; no credentials."""
    u = t.users
    if role:
        u = u.filter(F.col("role") == role)
    cond = term_matches(term, "first_name", "last_name", "email")
    if cond is not None:
        u = u.filter(cond)
    return u.select("id", "role", "first_name", "middle_name", "last_name", "email", "contact_number", "status",
                    "approval_status", "created_at")


def lookup_by_id(t: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Resolve (entity, id) keys for courts and users, marking ids not found."""
    if keys is None:
        keys = t.entity_actions.filter(F.col("entity").isin("court", "user")).select(
            "entity", parse_id("target_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    courts = t.courts.select(F.lit("court").alias("entity"), "id", F.col("court_number").alias("label"), "status")
    users = t.users.select(F.lit("user").alias("entity"), "id",
                           F.concat_ws(" ", "first_name", "last_name").alias("label"), "status")
    found = courts.unionByName(users).withColumn("found", F.lit(True))
    return keys.join(found, ["entity", "id"], "left").select(
        "entity", "id", F.coalesce("found", F.lit(False)).alias("found"), "label", "status")


def scope_rows(t: Tables, callers: DataFrame | None = None) -> DataFrame:
    """Rows each caller may see: a player only their own, staff and admins all.

    Fact tables are counted once per player and once in total; callers then
    pick their own count or the total, so no caller is joined to fact rows.
    """
    if callers is None:
        callers = t.booking_requests.select("actor_id", "actor_role").distinct()
    counts = None
    totals = []
    for name in ("reservations", "billings", "payments"):
        u = unique_table(t, name, ["player_id"])
        per = u.groupBy("player_id").agg(F.count("*").alias(name))
        counts = per if counts is None else counts.join(per, "player_id", "full")
        totals.append(u.agg(F.count("*")).scalar().alias(f"all_{name}"))
    is_player = F.col("actor_role") == "player"
    out = callers.join(counts.withColumnRenamed("player_id", "actor_id"), "actor_id", "left")
    return out.select(
        "actor_id", "actor_role",
        *[F.when(is_player, F.coalesce(F.col(n), F.lit(0))).otherwise(tot).cast("bigint").alias(n)
          for n, tot in zip(("reservations", "billings", "payments"), totals)],
    )


def account_eligibility(t: Tables) -> DataFrame:
    """May each user sign in, and may they be booked for?"""
    active = F.col("status") == "active"
    approved = F.col("approval_status") == "approved"
    player = F.col("role") == "player"
    sign_in = active & (~player | approved)
    booked = player & active & approved
    return t.users.select(
        F.col("id").alias("user_id"), "role",
        F.coalesce(sign_in, F.lit(False)).alias("can_sign_in"),
        F.coalesce(booked, F.lit(False)).alias("can_be_booked"),
    )


def listing_pages(t: Tables, term: str | None = "el") -> DataFrame:
    """Every page of the court, user, bill, payment and player listings searched for ``term``, and of the public courts.

    One row per listed item: its place in the listing, and the page that shows it.
    """
    def listed(name: str, rows: DataFrame, item: str, limit: int, number: Column | None = None, newest: str | None = None) -> DataFrame:
        return rows.select(
            F.lit(name).alias("listing"), F.lit(limit).alias("_limit"), F.col(item).alias("item_id"),
            (F.lower(number) if number is not None else F.lit(None).cast("string")).alias("_number"),
            F.col(newest).alias("_at") if newest else F.lit(None).cast("timestamp_ntz").alias("_at"))

    listings = [
        listed("courts", court_search(t, term=term), "id", 8, number=F.col("court_number")),
        listed("public", public_courts(t), "id", 8, number=F.col("court_number")),
        listed("users", user_search(t, term=term), "id", 10, newest="created_at"),
        listed("players", user_search(t, role="player", term=term), "id", 10, newest="created_at"),
        listed("billings", billing_list(t, term=term, more=["created_at"]), "billing_id", 10, newest="created_at"),
        listed("payments", payment_ledger(t, term=term), "payment_id", 30, newest="payment_date"),
    ]
    rows = numbered(reduce(DataFrame.unionByName, listings), [F.asc("_number"), F.desc("_at"), F.asc("item_id")], "listing")
    return rows.select("listing", "position", pages_of(F.col("position"), F.col("_limit")).alias("page"), "item_id", "total",
                       pages_of(F.col("total"), F.col("_limit")).alias("total_pages"))


_DP = "(SELECT DISTINCT * FROM payments)"
_DB = "(SELECT DISTINCT * FROM billings)"
_DR = "(SELECT DISTINCT * FROM reservations)"

RESERVATION_LIST_SQL = f"""
SELECT r.id AS reservation_id, b.id AS billing_id, r.player_id, r.court_id, r.reservation_date, r.start_time,
       r.end_time, r.status, u.first_name, u.last_name, u.email, c.court_number, c.sport_type, c.hourly_rate,
       b.amount_due, b.balance, b.status AS billing_status
FROM {_DR} r JOIN users u ON u.id = r.player_id JOIN courts c ON c.id = r.court_id
LEFT JOIN {_DB} b ON b.reservation_id = r.id
"""

PENDING_QUEUE_SQL = f"SELECT * FROM ({RESERVATION_LIST_SQL}) WHERE status = 'pending'"

DAY_SHEET_SQL = f"SELECT * FROM ({RESERVATION_LIST_SQL}) WHERE reservation_date = DATE '2024-06-15'"

PAGINATE_LISTING_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY reservation_date DESC, start_time DESC, reservation_id,
                                 billing_id NULLS FIRST) AS BIGINT) AS position,
         reservation_id, billing_id, reservation_date, start_time, status,
         CAST(count(*) OVER () AS BIGINT) AS total, CAST(ceil(count(*) OVER () / 10) AS BIGINT) AS total_pages
  FROM ({RESERVATION_LIST_SQL}))
WHERE position BETWEEN 1 AND 10
"""

BILLING_LIST_SQL = f"""
SELECT b.id AS billing_id, b.player_id, u.first_name, u.last_name, b.reservation_id, r.reservation_date,
       r.start_time, r.end_time, r.status AS reservation_status, c.court_number, b.amount_due, b.downpayment,
       b.balance, b.due_date, b.status
FROM {_DB} b JOIN users u ON u.id = b.player_id JOIN {_DR} r ON r.id = b.reservation_id
JOIN courts c ON c.id = r.court_id
"""

PAYMENT_LEDGER_SQL = f"""
SELECT p.id AS payment_id, p.player_id, u.first_name, u.last_name, p.amount_paid, p.payment_type, p.payment_date,
       p.payment_method, p.reference_number, b.amount_due, r.reservation_date, r.start_time, c.court_number,
       s.first_name AS staff_first_name, s.last_name AS staff_last_name
FROM {_DP} p JOIN users u ON u.id = p.player_id JOIN {_DB} b ON b.id = p.billing_id
JOIN {_DR} r ON r.id = b.reservation_id JOIN courts c ON c.id = r.court_id
LEFT JOIN users s ON s.id = p.received_by_staff_id
"""

PLAYER_PAYMENTS_SQL = f"""
SELECT p.player_id, p.id AS payment_id, p.amount_paid, p.payment_type, p.payment_date, p.payment_method,
       b.amount_due, r.reservation_date, r.start_time, r.end_time, c.court_number
FROM {_DP} p JOIN {_DB} b ON b.id = p.billing_id JOIN {_DR} r ON r.id = b.reservation_id
JOIN courts c ON c.id = r.court_id
WHERE p.player_id IN (SELECT TRY_CAST(player_id AS BIGINT) FROM payment_requests
                      WHERE regexp_matches(player_id, '^[0-9]+$') AND TRY_CAST(player_id AS BIGINT) >= 1)
"""

_FOLD = "strip_accents(lower({}))"

COURT_SEARCH_SQL = f"""
SELECT * FROM courts
WHERE {_FOLD.format('court_number')} LIKE '%hall%' OR {_FOLD.format('location')} LIKE '%hall%'
   OR {_FOLD.format('description')} LIKE '%hall%'
"""

PUBLIC_COURTS_SQL = """
SELECT id, court_number, sport_type, location, size_sqm, hourly_rate, image, status, description
FROM courts WHERE status IS DISTINCT FROM 'closed'
"""

USER_SEARCH_SQL = f"""
SELECT id, role, first_name, middle_name, last_name, email, contact_number, status, approval_status, created_at
FROM users
WHERE {_FOLD.format('first_name')} LIKE '%ra%' OR {_FOLD.format('last_name')} LIKE '%ra%'
   OR {_FOLD.format('email')} LIKE '%ra%'
"""

LOOKUP_BY_ID_SQL = """
WITH k AS (SELECT DISTINCT entity, CAST(target_id AS BIGINT) AS id FROM entity_actions
           WHERE entity IN ('court','user') AND regexp_matches(target_id, '^[0-9]+$')
             AND TRY_CAST(target_id AS BIGINT) >= 1)
SELECT k.entity, k.id, (c.id IS NOT NULL OR u.id IS NOT NULL) AS found,
       CASE WHEN k.entity = 'court' THEN c.court_number ELSE u.first_name || ' ' || u.last_name END AS label,
       CASE WHEN k.entity = 'court' THEN c.status ELSE u.status END AS status
FROM k LEFT JOIN courts c ON k.entity = 'court' AND c.id = k.id
LEFT JOIN users u ON k.entity = 'user' AND u.id = k.id
"""

SCOPE_ROWS_SQL = f"""
WITH c AS (SELECT DISTINCT actor_id, actor_role FROM booking_requests)
SELECT c.actor_id, c.actor_role,
  CAST((SELECT count(*) FROM {_DR} r WHERE c.actor_role <> 'player' OR r.player_id = c.actor_id) AS BIGINT) AS reservations,
  CAST((SELECT count(*) FROM {_DB} b WHERE c.actor_role <> 'player' OR b.player_id = c.actor_id) AS BIGINT) AS billings,
  CAST((SELECT count(*) FROM {_DP} p WHERE c.actor_role <> 'player' OR p.player_id = c.actor_id) AS BIGINT) AS payments
FROM c
"""

ACCOUNT_ELIGIBILITY_SQL = """
SELECT id AS user_id, role,
  coalesce(status = 'active' AND (role <> 'player' OR approval_status = 'approved'), false) AS can_sign_in,
  coalesce(role = 'player' AND status = 'active' AND approval_status = 'approved', false) AS can_be_booked
FROM users
"""

_PAGES = {
    "courts": ("court_number location description", "SELECT *, id AS item, lower(court_number) AS number, NULL AS moment FROM courts", 8),
    "public": ("", "SELECT *, id AS item, lower(court_number) AS number, NULL AS moment FROM courts WHERE status <> 'closed'", 8),
    "users": ("first_name last_name email", "SELECT *, id AS item, NULL AS number, created_at AS moment FROM users", 10),
    "players": ("first_name last_name email", "SELECT *, id AS item, NULL AS number, created_at AS moment FROM users WHERE role = 'player'", 10),
    "billings": ("first_name last_name court_number", f"""
        SELECT l.*, l.billing_id AS item, NULL AS number, b.created_at AS moment
        FROM ({BILLING_LIST_SQL}) l JOIN {_DB} b ON b.id = l.billing_id""", 10),
    "payments": ("first_name last_name court_number reference_number", f"""
        SELECT *, payment_id AS item, NULL AS number, payment_date AS moment FROM ({PAYMENT_LEDGER_SQL})""", 30),
}

LISTING_PAGES_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS listing, position, CAST(ceil(position / {limit}) AS BIGINT) AS page, item AS item_id, total,
       CAST(ceil(total / {limit}) AS BIGINT) AS total_pages
FROM (SELECT item, count(*) OVER () AS total, row_number() OVER (ORDER BY number, moment DESC, item) AS position FROM ({rows})
      WHERE {" OR ".join(f"{_FOLD.format(c)} LIKE '%el%'" for c in searched.split()) or "true"})
""" for name, (searched, rows, limit) in _PAGES.items())
