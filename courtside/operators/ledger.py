"""Ledger reports over bills and payments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.money import zero_if_null
from courtside.functions.periods import slot_timestamp, wall_clock
from courtside.operators.common import linked_payments, running_total
from courtside.settings import DEFAULT_AS_OF
from courtside.sources.tables import Tables, unique_table


def court_transactions(t: Tables) -> DataFrame:
    """Every payment for bookings on each court, numbered in (payment_date, id)
    order with a running total.  Numbering runs per court and payment day, so a
    busy court is spread over one task per day, then days are offset."""
    p = linked_payments(t, ["player_id", "amount_paid", "payment_date", "payment_type"], with_court=[],
                        with_reservation=[])
    out = running_total(p, "court_id", ["payment_date", "payment_id"], "amount_paid",
                        chunk=F.to_date("payment_date"))
    return out.select("court_id", "seq", "payment_id", "payment_date", "player_id", "amount_paid", "payment_type",
                      "reservation_id", "running_total")


def paid_per_bill(t: Tables) -> DataFrame:
    return unique_table(t, "payments", ["amount_paid"], cluster_by="billing_id").groupBy("billing_id").agg(
        F.sum("amount_paid").alias("paid"))


def reconcile_balances(t: Tables) -> DataFrame:
    """Bills whose stored balance is not amount due minus their payments (the
    down payment is itself a payment row, so it is not subtracted again)."""
    b = unique_table(t, "billings", ["status", "amount_due", "balance"]).withColumnRenamed("id", "billing_id")
    paid = zero_if_null(F.col("paid"))
    expected = (F.col("amount_due") - paid).cast("decimal(21,2)")
    return (
        b.join(paid_per_bill(t), "billing_id", "left")
        .select("billing_id", "status", "amount_due", paid.alias("paid"), "balance", expected.alias("expected"))
        .filter(F.col("balance") != F.col("expected"))
        .withColumn("difference", (F.col("balance") - F.col("expected")).cast("decimal(22,2)"))
    )


def unbilled_reservations(t: Tables) -> DataFrame:
    """Reservations of any status that no bill points to."""
    r = unique_table(t, "reservations", ["player_id", "court_id", "reservation_date", "status"])
    billed = t.billings.select(F.col("reservation_id").alias("id"))
    return r.join(billed, "id", "left_anti").select(
        F.col("id").alias("reservation_id"), "player_id", "court_id", "reservation_date", "status")


def reservation_tabs(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Class each reservation as upcoming, past or cancelled, with its bills' balance."""
    r = unique_table(t, "reservations", ["player_id", "status", "reservation_date", "end_time"])
    bal = unique_table(t, "billings", ["balance"], cluster_by="reservation_id").groupBy("reservation_id").agg(
        F.sum("balance").cast("decimal(20,2)").alias("balance"))
    tab = (
        F.when(F.col("status") == "cancelled", "cancelled")
        .when(slot_timestamp("reservation_date", "end_time") > wall_clock(as_of), "upcoming")
        .otherwise("past")
    )
    return r.withColumnRenamed("id", "reservation_id").join(bal, "reservation_id", "left").select(
        "reservation_id", "player_id", "status", tab.alias("tab"), "balance")


def payment_amount_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile payment per month.

    ``percentile_approx`` keeps a bounded summary per month whose rank error is
    at most 1/accuracy of the month's rows, and merges summaries map-side.
    """
    qs = [0.5, 0.9, 0.99]
    p = unique_table(t, "payments", ["payment_date", "amount_paid"])
    per_month = p.groupBy(F.date_format("payment_date", "yyyy-MM").alias("month")).agg(
        F.percentile_approx("amount_paid", qs, accuracy).alias("amounts"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("amounts").alias("amount"))
    return per_month.select("month", F.explode(pairs).alias("x")).select(
        "month", F.col("x.q").cast("double").alias("q"), F.col("x.amount").cast("decimal(10,2)").alias("amount"))


_DP = "(SELECT DISTINCT * FROM payments)"
_DB = "(SELECT DISTINCT * FROM billings)"
_DR = "(SELECT DISTINCT * FROM reservations)"

COURT_TRANSACTIONS_SQL = f"""
SELECT r.court_id,
       CAST(row_number() OVER w AS BIGINT) AS seq, p.id AS payment_id, p.payment_date, p.player_id,
       p.amount_paid, p.payment_type, r.id AS reservation_id,
       CAST(sum(p.amount_paid) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS running_total
FROM {_DP} p JOIN {_DB} b ON b.id = p.billing_id JOIN {_DR} r ON r.id = b.reservation_id
JOIN courts c ON c.id = r.court_id
WINDOW w AS (PARTITION BY r.court_id ORDER BY p.payment_date, p.id)
"""

RECONCILE_BALANCES_SQL = f"""
WITH paid AS (SELECT billing_id, sum(amount_paid) AS paid FROM {_DP} p GROUP BY 1)
SELECT * FROM (
  SELECT b.id AS billing_id, b.status, b.amount_due, CAST(coalesce(paid.paid, 0) AS DECIMAL(20,2)) AS paid,
         b.balance, CAST(b.amount_due - coalesce(paid.paid, 0) AS DECIMAL(21,2)) AS expected,
         CAST(b.balance - (b.amount_due - coalesce(paid.paid, 0)) AS DECIMAL(22,2)) AS difference
  FROM {_DB} b LEFT JOIN paid ON paid.billing_id = b.id)
WHERE difference <> 0
"""

UNBILLED_RESERVATIONS_SQL = f"""
SELECT id AS reservation_id, player_id, court_id, reservation_date, status
FROM {_DR} r WHERE NOT EXISTS (SELECT 1 FROM billings b WHERE b.reservation_id = r.id)
"""

RESERVATION_TABS_SQL = f"""
SELECT r.id AS reservation_id, r.player_id, r.status,
       CASE WHEN r.status = 'cancelled' THEN 'cancelled'
            WHEN CAST(r.reservation_date AS TIMESTAMP) + r.end_time * INTERVAL 1 SECOND > TIMESTAMP '2024-06-15 12:00:00'
            THEN 'upcoming' ELSE 'past' END AS tab,
       (SELECT CAST(sum(balance) AS DECIMAL(20,2)) FROM {_DB} b WHERE b.reservation_id = r.id) AS balance
FROM {_DR} r
"""
