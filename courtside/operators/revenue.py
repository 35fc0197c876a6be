"""Revenue reports over payment rows.

A payment row is the part of one payment applied to one bill, so a payment split
over two bills counts as two transactions.  Look-backs start at midnight of the
as-of date minus the period's months and have no upper bound.  Identical copies
of rows count once.  Payments on cancelled bills stay in revenue.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.money import zero_if_null
from courtside.functions.periods import payments_since
from courtside.functions.text import collated
from courtside.settings import DEFAULT_AS_OF
from courtside.sources.shared import saved
from courtside.sources.tables import Tables, unique_table


_REPORT_COLUMNS = ["payment_date", "payment_method", "amount_paid"]


def counted_payments(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, period: str | None = None) -> DataFrame:
    """Payment rows in the look-back, one per payment id.

    The rows are hashed on ``billing_id`` (see ``unique_rows``), the key of the
    join to bills, and every revenue section reads this same exchange.
    """
    p = t.payments.filter(F.col("payment_date") >= payments_since(as_of, period))
    p = unique_table(t.replace(payments=p), "payments", _REPORT_COLUMNS, cluster_by="billing_id")
    return p.withColumn("rows", F.lit(1).cast("bigint"))


def _by_month(p: DataFrame) -> DataFrame:
    return (
        p.groupBy(F.date_format("payment_date", "yyyy-MM").alias("month"))
        .agg(
            F.min("payment_date").alias("_first"),
            F.sum("amount_paid").alias("total"),
            F.sum("rows").alias("transaction_count"),
        )
        .select(
            "month",
            F.date_format("_first", "MMM yyyy").alias("label"),
            F.col("total").cast("decimal(20,2)"),
            "transaction_count",
        )
    )


def _by_sport(t: Tables, p: DataFrame) -> DataFrame:
    per_bill = p.groupBy("billing_id").agg(F.sum("amount_paid").alias("amount"))
    bills = unique_table(t, "billings", ["reservation_id"])
    res = unique_table(t, "reservations", ["court_id"])
    courts = unique_table(t, "courts", ["sport_type"])
    return (
        per_bill.join(bills, per_bill.billing_id == bills.id)
        .groupBy("reservation_id")
        .agg(F.sum("amount").alias("amount"))
        .join(res, F.col("reservation_id") == res.id)
        .groupBy("court_id")
        .agg(F.sum("amount").alias("amount"))
        .join(courts, F.col("court_id") == courts.id)
        .groupBy("sport_type")
        .agg(F.sum("amount").cast("decimal(20,2)").alias("total"))
    )


def _by_method(p: DataFrame) -> DataFrame:
    return (
        p.groupBy(collated("payment_method").alias("_method"))
        .agg(
            F.min("payment_method").alias("payment_method"),
            F.sum("amount_paid").cast("decimal(20,2)").alias("total"),
            F.sum("rows").alias("count"),
        )
        .drop("_method")
    )


def _total(p: DataFrame) -> DataFrame:
    return p.agg(
        zero_if_null(F.sum("amount_paid")).alias("total"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("transactions"),
    )


def revenue_by_month(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, period: str | None = None) -> DataFrame:
    """Total and payment-row count per calendar month of payment date."""
    return _by_month(counted_payments(t, as_of, period))


def revenue_by_sport(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, period: str | None = None) -> DataFrame:
    """Total per court sport, reached through bill, reservation and court.

    Payments are summed per bill before the joins, so each join carries at most
    one row per bill, reservation or court.
    """
    return _by_sport(t, counted_payments(t, as_of, period))


def revenue_by_method(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, period: str | None = None) -> DataFrame:
    """Total and row count per payment method; free-text methods are grouped
    ignoring case, accents and trailing spaces, labelled by their smallest text."""
    return _by_method(counted_payments(t, as_of, period))


def revenue_total(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, period: str | None = None) -> DataFrame:
    """One row: total of counted payments (0.00 when none) and their count."""
    return _total(counted_payments(t, as_of, period))


def revenue_report(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, period: str | None = None) -> DataFrame:
    """All revenue sections as one long table (section, item, label, total, transactions).

    Payments are read once, added up per bill, month and method, and written;
    every section adds up those sums.
    """
    p = saved(
        counted_payments(t, as_of, period).groupBy("billing_id", F.trunc("payment_date", "month").alias("_month"), "payment_method")
        .agg(F.min("payment_date").alias("payment_date"), F.sum("amount_paid").alias("amount_paid"), F.sum("rows").alias("rows"))
    )
    month = _by_month(p).select(
        F.lit("month").alias("section"), F.col("month").alias("item"), "label", "total",
        F.col("transaction_count").alias("transactions"),
    )
    sport = _by_sport(t, p).select(
        F.lit("sport").alias("section"), F.col("sport_type").alias("item"),
        F.lit(None).cast("string").alias("label"), "total",
        F.lit(None).cast("bigint").alias("transactions"),
    )
    method = _by_method(p).select(
        F.lit("method").alias("section"), F.col("payment_method").alias("item"),
        F.lit(None).cast("string").alias("label"), "total", F.col("count").alias("transactions"),
    )
    total = _total(p).select(
        F.lit("total").alias("section"), F.lit("all").alias("item"),
        F.lit(None).cast("string").alias("label"), "total", "transactions",
    )
    return month.unionByName(sport).unionByName(method).unionByName(total)


_SINCE = "CAST(DATE '2024-06-15' - INTERVAL 6 MONTH AS TIMESTAMP)"
_PAYMENTS = f"(SELECT DISTINCT * FROM payments WHERE payment_date >= {_SINCE})"

REVENUE_BY_MONTH_SQL = f"""
SELECT strftime(payment_date, '%Y-%m') AS month,
       strftime(min(payment_date), '%b %Y') AS label,
       CAST(sum(amount_paid) AS DECIMAL(20,2)) AS total,
       CAST(count(*) AS BIGINT) AS transaction_count
FROM {_PAYMENTS} p GROUP BY 1
"""

REVENUE_BY_SPORT_SQL = f"""
SELECT c.sport_type, CAST(sum(p.amount_paid) AS DECIMAL(20,2)) AS total
FROM {_PAYMENTS} p
JOIN (SELECT DISTINCT id, reservation_id FROM billings) b ON p.billing_id = b.id
JOIN (SELECT DISTINCT id, court_id FROM reservations) r ON b.reservation_id = r.id
JOIN (SELECT DISTINCT id, sport_type FROM courts) c ON r.court_id = c.id
GROUP BY c.sport_type
"""

REVENUE_BY_METHOD_SQL = f"""
SELECT min(payment_method) AS payment_method,
       CAST(sum(amount_paid) AS DECIMAL(20,2)) AS total,
       CAST(count(*) AS BIGINT) AS count
FROM {_PAYMENTS} p
GROUP BY strip_accents(lower(rtrim(payment_method, ' ')))
"""

REVENUE_TOTAL_SQL = f"""
SELECT CAST(coalesce(sum(amount_paid), 0) AS DECIMAL(20,2)) AS total,
       CAST(count(*) AS BIGINT) AS transactions
FROM {_PAYMENTS} p
"""

REVENUE_REPORT_SQL = f"""
SELECT 'month' AS section, month AS item, label, total, transaction_count AS transactions
FROM ({REVENUE_BY_MONTH_SQL})
UNION ALL
SELECT 'sport', sport_type, NULL, total, NULL FROM ({REVENUE_BY_SPORT_SQL})
UNION ALL
SELECT 'method', payment_method, NULL, total, count FROM ({REVENUE_BY_METHOD_SQL})
UNION ALL
SELECT 'total', 'all', NULL, total, transactions FROM ({REVENUE_TOTAL_SQL})
"""
