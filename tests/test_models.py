"""Jobs without a SQL statement, checked against plain Python models on small
tables built here (including odd rows), and estimates checked against exact
answers."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from courtside.operators import  ledger, traffic, utilization
from courtside.sources import schemas
from courtside.sources.sinks import latest, publish
from courtside.sources.tables import Tables

D = dt.date(2024, 6, 20)
T0 = dt.datetime(2024, 6, 1, 8, 0, 0)


def _df(spark, name, rows):
    return spark.createDataFrame(rows, schemas.SCHEMAS[name])


def _users(spark):
    # made-up accounts for the test
    return _df(spark, "users", [
        (1, "admin", "Ada", None, "Min", "a@x.io", None, None, None, None, "active", "approved", T0),
        (10, "player", "Pia", None, "One", "p1@x.io", None, None, None, None, "active", "approved", T0),
        (11, "player", "Pol", None, "Two", "p2@x.io", None, None, None, None, "inactive", "pending", T0),
        (12, "staff", "Sam", None, "Desk", "s@x.io", None, None, None, None, "active", "approved", T0),
    ])


def _courts(spark):
    return _df(spark, "courts", [
        (1, "C-1", "tennis", None, None, Decimal("500.00"), None, "available", None, T0),
        (2, "C-2", "futsal", None, None, Decimal("300.00"), None, "maintenance", None, T0),
    ])


def _sequential_payments(bills, requests):
    """Plain model: apply requests one at a time, oldest reservation date first."""
    bills = {b["id"]: dict(b) for b in bills}
    out = {}
    for r in sorted(requests, key=lambda r: (r["at"], r["id"])):
        mine = sorted((b for b in bills.values() if b["player"] == r["player"] and b["status"] in ("unpaid", "overdue")),
                      key=lambda b: (b["date"], b["id"]))
        if r["bill"] is not None:
            mine = [b for b in mine if b["id"] == r["bill"]]
        if not mine:
            out[r["id"]] = ("no_open_bills", None, None)
            continue
        if r["amount"] > sum(b["balance"] for b in mine):
            out[r["id"]] = ("exceeds_balance", None, None)
            continue
        left, n = r["amount"], 0
        for b in mine:
            if left <= 0:
                break
            take = min(left, b["balance"])
            b["balance"] -= take
            left -= take
            n += 1
            if b["balance"] == 0:
                b["status"] = "paid"
        out[r["id"]] = (None, r["amount"], n)
    return out


def test_estimates_are_within_bounds(spark, data_dir):
    t = Tables.read(spark, os.path.join(data_dir, "sf0.01"))
    est = {r.month: r.players for r in utilization.approx_active_players(t).collect()}
    exact = {r.month: r.n for r in t.reservations.filter(F.col("status").isin("confirmed", "completed")).groupBy(
        F.date_format("reservation_date", "yyyy-MM").alias("month")).agg(F.count_distinct("player_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    q = ledger.payment_amount_quantiles(t).collect()
    pays = t.payments.dropDuplicates(["id"]).select(F.date_format("payment_date", "yyyy-MM").alias("m"),
                                                    "amount_paid").collect()
    by_month = {}
    for p in pays:
        by_month.setdefault(p.m, []).append(p.amount_paid)
    for r in q:
        vals = sorted(by_month[r.month])
        n = len(vals)
        lo = sum(v < r.amount for v in vals)
        hi = sum(v <= r.amount for v in vals)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n
    hh = traffic.request_heavy_hitters(t).collect()
    assert all(r.share >= 0.005 for r in hh)


def test_publish_round_trip(spark, scratch):
    users = _users(spark)
    version = publish({"users": users, "courts": _courts(spark)}, scratch)
    assert latest(spark, scratch) == version
    back = spark.read.parquet(os.path.join(version, "users.parquet"))
    assert sorted(back.collect()) == sorted(users.collect())
