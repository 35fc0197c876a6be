"""Composite reports: the utilization report and the three dashboards.

Each is one DataFrame assembled from the report operators, so one job produces
the whole screen.  Long-format tables carry a ``section`` column naming the part
each row belongs to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators import dashboards, listings, players, revenue, utilization
from courtside.settings import DEFAULT_AS_OF
from courtside.plans.report import report
from courtside.sources.tables import Tables


def utilization_report_of(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, period: str | None = None) -> DataFrame:
    """Hours and bookings per available court and per sport, bookings per
    starting hour and the top ten players, as (section, item, rank, hours, bookings)."""
    def part(df, section, item, hours, bookings, rank=None):
        return df.select(F.lit(section).alias("section"), F.col(item).cast("string").alias("item"),
                         (F.col(rank) if rank else F.lit(None)).cast("int").alias("rank"),
                         (F.col(hours) if hours else F.lit(None)).cast("decimal(14,2)").alias("hours"),
                         F.col(bookings).cast("bigint").alias("bookings"))
    return (
        part(utilization.court_utilization(t, as_of, period), "court", "court_number", "booked_hours", "total_bookings")
        .unionByName(part(utilization.sport_utilization(t, as_of, period), "sport", "sport_type", "booked_hours",
                          "total_bookings"))
        .unionByName(part(utilization.peak_hours(t, as_of, period), "hour", "hour", None, "booking_count"))
        .unionByName(part(players.top_players(t, as_of, period), "top_player", "email", "total_hours",
                          "total_bookings", "rank"))
    )


def admin_dashboard_of(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Headline KPIs, the six-month revenue chart (short month labels) and the
    five latest payments, as (section, rank, label, amount, count)."""
    k = dashboards.admin_kpis(t, as_of)
    def kpi(name, amount, count):
        return F.struct(F.lit(name).alias("label"), amount.cast("decimal(20,2)").alias("amount"),
                        count.cast("bigint").alias("count"))

    none = F.lit(None)
    kpis = k.select(F.explode(F.array(
        kpi("total_collections", F.col("total_collections"), none),
        kpi("registered_users", none, F.col("registered_users")),
        kpi("utilization_pct", none, F.col("utilization_pct")),
        kpi("pending_approvals", none, F.col("pending_approvals")),
    )).alias("x")).select(F.lit("kpi").alias("section"), F.lit(None).cast("int").alias("rank"), "x.*")
    chart = revenue.revenue_by_month(t, as_of, "6months").select(
        F.lit("revenue").alias("section"), F.lit(None).cast("int").alias("rank"),
        F.date_format(F.to_date(F.concat("month", F.lit("-01"))), "MMM").alias("label"),
        F.col("total").alias("amount"), F.col("transaction_count").alias("count"))
    recent = dashboards.recent_activity(t).select(
        F.lit("recent").alias("section"), "rank", F.concat_ws(" ", "first_name", "last_name").alias("label"),
        F.col("amount_paid").cast("decimal(20,2)").alias("amount"), F.lit(None).cast("bigint").alias("count"))
    return kpis.unionByName(chart).unionByName(recent)


def staff_dashboard_of(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """A row with today's front-desk KPIs (section kpi), and today's reservations (section reservation)."""
    kpis = dashboards.staff_kpis(t, as_of).select(F.lit("kpi").alias("section"), "*")
    sheet = listings.day_sheet(t, as_of).select(F.lit("reservation").alias("section"), "*")
    return kpis.unionByName(sheet, allowMissingColumns=True)


def player_dashboard_of(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every player's KPIs and next booking, with their five latest payments
    as an array (at most five elements per player)."""
    kpis = players.player_kpis(t, as_of)
    recent = players.player_recent_payments(t).groupBy("player_id").agg(F.array_sort(F.collect_list(F.struct(
        "rank", "payment_id", "amount_paid", "payment_date", "payment_method", "court_number",
        "reservation_date"))).alias("recent_payments"))
    return kpis.join(recent, "player_id", "left")


utilization_report = report(utilization_report_of)
admin_dashboard = report(admin_dashboard_of)
staff_dashboard = report(staff_dashboard_of)
player_dashboard = report(player_dashboard_of)
