"""Revenue, utilization and dashboard jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import dashboards, ledger, players, revenue, statements, trends, utilization
from courtside.plans.published import published
from courtside.plans.report import report
from courtside.sources.shared import shared_folder
from courtside.sources.tables import Tables

revenue_by_month = report(revenue.revenue_by_month)
revenue_by_sport = report(revenue.revenue_by_sport)
revenue_by_method = report(revenue.revenue_by_method)
revenue_total = report(revenue.revenue_total)


def revenue_report(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Publish the revenue report and return it."""
    t = Tables.read(spark, location)
    return published({"revenue_report": revenue.revenue_report(t)}, "revenue_report", t, output)


def player_statements(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Write the statements of all players by month, under ``output`` or else in the shared folder, and return them."""
    rows = statements.player_statements(Tables.read(spark, location))
    path = f"{output or shared_folder(spark)}/player_statements/{uuid.uuid4().hex}"
    rows.hint("rebalance", "month").write.partitionBy("month").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


player_retention = report(trends.player_retention)
booking_funnel = report(trends.booking_funnel)
demand_forecast = report(trends.demand_forecast)
court_utilization = report(utilization.court_utilization)
sport_utilization = report(utilization.sport_utilization)
peak_hours = report(utilization.peak_hours)
daily_utilization = report(utilization.daily_utilization)
peak_heatmap = report(utilization.peak_heatmap)
booking_trends = report(utilization.booking_trends)
courts_by_sport = report(utilization.courts_by_sport)
approx_active_players = report(utilization.approx_active_players)
next_booking = report(players.next_booking)
player_kpis = report(players.player_kpis)
player_recent_payments = report(players.player_recent_payments)
top_players = report(players.top_players)
top_spenders = report(players.top_spenders)
player_summary = report(players.player_summary)
player_balance = report(players.player_balance)
admin_kpis = report(dashboards.admin_kpis)
staff_kpis = report(dashboards.staff_kpis)
courts_in_use = report(dashboards.courts_in_use)
recent_activity = report(dashboards.recent_activity)
court_transactions = report(ledger.court_transactions)
reconcile_balances = report(ledger.reconcile_balances)
unbilled_reservations = report(ledger.unbilled_reservations)
reservation_tabs = report(ledger.reservation_tabs)
payment_amount_quantiles = report(ledger.payment_amount_quantiles)
