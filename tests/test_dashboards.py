"""The composite reports hold what the single reports say."""

import datetime as dt

import pytest

from courtside.operators import dashboards, listings, players, revenue, utilization
from courtside.plans import dashboards as composite
from courtside.settings import DEFAULT_AS_OF
from courtside.sources.tables import Tables


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return Tables.read(spark, f"{data_dir}/odd")


@pytest.mark.parametrize("as_of", [DEFAULT_AS_OF, dt.datetime(2031, 1, 1)])
def test_staff_see_their_figures_on_every_day(t, as_of):
    rows = composite.staff_dashboard_of(t, as_of).collect()
    kpis = dashboards.staff_kpis(t, as_of).first()
    first = [r for r in rows if r.section == "kpi"]
    assert [tuple(r[c] for c in kpis.__fields__) for r in first] == [tuple(kpis)]
    sheet = listings.day_sheet(t, as_of)
    of_sheet = [tuple(r[c] for c in sheet.columns) for r in rows if r.section == "reservation"]
    assert sorted(of_sheet, key=str) == sorted(map(tuple, sheet.collect()), key=str)
    assert bool(of_sheet) == (as_of == DEFAULT_AS_OF)


def test_admin_dashboard(t):
    rows = composite.admin_dashboard_of(t).collect()
    kpis = dashboards.admin_kpis(t).first()
    assert {r.label: r.amount if r["count"] is None else r["count"] for r in rows if r.section == "kpi"} == {
        name: kpis[name] for name in ("total_collections", "registered_users", "utilization_pct", "pending_approvals")}
    months = revenue.revenue_by_month(t, DEFAULT_AS_OF, "6months").collect()
    assert sorted((r.amount, r["count"]) for r in rows if r.section == "revenue") == sorted((m.total, m.transaction_count) for m in months)
    recent = dashboards.recent_activity(t).collect()
    assert {(r.rank, r.amount) for r in rows if r.section == "recent"} == {(r["rank"], r.amount_paid) for r in recent}


def test_utilization_report(t):
    rows = composite.utilization_report_of(t).collect()
    of = lambda section: sorted((r.item, r.bookings) for r in rows if r.section == section)
    assert of("court") == sorted((r.court_number, r.total_bookings) for r in utilization.court_utilization(t).collect())
    assert of("sport") == sorted((r.sport_type, r.total_bookings) for r in utilization.sport_utilization(t).collect())
    assert of("hour") == sorted((str(r.hour), r.booking_count) for r in utilization.peak_hours(t).collect())
    assert of("top_player") == sorted((r.email, r.total_bookings) for r in players.top_players(t).collect())


def test_player_dashboard(t):
    rows = {r.player_id: r for r in composite.player_dashboard_of(t).collect()}
    kpis = players.player_kpis(t).collect()
    assert len(rows) == len(kpis) and all(tuple(rows[k.player_id])[:-1] == tuple(k) for k in kpis)
    recent = [(r.player_id, r["rank"], r.payment_id) for r in players.player_recent_payments(t).collect() if r.player_id in rows]
    assert sorted((i, p["rank"], p.payment_id) for i, r in rows.items() for p in r.recent_payments or []) == sorted(recent)
