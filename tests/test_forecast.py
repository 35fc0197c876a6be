import datetime as dt

import numpy as np
import pytest

from courtside.operators.trends import demand_forecast
from courtside.sources.tables import Tables

TODAY = dt.date(2024, 6, 15)


def test_forecast_is_the_least_squares_fit(spark, data_dir):
    t = Tables.read(spark, f"{data_dir}/odd")
    sport = {c.id: c.sport_type for c in t.courts.collect()}
    used, booked = {}, {}
    for r in t.reservations.dropDuplicates(["id"]).collect():
        for of, statuses in ((used, ("confirmed", "completed")), (booked, ("pending", "confirmed"))):
            if r.status in statuses and r.court_id in sport:
                key = sport[r.court_id], r.reservation_date
                of[key] = of.get(key, 0) + r.duration_hours
    terms = lambda day: [*(float(day.weekday() == k) for k in range(7)), (day - TODAY).days]
    past = [TODAY - dt.timedelta(days=i) for i in range(1, 183)]
    got = demand_forecast(t).collect()
    assert {(r.sport_type, r.forecast_date) for r in got} == {(s, TODAY + dt.timedelta(days=i)) for s in sport.values() for i in range(28)}
    for r in got:
        fit = np.linalg.lstsq(np.array([terms(d) for d in past]), np.array([float(used.get((r.sport_type, d), 0)) for d in past]), rcond=None)[0]
        expected = float(fit @ terms(r.forecast_date))
        assert r.forecast_hours == pytest.approx(expected if expected >= 0.01 else 0, abs=1e-8)
        assert r.booked_hours == booked.get((r.sport_type, r.forecast_date), 0)
