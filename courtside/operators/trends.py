"""How demand develops: players who return, visitors who book, and hours to expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.common import HOLDING
from courtside.operators.traffic import normalized_path
from courtside.operators.utilization import HOURS_SUM, USED
from courtside.settings import DEFAULT_AS_OF
from courtside.sources.tables import Tables, unique_table


def player_retention(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """For the players who first played in a month, how many of them played again in each later month."""
    played = t.reservations.filter(F.col("status").isin(*USED) & (F.col("reservation_date") <= F.lit(as_of.date())))
    active = played.select("player_id", F.trunc("reservation_date", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("player_id"))  # a player has one row a month
    seen = active.withColumn("first", first).groupBy("first", "month").agg(F.count("*").alias("players"))
    months = F.explode(F.sequence("first", F.lit(as_of.date().replace(day=1)), F.expr("interval 1 month"))).alias("month")
    sizes = seen.filter("first = month").select("first", F.col("players").alias("cohort_size"), months)
    return sizes.join(seen, ["first", "month"], "left").select(
        F.date_format("first", "yyyy-MM").alias("cohort"), F.months_between("month", "first").cast("int").alias("months_since"),
        "cohort_size", F.coalesce("players", F.lit(0)).alias("players"))


def booking_funnel(t: Tables) -> DataFrame:
    """Per day, the visitors (addresses) who browse courts, then check a slot, then book one."""
    log = t.request_log.select(F.to_date("ts").alias("day"), "client_ip", F.struct("ts", "log_id").alias("at"), "method", "status_code", normalized_path().alias("path"))
    path, visitor = F.col("path"), ["day", "client_ip"]
    step = (
        F.when((F.col("method") == "GET") & ((path == "/api/courts") | path.startswith("/api/courts/")), "browse")
        .when(path == "/api/reservations/check-availability", "check")
        .when((F.col("method") == "POST") & (path == "/api/reservations"), "book")
    )
    steps = log.filter("status_code < 400").select(*visitor, "at", step.alias("step")).filter("step is not null")
    first = steps.filter("step = 'browse'").groupBy(*visitor).agg(F.min("at").alias("browse"))
    for name, before in (("check", "browse"), ("book", "check")):
        later = steps.filter(F.col("step") == name).join(first.select(*visitor, before), visitor).filter(F.col("at") > F.col(before))
        first = first.join(later.groupBy(*visitor).agg(F.min("at").alias(name)), visitor, "left")
    taken = first.groupBy("day").agg(F.count("browse").alias("browsed"), F.count("check").alias("checked"), F.count("book").alias("booked"))
    days = log.select(*visitor).distinct().groupBy("day").agg(F.count("*").alias("visitors"))
    return days.join(taken, "day", "left").fillna(0, ["browsed", "checked", "booked"])


def demand_forecast(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, history: int = 182, ahead: int = 28) -> DataFrame:
    """Booked hours to expect per sport and day, beside those booked already.

    A least-squares line with a constant for each weekday is fitted to the days of the ``history``: its slope comes from
    how hours and days deviate from their weekday's means.
    """
    today = F.lit(as_of.date())
    rows = t.reservations.filter(F.col("reservation_date").between(F.date_sub(today, history), F.date_add(today, ahead - 1)))
    rows = unique_table(t.replace(reservations=rows), "reservations", ["court_id", "reservation_date", "duration_hours", "status"])
    hours = lambda name, statuses: F.sum(F.when(F.col("status").isin(*statuses), F.col("duration_hours"))).cast(HOURS_SUM).alias(name)
    booked = rows.join(t.courts.select(F.col("id").alias("court_id"), "sport_type"), "court_id").groupBy(
        "sport_type", F.col("reservation_date").alias("day")).agg(hours("used", USED), hours("booked_hours", HOLDING))
    calendar = F.explode(F.sequence(F.date_sub(today, history), F.date_add(today, ahead - 1))).alias("day")
    days = t.courts.select("sport_type").distinct().select("sport_type", calendar).join(booked, ["sport_type", "day"], "left")

    past = F.col("day") < today
    x = F.date_diff("day", today).cast("double")
    y = F.coalesce("used", F.lit(0)).cast("double")
    weekday = Window.partitionBy("sport_type", F.dayofweek("day"))
    days = days.select("*", x.alias("x"), y.alias("y"), F.avg(F.when(past, x)).over(weekday).alias("mean_x"), F.avg(F.when(past, y)).over(weekday).alias("mean_y"))
    off = F.col("x") - F.col("mean_x")
    total = lambda c: F.sum(F.when(past, c)).over(Window.partitionBy("sport_type"))
    fit = F.col("mean_y") + total(off * (F.col("y") - F.col("mean_y"))) / total(off * off) * off
    return days.select("sport_type", F.col("day").alias("forecast_date"), F.when(fit < 0.01, 0.0).otherwise(fit).alias("forecast_hours"),
                       F.coalesce("booked_hours", F.lit(0)).cast(HOURS_SUM).alias("booked_hours")).filter(F.col("forecast_date") >= today)


PLAYER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT player_id, date_trunc('month', reservation_date) AS m FROM reservations
           WHERE status IN ('confirmed','completed') AND reservation_date <= DATE '2024-06-15'),
c AS (SELECT player_id, min(m) AS c FROM a GROUP BY 1),
g AS (SELECT c, count(*) AS n, unnest(generate_series(c::TIMESTAMP, TIMESTAMP '2024-06-01', INTERVAL 1 MONTH)) AS m FROM c GROUP BY c)
SELECT strftime(g.c, '%Y-%m') AS cohort, CAST(date_diff('month', g.c, g.m) AS INT) AS months_since, n AS cohort_size,
       (SELECT count(*) FROM a JOIN c USING (player_id) WHERE c.c = g.c AND a.m = g.m) AS players FROM g
"""

BOOKING_FUNNEL_SQL = """
WITH l AS (SELECT *, CAST(ts AS DATE) AS day, (ts, log_id) AS moment, regexp_replace(lower(split_part(path, '?', 1)), '(.)/$', '\\1') AS p FROM request_log),
b AS (SELECT day, client_ip, min(moment) AS moment FROM l WHERE status_code < 400 AND method = 'GET' AND (p = '/api/courts' OR p LIKE '/api/courts/%') GROUP BY ALL),
c AS (SELECT l.day, l.client_ip, min(l.moment) AS moment FROM l JOIN b USING (day, client_ip)
      WHERE status_code < 400 AND p = '/api/reservations/check-availability' AND l.moment > b.moment GROUP BY ALL),
k AS (SELECT DISTINCT l.day, l.client_ip FROM l JOIN c USING (day, client_ip)
      WHERE status_code < 400 AND method = 'POST' AND p = '/api/reservations' AND l.moment > c.moment)
SELECT day, count(DISTINCT client_ip) AS visitors, (SELECT count(*) FROM b WHERE b.day = l.day) AS browsed,
       (SELECT count(*) FROM c WHERE c.day = l.day) AS checked, (SELECT count(*) FROM k WHERE k.day = l.day) AS booked
FROM l GROUP BY day
"""
