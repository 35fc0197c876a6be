"""Moving bookings to other courts of the same sport.

Courts of one sport are interchangeable, and a booking takes the first that is
free.  Which one that is depends on the bookings moved before it, but only on
those of the same sport and date: each such day is folded in order, all days side
by side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.periods import slot_timestamp, wall_clock
from courtside.operators.accounts import set_court_status
from courtside.operators.availability import double_bookings, holding_slots
from courtside.operators.changes import Change, stored_rows, with_replaced
from courtside.settings import DEFAULT_AS_OF
from courtside.sources.shared import saved
from courtside.sources.tables import Tables

_COURT, _TAKEN, _ASKS = range(3)
_SLOT = ["res_start", "res_end"]


def _overlap(slots: list[tuple[int, int]], start: int, end: int) -> bool:
    return any(s < end and e > start for s, e in slots)


def _first_free_courts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of a sport and date: its courts by id, the slots taken there, then the bookings that ask for a court.

    Slots only fill up, so for each slot the search goes on at the court where it ended last.
    """
    day = None
    for pdf in batches:
        out = []
        for r in pdf.itertuples(index=False):
            if (r.sport_type, r.reservation_date) != day:
                day, courts, taken, since = (r.sport_type, r.reservation_date), [], {}, {}
            slot = (r.res_start, r.res_end)
            if r.kind == _COURT:
                courts.append(r.court_id)
                taken[r.court_id] = []
            elif r.kind == _TAKEN:
                taken[r.court_id].append(slot)
            else:
                at = since.get(slot, 0)
                while at < len(courts) and _overlap(taken[courts[at]], *slot):
                    at += 1
                since[slot] = at
                if at < len(courts):
                    taken[courts[at]].append(slot)
                    out.append((r.res_id, courts[at]))
        yield pd.DataFrame(out, columns=["res_id", "new_court_id"])


def free_courts(bookings: DataFrame, courts: DataFrame, taken: DataFrame) -> DataFrame:
    """(res_id, new_court_id) for each of ``bookings`` that finds a free court of its ``sport_type``.

    They ask in order of (turn, created_at, res_id).  ``courts`` are those that can be booked, ``taken`` the slots that
    stay where they are.
    """
    days = bookings.select("sport_type", "reservation_date").distinct()
    open_ = courts.filter("status = 'available'").select(F.col("id").alias("court_id"), "sport_type").join(days, "sport_type")
    none = F.lit(0)
    row = lambda kind, court=none, turn=none, made=F.lit(None), booking=none, slot=(none, none): [
        "sport_type", "reservation_date", F.lit(kind).alias("kind"), turn.alias("turn"), made.cast("timestamp_ntz").alias("created_at"),
        booking.cast("bigint").alias("res_id"), court.cast("bigint").alias("court_id"), *[x.alias(name) for x, name in zip(slot, _SLOT)]]
    slot = tuple(map(F.col, _SLOT))
    rows = open_.select(*row(_COURT, F.col("court_id"))).unionByName(
        taken.join(open_, ["court_id", "reservation_date"]).select(*row(_TAKEN, F.col("court_id"), slot=slot))).unionByName(
        bookings.select(*row(_ASKS, turn=F.col("turn"), made=F.col("created_at"), booking=F.col("res_id"), slot=slot)))
    by_day = ["sport_type", "reservation_date"]
    return rows.repartition(*by_day).sortWithinPartitions(*by_day, "kind", "turn", "created_at", "res_id", "court_id").mapInPandas(
        _first_free_courts, "res_id bigint, new_court_id bigint")


def _begins_after(as_of: dt.datetime) -> Column:
    return slot_timestamp("reservation_date", "res_start") > wall_clock(as_of)


def rebook_displaced(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> Change:
    """Apply the requested court closures, then move upcoming bookings off courts that are out of service.

    Each goes to the free court of its sport with the smallest id, first come first served; ``new_court_id`` is null
    where none is free and the booking stays.  Time, status and bills stay as they are.
    """
    courts = saved(set_court_status(t).tables["courts"])
    upcoming = t.replace(reservations=t.reservations.filter(F.col("reservation_date") >= F.lit(as_of.date())))
    slots = saved(holding_slots(upcoming, cols=("created_at",)))
    closed = courts.filter("status != 'available'").select(F.col("id").alias("court_id"), "sport_type")
    displaced = slots.filter(_begins_after(as_of)).join(closed, "court_id").withColumn("turn", F.lit(0))
    out = saved(displaced.join(free_courts(displaced, courts, slots.drop("created_at")), "res_id", "left").select(
        F.col("res_id").alias("reservation_id"), F.col("court_id").alias("old_court_id"), "new_court_id"))
    moved = out.filter("new_court_id is not null").select(F.col("reservation_id").alias("id"), F.col("new_court_id").alias("court_id"))
    return Change(out, {"courts": courts, "reservations": with_replaced(stored_rows(t, "reservations"), "id", moved, ["court_id"])},
                  {"reservations": [moved]})


def _keep_in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of the overlapping bookings of a court and date, those that have to go, each with the first kept one in its way."""
    day = None
    for pdf in batches:
        out = []
        for r in pdf.itertuples(index=False):
            if (r.court_id, r.reservation_date) != day:
                day, kept = (r.court_id, r.reservation_date), []
            blocker = next((k for k, *slot in kept if _overlap([slot], r.res_start, r.res_end)), None)
            if r.turn == 0 or blocker is None:
                kept.append((r.res_id, r.res_start, r.res_end))
            else:
                out.append((r.res_id, blocker))
        yield pd.DataFrame(out, columns=["res_id", "blocked_by"])


def resolve_double_bookings(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> Change:
    """Leave no two upcoming bookings of a court that overlap.

    Bookings that have begun stay, then confirmed ones go before pending ones, and earlier made before later.  One that
    overlaps a booking kept before it moves to the free court of its sport with the smallest id; where none is free
    (``new_court_id`` is null), it is cancelled with its bills.
    """
    upcoming = t.replace(reservations=t.reservations.filter(F.col("reservation_date") >= F.lit(as_of.date())))
    turn = F.when(~_begins_after(as_of), 0).when(F.col("status") == "confirmed", 1).otherwise(2)
    slots = saved(holding_slots(upcoming, cols=("status", "created_at")).withColumn("turn", turn).drop("status"))
    double = double_bookings(upcoming).select(F.explode(F.array("first_id", "second_id")).alias("res_id")).distinct()
    by_day = ["court_id", "reservation_date"]
    gone = saved(slots.join(double, "res_id").select(*by_day, "turn", "created_at", "res_id", *_SLOT).repartition(*by_day)
                 .sortWithinPartitions(*by_day, "turn", "created_at", "res_id").mapInPandas(_keep_in_order, "res_id bigint, blocked_by bigint"))
    sports = t.courts.select(F.col("id").alias("court_id"), "sport_type")
    displaced = saved(slots.join(gone, "res_id").join(sports, "court_id", "left"))
    kept = slots.join(gone, "res_id", "left_anti").select(*by_day, *_SLOT)
    found = free_courts(displaced.filter("sport_type is not null"), t.courts, kept)
    out = saved(displaced.join(found, "res_id", "left").select(
        F.col("res_id").alias("reservation_id"), "blocked_by", F.col("court_id").alias("old_court_id"), "new_court_id"))

    cancelled = F.col("new_court_id").isNull()
    changed = out.join(t.reservations.select(F.col("id").alias("reservation_id"), "status").distinct(), "reservation_id").select(
        F.col("reservation_id").alias("id"), F.coalesce("new_court_id", "old_court_id").alias("court_id"),
        F.when(cancelled, "cancelled").otherwise(F.col("status")).alias("status"))
    bills = t.billings.join(out.filter(cancelled), "reservation_id", "left_semi").select("id", F.lit("cancelled").alias("status")).distinct()
    return Change(out, {
        "reservations": with_replaced(stored_rows(t, "reservations"), "id", changed, ["court_id", "status"]),
        "billings": with_replaced(stored_rows(t, "billings"), "id", bills, ["status"]),
    }, {"reservations": [changed], "billings": [bills]})
