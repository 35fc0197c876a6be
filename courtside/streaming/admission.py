"""Booking requests admitted as they arrive, with cancellations freeing slots.

Bookings and cancel requests are one sequence of events.  Rows can arrive up to
``LATENESS`` after later ones, so a batch judges only events older than that in
both tables and holds the others back for the next one; while one of the tables
is silent, the other waits for it.  The rules are those of the batch jobs.  Each
batch writes to folders named after its number and reads only those of earlier
batches, so one that is run again after a failure writes the same rows, and
readers count them once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.parse import parse_id
from courtside.operators.admission import booked, judge_bookings, outcomes, with_freed
from courtside.operators.availability import holding_slots
from courtside.sources.schemas import SCHEMAS
from courtside.sources.shared import saved
from courtside.sources.tables import Tables
from courtside.streaming.common import run_folder, stored_batches, stream_table

LATENESS = dt.timedelta(hours=2)

_BOOKING, _CANCEL = SCHEMAS["booking_requests"].simpleString(), SCHEMAS["entity_actions"].simpleString()
_STORED = {
    "held": f"request_id bigint, requested_at timestamp_ntz, booking {_BOOKING}, cancel {_CANCEL}",
    "outcomes": "request_id bigint, accepted boolean, reason string, reservation_id bigint, amount_due decimal(10,2)",
    "seen": "request_id bigint, requested_at timestamp_ntz, is_booking boolean",
    "cancelled": "id bigint",
    "reservations": SCHEMAS["reservations"],
    "billings": SCHEMAS["billings"],
}


def stored(spark: SparkSession, folder: str, name: str, before: int | None = None) -> DataFrame:
    return stored_batches(spark, f"{folder}/{name}", _STORED[name], before)


def events(spark: SparkSession, location: str, max_files: int | None = None) -> DataFrame:
    """Both request tables as one stream; each row has either a ``booking`` or a ``cancel``."""
    bookings = stream_table(spark, location, "booking_requests", max_files)
    cancels = stream_table(spark, location, "entity_actions", max_files).filter("entity = 'reservation' and action = 'cancel'")
    return bookings.select("request_id", "requested_at", F.struct("*").alias("booking"), F.lit(None).cast(_CANCEL).alias("cancel")).unionByName(
        cancels.select("request_id", "requested_at", F.lit(None).cast(_BOOKING).alias("booking"), F.struct("*").alias("cancel")))


def tables_after(t: Tables, folder: str, before: int | None = None) -> Tables:
    """The tables with what earlier batches booked and cancelled."""
    gone = stored(t.spark, folder, "cancelled", before).select("id").distinct().withColumn("_gone", F.lit(True))

    def now(name: str, reservation: str) -> DataFrame:
        rows = getattr(t, name).unionByName(stored(t.spark, folder, name, before).drop("batch")).dropDuplicates(["id"])
        rows = rows.join(gone.withColumnRenamed("id", reservation), reservation, "left")
        return rows.withColumn("status", F.when(F.col("_gone"), F.lit("cancelled")).otherwise(F.col("status"))).select(*getattr(t, name).columns)

    return t.replace(reservations=now("reservations", "id"), billings=now("billings", "reservation_id"))


def _judged(now: Tables, rows: DataFrame, last_id: int) -> tuple[DataFrame, DataFrame]:
    """The judged bookings among ``rows``, and the ids of stored reservations that its cancel requests end."""
    cancels = rows.filter("cancel is not null").select("cancel.*").withColumn("target", parse_id("target_id"))
    judged = judge_bookings(now, rows.filter("booking is not null").select("booking.*"), cancels, last_id)
    ended = with_freed(holding_slots(now, cols=("player_id",)), cancels).filter("freed_at is not null")
    return judged, ended.select(F.col("res_id").alias("id"))


def _last_ids(t: Tables) -> tuple[int, int]:
    """The largest ids before the first run: new ones are these plus the request id, whichever batch a request is in."""
    return tuple(df.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0] for df in (t.reservations, t.billings))


def _writer(t: Tables, folder: str) -> Callable[[DataFrame, int], None]:
    last_reservation, last_bill = _last_ids(t)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = t.spark
        is_booking = F.col("booking").isNotNull()
        held = stored(spark, folder, "held", batch_id).filter(F.col("batch") == batch_id - 1).drop("batch")
        rows = saved(held.unionByName(batch).withColumn("is_booking", is_booking).dropDuplicates(["is_booking", "request_id"]))
        first, *last = rows.agg(F.min("requested_at"), *[F.max(F.when(kind, F.col("requested_at"))) for kind in (is_booking, ~is_booking)]).first()
        wall_clock = lambda moment: F.lit(str(moment or dt.datetime(1970, 1, 1))).cast("timestamp_ntz")
        ripe = F.col("requested_at") < wall_clock(min(last) - LATENESS if all(last) else None)
        # a copy has the time of its original, so older requests need not be looked through
        seen = stored(spark, folder, "seen", batch_id).filter(F.col("requested_at") >= wall_clock(first))
        due = rows.filter(ripe).join(seen, ["is_booking", "request_id"], "left_anti")
        judged, ended = _judged(tables_after(t, folder, batch_id), due, last_reservation)
        judged = saved(judged)
        res_id, bill_id = F.lit(last_reservation) + F.col("request_id"), F.lit(last_bill) + F.col("request_id")
        reservations, bills = booked(judged, res_id, bill_id)
        tables = {
            "reservations": reservations,
            "billings": bills,
            "cancelled": ended,
            "outcomes": outcomes(judged, res_id),
            "seen": due.select("request_id", "requested_at", "is_booking"),
            "held": rows.filter(~ripe).drop("is_booking"),
        }
        for name, df in tables.items():
            df.write.mode("append").parquet(f"{folder}/{name}/batch={batch_id}")
    return write


def current_outcomes(t: Tables, folder: str) -> DataFrame:
    """One outcome per booking request so far.  Events still held back are judged as if none came before them any more."""
    spark, last_reservation = t.spark, _last_ids(t)[0]
    done = stored(spark, folder, "outcomes").dropDuplicates(["request_id"]).drop("batch")
    held = stored(spark, folder, "held")
    newest = held.agg(F.max("batch")).first()[0]
    waiting = held.filter(F.col("batch") == newest).drop("batch").withColumn("is_booking", F.col("booking").isNotNull())
    waiting = waiting.dropDuplicates(["is_booking", "request_id"]).join(stored(spark, folder, "seen"), ["is_booking", "request_id"], "left_anti")
    judged, _ = _judged(tables_after(t, folder), waiting, last_reservation)
    return done.unionByName(outcomes(judged, F.lit(last_reservation) + F.col("request_id")))


def stream_admission(spark: SparkSession, location: str, checkpoint: str | None = None, max_files: int | None = None,
                     tables: Tables | None = None) -> DataFrame:
    """Admit the booking requests that have arrived at ``location`` since the last run under ``checkpoint``.

    ``tables`` holds users, courts, reservations and bills as they were before the first run; they are read from
    ``location`` if not given.
    """
    t = tables or Tables.read(spark, location)
    folder = run_folder(spark, checkpoint, "stream_admission")
    query = (
        events(spark, location, max_files).writeStream.foreachBatch(_writer(t, folder))
        .option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return current_outcomes(t, folder)
