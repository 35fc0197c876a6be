"""Quota breaches flagged continuously from the request log.

Requests are counted per client, rule and window in Spark's state store.  Rows can
arrive up to ``LATENESS`` after later ones; once that has passed for a window, the
watermark closes it: a breach is written, once, and its count leaves the state.
A batch costs what its own rows cost, however long the stream has run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.periods import wall_clock
from courtside.operators.traffic import QUOTA_RULES, over_limit, rule_hits
from courtside.streaming.common import run_folder, stream_table

LATENESS = dt.timedelta(minutes=10)
_LONGEST = dt.timedelta(seconds=max(rule.window_seconds for rule in QUOTA_RULES))
_EPOCH = dt.datetime(1970, 1, 1)
_BREACHES = "client_ip string, rule string, window_start timestamp_ntz, requests bigint, over bigint"


def _flagged(counts: DataFrame) -> DataFrame:
    """The breaches among ``counts``, with the start of their windows on the facility's clock again."""
    start = F.timestamp_add("SECOND", F.unix_seconds("window_start"), wall_clock(_EPOCH))
    return over_limit(counts).withColumn("window_start", start)


def window_counts(log: DataFrame) -> DataFrame:
    """Requests per client, rule and window of a stream.

    The newest window may have begun up to the longest window before the newest row, so the watermark, which goes by
    the starts of windows, stays behind by that much more than ``LATENESS``; a window is closed when its longest
    possible end is that old.
    """
    delay = LATENESS + _LONGEST
    # a watermark needs points in time; counted from the epoch, those of a wall clock don't depend on the time zone
    start = F.timestamp_seconds(F.timestamp_diff("SECOND", wall_clock(_EPOCH), F.col("window_start")))
    return rule_hits(log).withColumn("window_start", start).withWatermark("window_start", f"{int(delay.total_seconds())} seconds").groupBy(
        "client_ip", "rule", "limit", "window_start").agg(F.count("*").alias("requests"))


def closed_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """The breaches written so far, of windows that can no longer change."""
    return spark.read.schema(_BREACHES).parquet(f"{folder}/breaches")


def open_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Breaches in windows that are still open, from the counts in the state store."""
    counts = spark.read.format("statestore").load(f"{folder}/progress").select("key.*", F.col("value.count").alias("requests"))
    return _flagged(counts)


def stream_quota_breaches(spark: SparkSession, location: str, checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Take in the log rows that have arrived since the last run under ``checkpoint`` and return the breaches."""
    folder = run_folder(spark, checkpoint, "stream_quota")
    breaches = _flagged(window_counts(stream_table(spark, location, "request_log", max_files)))
    query = (
        breaches.writeStream.format("parquet")
        .option("path", f"{folder}/breaches").option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return closed_breaches(spark, folder).unionByName(open_breaches(spark, folder))
