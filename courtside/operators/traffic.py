"""API traffic jobs over the request log: quota breaches and heavy hitters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.periods import slot_timestamp
from courtside.sources.tables import Tables


@dataclass(frozen=True)
class QuotaRule:
    name: str
    path: str
    exact: bool
    window_seconds: int
    limit: int


# The request quotas: at most `limit` requests per client in each clock-aligned window.
QUOTA_RULES = (
    QuotaRule("general", "/api", False, 15 * 60, 200),
    QuotaRule("login", "/api/auth/login", True, 15 * 60, 15),
    QuotaRule("reservations", "/api/reservations", False, 60, 10),
)


def normalized_path(c: str = "path") -> Column:
    """Path without its query string, lower case, without one trailing slash."""
    p = F.lower(F.split(F.col(c), r"\?", 2).getItem(0))
    return F.when(p.endswith("/") & (F.length(p) > 1), F.substring(p, F.lit(1), F.length(p) - 1)).otherwise(p)


def window_start(ts: str, seconds: int) -> Column:
    """Start of the clock-aligned window of ``seconds`` holding ``ts`` (windows
    divide each day from midnight)."""
    sod = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return slot_timestamp(F.to_date(ts), F.floor(sod / seconds) * seconds)


def rule_hits(log: DataFrame, rules=QUOTA_RULES) -> DataFrame:
    """One row per (log row, rule it falls under) with the rule's window start."""
    p = F.col("_path")
    hits = []
    for r in rules:
        cond = (p == r.path) if r.exact else ((p == r.path) | p.startswith(r.path + "/"))
        hits.append(F.when(cond, F.struct(
            F.lit(r.name).alias("rule"), window_start("ts", r.window_seconds).alias("window_start"),
            F.lit(r.limit).alias("limit"))))
    return (
        log.select("log_id", "client_ip", "ts", normalized_path().alias("_path"))
        .select("log_id", "client_ip", F.explode(F.array_compact(F.array(*hits))).alias("h"))
        .select("log_id", "client_ip", "h.rule", "h.window_start", "h.limit")
    )


def window_counts(log: DataFrame, rules=QUOTA_RULES) -> DataFrame:
    """Requests per client, rule and window.

    Log ids are unique, so rows are counted without a distinct aggregate and
    partial counts are combined map-side; a hot client costs no more than a
    quiet one.
    """
    counts = rule_hits(log, rules).groupBy("client_ip", "rule", "window_start", "limit").agg(F.count("*").alias("requests"))
    return counts.withColumn("window_start", F.col("window_start").cast("timestamp_ntz"))


def over_limit(counts: DataFrame) -> DataFrame:
    return counts.filter(F.col("requests") > F.col("limit")).select(
        "client_ip", "rule", "window_start", "requests", (F.col("requests") - F.col("limit")).cast("bigint").alias("over"))


def quota_breaches(t: Tables, rules=QUOTA_RULES) -> DataFrame:
    """Client, rule and window whose request count exceeds the rule's limit."""
    return over_limit(window_counts(t.request_log, rules))


def request_heavy_hitters(t: Tables, threshold: float = 0.01) -> DataFrame:
    """Per day, clients sending at least ``threshold`` of the day's requests.

    Counts per (day, client) are combined map-side, so the shares are exact; the
    state is one counter per active client and day.
    """
    log = t.request_log.select(F.to_date("ts").alias("day"), "client_ip")
    per_client = log.groupBy("day", "client_ip").agg(F.count("*").alias("n"))
    per_day = per_client.groupBy("day").agg(F.sum("n").alias("total"))
    return per_client.join(per_day, "day").select(
        "day", "client_ip", (F.col("n") / F.col("total")).cast("double").alias("share")).filter(
        F.col("share") >= threshold)


QUOTA_BREACHES_SQL = """
WITH l AS (SELECT DISTINCT log_id, client_ip, ts,
             CASE WHEN lower(split_part(path, '?', 1)) LIKE '%/' AND length(split_part(path, '?', 1)) > 1
                  THEN left(lower(split_part(path, '?', 1)), -1) ELSE lower(split_part(path, '?', 1)) END AS p
           FROM request_log),
h AS (
  SELECT log_id, client_ip, 'general' AS rule, time_bucket(INTERVAL 15 MINUTE, ts) AS w, 200 AS lim FROM l
    WHERE p = '/api' OR p LIKE '/api/%'
  UNION ALL
  SELECT log_id, client_ip, 'login', time_bucket(INTERVAL 15 MINUTE, ts), 15 FROM l WHERE p = '/api/auth/login'
  UNION ALL
  SELECT log_id, client_ip, 'reservations', time_bucket(INTERVAL 1 MINUTE, ts), 10 FROM l
    WHERE p = '/api/reservations' OR p LIKE '/api/reservations/%')
SELECT client_ip, rule, CAST(w AS TIMESTAMP) AS window_start, CAST(count(DISTINCT log_id) AS BIGINT) AS requests,
       CAST(count(DISTINCT log_id) - lim AS BIGINT) AS over
FROM h GROUP BY client_ip, rule, w, lim HAVING count(DISTINCT log_id) > lim
"""
