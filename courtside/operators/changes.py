"""Shared pieces of the bulk-change jobs.

A bulk change takes a table of requests and returns one outcome row per
distinct request plus the changed tables.  Requests apply in order of
(requested_at, request_id); a refusal is an outcome with a reason, and the
first failing check wins.  Most checks that depend on earlier requests only
need "the first eligible request per target", which is an aggregate (``min``
of the order), so no job collects a target's requests into one task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.parse import parse_id
from courtside.sources.schemas import MONTHS
from courtside.sources.tables import Tables

ORDER = ["requested_at", "request_id"]


@dataclass
class Change:
    """Outcome per request, and the tables as they stand after the change.

    ``touched`` tells which rows of the large tables differ, so that only their months are written: new rows as they
    are, altered and removed ones by their ``id``.
    """

    outcomes: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    touched: dict[str, list[DataFrame]] = field(default_factory=dict)


def order_key() -> Column:
    return F.struct(*[F.col(c) for c in ORDER])


def actions(t: Tables, entity: str, *names: str) -> DataFrame:
    """entity_actions rows for one entity and action set, one per request id,
    with the parsed target id."""
    a = t.entity_actions.filter((F.col("entity") == entity) & F.col("action").isin(*names))
    return a.dropDuplicates(["request_id"]).withColumn("target", parse_id("target_id"))


def first_eligible(df: DataFrame, key: str, eligible: Column, name: str = "_first") -> DataFrame:
    """Add ``name``: the order key of the first eligible request per ``key``."""
    firsts = df.filter(eligible).groupBy(key).agg(F.min(order_key()).alias(name))
    return df.join(firsts, key, "left")


def stored_rows(t: Tables, name: str) -> DataFrame:
    """Each row of a table once.  Copies agree in the column that tells the month, so a filter on it reaches the scan."""
    return getattr(t, name).repartition("id").dropDuplicates(["id", MONTHS[name]])


def reason_chain(*checks: tuple[Column, str]) -> Column:
    """The reason of the first check that fails (condition true), else null."""
    out = None
    for cond, reason in checks:
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def with_replaced(base: DataFrame, key: str, changed: DataFrame, cols: list[str]) -> DataFrame:
    """``base`` with ``cols`` replaced by the values in ``changed`` (keyed on
    ``key``) where a row of ``changed`` exists."""
    c = changed.select(F.col(key), *[F.col(x).alias(f"_new_{x}") for x in cols], F.lit(True).alias("_hit"))
    out = base.join(c, key, "left")
    for x in cols:
        out = out.withColumn(x, F.when(F.col("_hit"), F.col(f"_new_{x}")).otherwise(F.col(x)))
    return out.drop("_hit", *[f"_new_{x}" for x in cols]).select(*base.columns)


def next_ids(existing: DataFrame, requests: DataFrame, key: str = "request_id") -> Column:
    """New ids above every existing one: max(existing id) + (request id - smallest
    request id + 1).  Both are scalar aggregates, so numbering needs no global
    sort, stays the same when a batch is re-run, and never collides."""
    base = existing.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    first = requests.agg(F.min(key)).scalar()
    return base + F.col(key) - first + 1
