"""Publishing changed tables together.

A bulk change touches several tables; readers must never see some of them
changed and others not.  ``publish`` writes what changed under a new version
folder and only then the version's manifest, which names the folder of every
part of every table.  The large tables are kept by month: only months with a
changed row are written, all others stay where they were.  ``latest`` finds the
newest version with a manifest and ``read_version`` reads it as a full set of
tables.  Earlier versions are never removed.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.sources.schemas import MONTHS, SCHEMAS
from courtside.sources.tables import Part, Tables, in_months, month_of

_MANIFEST = "version string, name string, month string, folder string, has_rows boolean"


def changed_months(stored: DataFrame, date: str, touched: Sequence[DataFrame]) -> list[str]:
    """The months of rows that were added (given whole) or altered or removed (given by ``id``)."""
    rows = [df if date in df.columns else stored.join(df.select("id"), "id", "left_semi") for df in touched]
    found = reduce(DataFrame.union, [df.select(month_of(date)) for df in rows])
    return sorted(r.month for r in found.distinct().collect())  # one row a month


def _write_months(df: DataFrame, date: str, path: str) -> list[str]:
    """Write ``df`` by month, in files of a good size, and return the months that have rows."""
    rows = df.select("*", month_of(date)).hint("rebalance", "month")
    rows.write.partitionBy("month").parquet(path)
    written = df.sparkSession.read.schema(rows.schema).parquet(path)
    return [r.month for r in written.select("month").distinct().collect()]


def publish(tables: dict[str, DataFrame], location: str, on: Tables | None = None,
            touched: dict[str, list[DataFrame]] | None = None) -> str:
    """Write ``tables`` as a new version under ``location``.

    ``on`` are the tables that they were made from.  For a table kept by month, ``touched`` may give the rows that
    differ from those: new rows as they are, others by their ``id``.  Without it all months are written.
    """
    version = f"{location.rstrip('/')}/v{time.time_ns():020d}"
    parts = {name: on.parts(name) for name in SCHEMAS} if on else {}
    for name, df in tables.items():
        path, date = f"{version}/{name}.parquet", MONTHS.get(name)
        if not date:
            df.write.parquet(path)
            parts[name] = [Part(version)]
        elif parts.get(name) and touched and name in touched:
            months = changed_months(getattr(on, name), date, touched[name])
            if months:
                written = _write_months(df.filter(in_months(df, date, months)), date, path)
                parts[name] = [p for p in parts[name] if p.month not in months] + [Part(version, m, m in written) for m in months]
        else:
            parts[name] = [Part(version, month) for month in _write_months(df, date, path)] or [Part(version, "", False)]
    spark = next(iter(tables.values())).sparkSession
    rows = [(version, name, p.month, p.folder, p.has_rows) for name, of in parts.items() for p in of]
    spark.createDataFrame(rows, _MANIFEST).coalesce(1).write.json(f"{version}/manifest")
    return version


def latest(spark: SparkSession, location: str) -> str | None:
    """The newest published version under ``location``, on any storage that Spark reads."""
    try:
        found = spark.read.schema(_MANIFEST).json(f"{location.rstrip('/')}/v*/manifest")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return found.agg(F.max("version")).first()[0]


def read_version(spark: SparkSession, version: str) -> Tables:
    parts: dict[str, list[Part]] = {}
    for r in spark.read.schema(_MANIFEST).json(f"{version}/manifest").collect():  # one row a table and month
        parts.setdefault(r.name, []).append(Part(r.folder, r.month, r.has_rows))
    return Tables(spark, parts=parts)
