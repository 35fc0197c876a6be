"""Typed, lazy access to a folder of booking tables.

``Tables.read(spark, location)`` scans ``location/<name>.<format>`` with the
declared schema the first time a table is used, so a job touches only the tables
it needs and Catalyst prunes their columns and pushes filters into the scan.
Tests build ``Tables`` directly from in-memory DataFrames.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.sources.schemas import KEYS, MONTHS, SCHEMAS


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    path = f"{location.rstrip('/')}/{name}.{fmt}" if fmt == "parquet" else f"{location.rstrip('/')}/{name}"
    reader = spark.read.schema(SCHEMAS[name])
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.format(fmt).load(path)


#: Stands for the month of rows without a date.
NO_MONTH = "none"


def month_of(date: str) -> Column:
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(NO_MONTH)).alias("month")


@dataclass(frozen=True)
class Part:
    """Where a month of a table is stored, or, without ``month``, all rows of months that have no part of their own."""

    folder: str
    month: str | None = None
    has_rows: bool = True


def in_months(df: DataFrame, date: str, months: Iterable[str]) -> Column:
    """Whether ``date`` lies in one of ``months`` (yyyy-MM, or NO_MONTH for null), as ranges that the scan can check."""
    def within(month: str) -> Column:
        if month == NO_MONTH:
            return F.col(date).isNull()
        first = dt.date.fromisoformat(f"{month}-01")
        edges = (F.lit(day).cast(df.schema[date].dataType) for day in (first, (first + dt.timedelta(days=31)).replace(day=1)))
        return F.col(date).isNotNull() & (F.col(date) >= next(edges)) & (F.col(date) < next(edges))
    return reduce(Column.__or__, map(within, months))


def read_parts(spark: SparkSession, name: str, parts: list[Part], fmt: str = "parquet") -> DataFrame:
    """A table from its parts.  Where some months were written anew, repeated rows of all others are dropped too."""
    months = [p for p in parts if p.month is not None]
    rest = [read_table(spark, p.folder, name, fmt) for p in parts if p.month is None]
    if rest and months:
        rest = [df.filter(~in_months(df, MONTHS[name], [p.month for p in months])).dropDuplicates([KEYS[name]]) for df in rest]
    paths = [f"{p.folder}/{name}.parquet/month={p.month}" for p in months if p.has_rows]
    if paths:
        rest.append(spark.read.schema(SCHEMAS[name]).parquet(*paths))
    return reduce(DataFrame.unionByName, rest) if rest else spark.createDataFrame([], SCHEMAS[name])


class Tables:
    """The booking tables and request logs, as DataFrames."""

    def __init__(self, spark: SparkSession | None = None, location: str | None = None,
                 fmt: str = "parquet", parts: dict[str, list[Part]] | None = None, **frames: DataFrame):
        self._spark = spark
        self._parts = parts or {}
        self._location = location
        self._fmt = fmt
        self._frames = dict(frames)

    @classmethod
    def read(cls, spark: SparkSession, location: str, fmt: str = "parquet") -> "Tables":
        return cls(spark, location, fmt)

    def parts(self, name: str) -> list[Part]:
        """Where a table is stored; tables given as DataFrames only have no parts."""
        return self._parts.get(name) or ([Part(self._location)] if self._location else [])

    def folder(self, name: str) -> str | None:
        """Where the part of a table that was written last is stored."""
        return self.parts(name)[-1].folder if self.parts(name) else None

    @property
    def spark(self) -> SparkSession:
        if self._spark is None:
            any_frame = next(iter(self._frames.values()))
            return any_frame.sparkSession
        return self._spark

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            if not self.parts(name):
                raise AttributeError(f"table {name} was not given")
            self._frames[name] = read_parts(self._spark, name, self.parts(name), self._fmt)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables swapped, e.g. the output of a bulk change."""
        out = Tables(self._spark, self._location, self._fmt, self._parts, **self._frames)
        out._frames.update(frames)
        return out


def unique_rows(df: DataFrame, key: str | Iterable[str], columns: Iterable[str] | None = None,
                cluster_by: str | None = None) -> DataFrame:
    """Drop repeated copies of rows.

    Rows equal in ``key`` are identical copies, so keeping one row per key is the
    same as removing identical repeats, but it lets Catalyst prune every column a
    job does not read and combine copies map-side before the shuffle on ``key``.

    ``cluster_by`` names the column the next join or aggregate is keyed on (for
    payments usually ``billing_id``).  Copies agree on it, so the rows are hashed
    on that column once and the same exchange serves both the de-duplication and
    the join, instead of shuffling the fact table twice.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if columns is not None:
        extra = [cluster_by] if cluster_by else []
        cols = list(dict.fromkeys(keys + extra + list(columns)))
        df = df.select(*cols)
    if cluster_by is None:
        return df.dropDuplicates(keys)
    return df.repartition(cluster_by).dropDuplicates([cluster_by] + keys)


def unique_table(t: Tables, name: str, columns: Iterable[str] | None = None,
                 cluster_by: str | None = None) -> DataFrame:
    return unique_rows(getattr(t, name), KEYS[name], columns, cluster_by)
