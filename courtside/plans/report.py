"""Jobs that only read: a report over the tables in a folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from courtside.sources.tables import Tables


def report(of: Callable[[Tables], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """A job that reads the tables it needs from a folder and returns what ``of`` makes of them."""
    def run(spark: SparkSession, location: str) -> DataFrame:
        return of(Tables.read(spark, location))

    run.__name__, run.__doc__ = of.__name__, of.__doc__
    return run
