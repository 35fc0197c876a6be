"""Numbering the rows of a listing in its order, and reading single pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.sources.shared import saved

#: Up to this position, a page is cheaper to find among the first rows of every task than by numbering all rows.
FIRST_ROWS = 10_000


def numbered(rows: DataFrame, order: Sequence[Column], group: str) -> DataFrame:
    """``rows`` with ``position``, from 1 in the ``order`` within each ``group``, and ``total``, the rows of the group.

    The order must leave no ties.  All groups are sorted together into ranges, so no task holds a whole group; a row's
    position is its place in its range plus the rows of its group in the ranges before.  Only the counts, one a range
    and group, are added up in order.
    """
    by = [F.col(group), *order]
    ranges = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_place", F.monotonically_increasing_id())
    # the upper bits of these ids are the number of the range, the lower 33 the place in it
    ranges = saved(ranges.withColumn("_range", F.shiftright("_place", 33)))
    counts = ranges.groupBy(group, "_range").agg(F.count("*").alias("_n"), F.min("_place").alias("_first"))
    whole = Window.partitionBy(group)
    before = F.sum("_n").over(whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select(F.col(group).alias("_group"), F.col("_range").alias("_of"), "_first", F.coalesce(before, F.lit(0)).alias("_before"),
                           F.sum("_n").over(whole).alias("total"))
    found = ranges.join(counts, ranges[group].eqNullSafe(counts["_group"]) & (ranges["_range"] == counts["_of"]))
    return found.withColumn("position", F.col("_before") + F.col("_place") - F.col("_first") + 1).select(*rows.columns, "position", "total")


def pages_of(total: Column, limit: int | Column) -> Column:
    """How many pages ``total`` rows fill; also the page of the row at position ``total``."""
    return F.ceil(total / F.lit(limit)).cast("bigint")


def paginate(rows: DataFrame, order: Sequence[Column], page: int, limit: int) -> DataFrame:
    """One page of ``rows`` in an ``order`` without ties, with ``position``, ``total`` and ``total_pages``."""
    if page < 1 or limit < 1:
        raise ValueError("page and limit must be at least 1")
    lo, hi = (page - 1) * limit + 1, page * limit
    if hi > FIRST_ROWS:
        found = numbered(rows.withColumn("_all", F.lit(1)), order, "_all").drop("_all").filter(F.col("position").between(lo, hi))
    else:
        place = F.row_number().over(Window.orderBy(*order)) + F.lit(lo - 1)
        found = rows.orderBy(*order).limit(hi).offset(lo - 1).select(
            "*", place.cast("bigint").alias("position"), rows.agg(F.count("*")).scalar().cast("bigint").alias("total"))
    return found.withColumn("total_pages", pages_of(F.col("total"), limit))
