"""Building blocks shared by several jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.sources.tables import Tables, unique_table

HOLDING = ("pending", "confirmed")
OPEN = ("unpaid", "overdue")


def linked_payments(t: Tables, payment_cols: Sequence[str], with_court: Sequence[str] = ("court_number",),
                    with_reservation: Sequence[str] = ("reservation_date",),
                    with_bill: Sequence[str] = (), payments: DataFrame | None = None) -> DataFrame:
    """Payments whose bill, the bill's reservation and its court all exist.

    Each table is de-duplicated on its key; payments are hashed on billing_id so
    the de-duplication and the join to bills share one exchange.
    """
    src = t if payments is None else t.replace(payments=payments)
    p = unique_table(src, "payments", list(payment_cols), cluster_by="billing_id").withColumnRenamed("id", "payment_id")
    b = unique_table(t, "billings", ["reservation_id", *with_bill]).withColumnRenamed("id", "billing_id")
    r = unique_table(t, "reservations", ["court_id", *with_reservation]).withColumnRenamed("id", "reservation_id")
    c = t.courts.select(F.col("id").alias("court_id"), *with_court)
    return p.join(b, "billing_id").join(r, "reservation_id").join(c, "court_id")


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """The row with the smallest ``order`` per group, as an aggregate.

    ``min`` over a struct is combined map-side, so a hot group never has to be
    sorted or held by one task, unlike ``row_number() = 1`` over a window.
    """
    fields = list(dict.fromkeys([*order, *cols]))
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols])


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence, n: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group.

    Spark plans ``row_number() <= n`` with a partial group limit before the
    shuffle, so each map task forwards at most n rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def running_total(df: DataFrame, group: str, order: Sequence[str], value: str, chunk,
                  seq_col: str = "seq", total_col: str = "running_total",
                  total_type: str = "decimal(20,2)") -> DataFrame:
    """Per-group row numbers and running sums without one task per group.

    ``chunk`` is a column that never decreases along ``order`` within a group
    (for example the day of the ordering timestamp).  Rows are numbered and
    summed inside each (group, chunk) window, so a hot group is spread over as
    many tasks as it has chunks.  The chunk totals, a table of one row per
    (group, chunk), are prefix-summed per group and added back as offsets.
    """
    part = [group, "_chunk"]
    keyed = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(*part).orderBy(*order)
    local = (
        keyed.withColumn("_lseq", F.row_number().over(w))
        .withColumn("_lsum", F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    )
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        keyed.groupBy(*part)
        .agg(F.count("*").alias("_n"), F.sum(value).alias("_s"))
        .select(*part,
                F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_oseq"),
                F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_osum"))
    )
    return (
        local.join(offsets, part)
        .withColumn(seq_col, (F.col("_oseq") + F.col("_lseq")).cast("bigint"))
        .withColumn(total_col, (F.col("_osum") + F.col("_lsum")).cast(total_type))
        .drop("_chunk", "_lseq", "_lsum", "_oseq", "_osum")
    )
