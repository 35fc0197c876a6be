"""Monthly revenue by payment method, kept current as payment rows arrive.

Spark's state store holds the ids of the payments seen and the total of each month
and method.  So a payment counts once, however late it is entered and however
often its row is repeated, and a batch costs what its own rows cost.  The ids grow
with the payments: on a cluster, use the RocksDB state store, which keeps them on
disk (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.text import fold
from courtside.streaming.common import run_folder, stored_batches, stream_table

_TOTALS = "month string, method string, payment_method string, total decimal(20,2), transactions bigint"


def month_totals(payments: DataFrame) -> DataFrame:
    """Totals per month and method over distinct payments.  Methods are grouped ignoring case,
    accents and trailing spaces; the label is the group's smallest raw text."""
    rows = payments.select("id", F.date_format("payment_date", "yyyy-MM").alias("month"), "payment_method", "amount_paid")
    return rows.dropDuplicates(["id"]).groupBy("month", fold(F.regexp_replace("payment_method", " +$", "")).alias("method")).agg(
        F.min("payment_method").alias("payment_method"), F.sum("amount_paid").cast("decimal(20,2)").alias("total"),
        F.count("*").alias("transactions"))


def store_totals(changed: DataFrame, folder: str, batch: int) -> None:
    """Write a row a month and method into one file.  The exchange leaves each partition of the state to a task of its own;
    ``coalesce`` would have one task go through all of them."""
    changed.repartition(1).write.mode("append").parquet(f"{folder}/totals/batch={batch}")


def current_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The totals as of the last finished batch; can be read while the stream runs.  A total that a batch changed replaces
    those of earlier batches; a batch that was run again repeats its rows."""
    newest = F.max_by(F.struct("payment_method", "total", "transactions"), "batch")
    totals = stored_batches(spark, f"{folder}/totals", _TOTALS).groupBy("month", "method").agg(newest.alias("x"))
    return totals.select("month", "x.payment_method", "x.total", "x.transactions")


def stream_revenue(spark: SparkSession, location: str, checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Take in the payments that have arrived since the last run under ``checkpoint`` and return the totals."""
    folder = run_folder(spark, checkpoint, "stream_revenue")
    query = (
        month_totals(stream_table(spark, location, "payments", max_files)).writeStream.outputMode("update")
        .foreachBatch(lambda changed, batch: store_totals(changed, folder, batch))
        .option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return current_totals(spark, folder)


STREAM_REVENUE_SQL = """
SELECT strftime(payment_date, '%Y-%m') AS month, min(payment_method) AS payment_method,
       CAST(sum(amount_paid) AS DECIMAL(20,2)) AS total, CAST(count(*) AS BIGINT) AS transactions
FROM (SELECT DISTINCT * FROM payments)
GROUP BY 1, strip_accents(lower(rtrim(payment_method, ' ')))
"""
