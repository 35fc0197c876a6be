"""Ids, texts and late rows at the edges of what the jobs accept."""

import datetime as dt

from pyspark import TaskContext
from pyspark.sql import functions as F

from courtside.functions.parse import parse_id
from courtside.functions.text import fold, term_matches
from courtside.sources.schemas import SCHEMAS
from courtside.streaming.revenue import store_totals, stream_revenue


def test_ids_end_at_the_last_character(spark):
    df = spark.createDataFrame([("1",), ("1\n",), (" 1",)], "x string")
    assert [r[0] for r in df.select(parse_id("x")).collect()] == [1, None, None]


def test_search_ignores_all_latin_accents(spark):
    df = spark.createDataFrame([("Tiến",), ("Tie\u0302\u0301n",), ("Ton",)], "x string")
    assert [r[0] for r in df.select(term_matches("tien", "x")).collect()] == [True, True, False]
    assert df.select(fold("x")).first()[0] == "tien"


def test_late_payments_count_and_a_stopped_stream_goes_on(spark, data_dir, scratch):
    payments = spark.read.parquet(f"{data_dir}/sf0.001/payments.parquet")
    path = f"{scratch}/in/payments.parquet"
    cut = payments.approxQuantile("id", [0.5], 0.0)[0]
    payments.filter(F.col("id") > cut).coalesce(1).write.parquet(path)
    stream_revenue(spark, f"{scratch}/in", f"{scratch}/progress").collect()
    payments.filter(F.col("id") <= cut).coalesce(1).write.mode("append").parquet(path)
    got = stream_revenue(spark, f"{scratch}/in", f"{scratch}/progress", max_files=1)
    once = payments.dropDuplicates(["id"])
    assert got.agg(F.sum("transactions"), F.sum("total")).first()[:] == once.agg(F.count("*"), F.sum("amount_paid")).first()[:]


def test_each_partition_of_the_revenue_state_has_its_own_task(spark, scratch):
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "bigint")
    store_totals(spark.range(0, 6, 1, 6).select(task("id").alias("task")), scratch, 0)
    got = spark.read.parquet(f"{scratch}/totals")
    assert got.count() == got.select("task").distinct().count() == 6
    assert len(got.inputFiles()) == 1
