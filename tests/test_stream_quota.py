import pytest
from pyspark.sql import functions as F

from courtside.operators.traffic import quota_breaches
from courtside.sources.tables import Tables
from courtside.streaming.quota import closed_breaches, open_breaches, stream_quota_breaches


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.usefixtures("zone")
def test_windows_over_several_batches_and_a_restart_give_the_batch_result(spark, data_dir, scratch):
    t = Tables.read(spark, f"{data_dir}/sf0.01")
    want = sorted(map(tuple, quota_breaches(t).collect()))
    assert want
    seconds = F.unix_seconds(F.col("ts").cast("timestamp"))
    busy = F.lit(str(want[len(want) // 2][2])).cast("timestamp_ntz")
    busy = F.unix_seconds(busy.cast("timestamp")) + 30  # inside a window with a breach
    # some rows of the five minutes before come late
    early = (seconds <= busy) & ~((seconds > busy - 300) & (F.col("log_id") % 3 == 1))
    path = f"{scratch}/in/request_log.parquet"
    t.request_log.filter(early).coalesce(1).write.parquet(path)
    stream_quota_breaches(spark, f"{scratch}/in", f"{scratch}/progress")
    for rest in (seconds <= busy + 300, seconds > busy + 300):
        t.request_log.filter(~early & rest).coalesce(1).write.mode("append").parquet(path)
    got = stream_quota_breaches(spark, f"{scratch}/in", f"{scratch}/progress", max_files=1)
    assert sorted(map(tuple, got.collect())) == want
    folder = f"{scratch}/progress/stream_quota"
    written = closed_breaches(spark, folder)
    assert written.count() + open_breaches(spark, folder).count() == len(want)
    assert written.count() == written.select("client_ip", "rule", "window_start").distinct().count() > 0
