"""What the jobs publish: values of the changed tables, read back as a full set of tables."""

import pytest
from pyspark.sql import functions as F
from courtside.operators.repair import repair_export
from courtside.plans import changes, reports
from courtside.sources.schemas import SCHEMAS
from courtside.sources.sinks import latest, publish, read_version
from courtside.sources.tables import Tables

JOBS = [changes.approve_reservations, changes.reject_reservations, changes.cancel_reservations, changes.expire_pending,
        changes.complete_elapsed, changes.setup_billings, changes.set_billing_status, changes.delete_billings,
        changes.post_payments, changes.import_users, changes.update_users, changes.review_users, changes.delete_users,
        changes.import_courts, changes.update_courts, changes.set_court_status, changes.admit_bookings,
        changes.repair_export, changes.rebook_displaced, changes.resolve_double_bookings]


def total(df, column):
    return df.agg(F.coalesce(F.sum(column), F.lit(0))).first()[0]


def distinct(t, name):
    return getattr(t, name).dropDuplicates(["id"])


@pytest.fixture
def run(spark, data_dir, scratch):
    def publish(job, size="sf0.001"):
        folder = f"{data_dir}/{size}"
        out = job(spark, folder, scratch)
        return out, Tables.read(spark, folder), read_version(spark, latest(spark, scratch))
    return publish


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_published_tables_are_whole_and_have_unique_ids(run, job):
    _, before, after = run(job, "sf0.01")
    changed = [name for name in ("users", "courts", "reservations", "billings", "payments") if after.folder(name) != before.folder(name)]
    assert changed
    for name in changed:
        df = getattr(after, name)
        assert df.schema == SCHEMAS[name]
        n, ids = df.agg(F.count("*"), F.countDistinct("id")).first()
        assert n == ids
    assert after.request_log.count() == before.request_log.count()


def test_payments_are_written_with_the_bills_they_pay(run):
    out, before, after = run(changes.post_payments)
    applied = total(out, "applied")
    assert applied > 0
    new = after.payments.join(before.payments, "id", "left_anti")
    assert new.count() == total(out, "bills_touched") and total(new, "amount_paid") == applied
    assert total(distinct(before, "billings"), "balance") - total(after.billings, "balance") == applied
    settled = after.billings.filter("status = 'paid'").join(new.select(F.col("billing_id").alias("id")).distinct(), "id")
    assert settled.filter("balance != 0").count() == 0
    waiting = after.reservations.filter("status = 'pending'").select(F.col("id").alias("reservation_id"))
    assert settled.join(waiting, "reservation_id").count() == 0


def test_admitted_bookings_are_pending_with_an_unpaid_bill(run):
    out, before, after = run(changes.admit_bookings)
    new = after.reservations.join(before.reservations, "id", "left_anti")
    accepted = out.filter("accepted")
    assert new.count() == accepted.count() > 0
    assert new.join(accepted, new.id == accepted.reservation_id).filter("status = 'pending'").count() == new.count()
    bills = after.billings.join(new.select(F.col("id").alias("reservation_id")), "reservation_id")
    assert bills.filter("status = 'unpaid' AND balance = amount_due").count() == new.count()
    assert total(bills, "balance") == total(accepted, "amount_due")


def test_deleted_users_take_their_bookings_bills_and_payments_along(run):
    _, before, after = run(changes.delete_users, "sf0.01")
    gone = before.users.join(after.users, "id", "left_anti").select("id")
    assert gone.count() > 0
    for name in ("reservations", "billings", "payments"):
        assert getattr(after, name).join(gone, F.col("player_id") == gone.id).count() == 0
    assert after.reservations.join(gone, F.col("created_by_staff_id") == gone.id).count() == 0
    assert after.payments.join(gone, F.col("received_by_staff_id") == gone.id).count() == 0


def test_cancelled_reservations_cancel_their_bills(run):
    out, _, after = run(changes.cancel_reservations)
    done = out.filter("accepted").select("reservation_id").distinct()
    assert done.count() > 0
    assert after.reservations.join(done, F.col("id") == done.reservation_id).filter("status != 'cancelled'").count() == 0
    assert after.billings.join(done, "reservation_id").filter("status != 'cancelled'").count() == 0


def test_revenue_report_reads_payments_once(run):
    out, before, _ = run(reports.revenue_report)
    assert {r.section for r in out.collect()} == {"month", "sport", "method", "total"}
    assert out.filter("section = 'total'").first().total == total(out.filter("section = 'month'"), "total")


def test_only_months_with_a_changed_row_are_written(spark, data_dir, scratch):
    before = Tables.read(spark, f"{data_dir}/sf0.001")
    # an export, then two versions of it in which one reservation differs
    one = distinct(before, "reservations").filter("status = 'pending'").orderBy("id").limit(1).select("id", "reservation_date").collect()[0]
    for status in ("confirmed", "no_show"):
        t = read_version(spark, latest(spark, scratch)) if latest(spark, scratch) else before
        rows = t.reservations.dropDuplicates(["id"]).withColumn("status", F.when(F.col("id") == one.id, status).otherwise(F.col("status")))
        version = publish({"reservations": rows}, scratch, t, {"reservations": [rows.filter(F.col("id") == one.id).select("id")]})
        written = spark.read.parquet(f"{version}/reservations.parquet")
        assert [r.month for r in written.select("month").distinct().collect()] == [f"{one.reservation_date:%Y-%m}"]
        after, old = ({r.id: r for r in rows.collect()} for rows in (read_version(spark, version).reservations, distinct(before, "reservations")))
        assert after[one.id].status == status
        assert after.keys() == old.keys() and {i for i in old if after[i] != old[i]} == {one.id}
    # a month whose rows all go, and a row without a date
    t = read_version(spark, version)
    gone = F.date_format("reservation_date", "yyyy-MM") == f"{one.reservation_date:%Y-%m}"
    new = spark.createDataFrame([(-1, *[None] * (len(SCHEMAS["reservations"]) - 1))], SCHEMAS["reservations"])
    left = t.reservations.filter(~gone).unionByName(new)
    after = read_version(spark, publish({"reservations": left}, scratch, t, {"reservations": [t.reservations.filter(gone).select("id"), new]}))
    assert sorted(map(str, after.reservations.collect())) == sorted(map(str, left.collect()))
