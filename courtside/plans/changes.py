"""Bulk-change jobs: apply the requests stored with the tables, publish every
changed table and the outcomes as one version, and return the outcomes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import accounts, admission, billing, rebooking, repair, reservations, statements
from courtside.operators.changes import Change
from courtside.plans.published import published
from courtside.plans.report import report
from courtside.sources.tables import Tables


def job(change: Callable[[Tables], Change]) -> Callable[..., DataFrame]:
    """A job that runs ``change`` on the tables in a folder and publishes under ``output``."""
    def run(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
        t = Tables.read(spark, location)
        done = change(t)
        return published(done.tables | {"outcomes": done.outcomes}, "outcomes", t, output, done.touched)

    run.__name__, run.__doc__ = change.__name__, change.__doc__
    return run


approve_reservations = job(reservations.approve_reservations)
reject_reservations = job(reservations.reject_reservations)
cancel_reservations = job(reservations.cancel_reservations)
expire_pending = job(reservations.expire_pending)
complete_elapsed = job(reservations.complete_elapsed)
setup_billings = job(billing.setup_billings)
set_billing_status = job(billing.set_billing_status)
delete_billings = job(billing.delete_billings)
post_payments = job(billing.post_payments)
import_users = job(accounts.import_users)
update_users = job(accounts.update_users)
review_users = job(accounts.review_users)
delete_users = job(accounts.delete_users)
import_courts = job(accounts.import_courts)
update_courts = job(accounts.update_courts)
set_court_status = job(accounts.set_court_status)
admit_bookings = job(admission.admit_bookings)
chase_overdue = job(statements.chase_overdue)
repair_export = job(repair.repair_export)
rebook_displaced = job(rebooking.rebook_displaced)
resolve_double_bookings = job(rebooking.resolve_double_bookings)
refunds_due = report(reservations.refunds_due)
fifo_allocation = report(billing.fifo_allocation)
