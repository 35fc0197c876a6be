"""Declared schemas of the exported tables and the raw request logs.

Money is decimal(10,2); times of day are int seconds since midnight; timestamps
are facility wall-clock ``timestamp_ntz``.  Request bodies keep their fields as
text, exactly as received, and are parsed by the jobs.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
HOURS = DecimalType(4, 2)


def _schema(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


USERS = _schema(
    ("id", LongType()), ("role", StringType()), ("first_name", StringType()),
    ("middle_name", StringType()), ("last_name", StringType()), ("email", StringType()),
    ("contact_number", StringType()), ("address", StringType()), ("gender", StringType()),
    ("profile_image", StringType()), ("status", StringType()),
    ("approval_status", StringType()), ("created_at", TimestampNTZType()),
)
COURTS = _schema(
    ("id", LongType()), ("court_number", StringType()), ("sport_type", StringType()),
    ("location", StringType()), ("size_sqm", MONEY), ("hourly_rate", MONEY),
    ("image", StringType()), ("status", StringType()), ("description", StringType()),
    ("created_at", TimestampNTZType()),
)
RESERVATIONS = _schema(
    ("id", LongType()), ("player_id", LongType()), ("court_id", LongType()),
    ("reservation_date", DateType()), ("start_time", IntegerType()),
    ("end_time", IntegerType()), ("duration_hours", HOURS), ("status", StringType()),
    ("created_by_staff_id", LongType()), ("notes", StringType()),
    ("created_at", TimestampNTZType()),
)
BILLINGS = _schema(
    ("id", LongType()), ("player_id", LongType()), ("reservation_id", LongType()),
    ("amount_due", MONEY), ("downpayment", MONEY), ("balance", MONEY),
    ("due_date", DateType()), ("status", StringType()), ("created_at", TimestampNTZType()),
)
PAYMENTS = _schema(
    ("id", LongType()), ("billing_id", LongType()), ("player_id", LongType()),
    ("amount_paid", MONEY), ("payment_type", StringType()), ("balance_after", MONEY),
    ("payment_date", TimestampNTZType()), ("payment_method", StringType()),
    ("reference_number", StringType()), ("received_by_staff_id", LongType()),
    ("created_at", TimestampNTZType()),
)

_REQUEST_HEAD = (
    ("request_id", LongType()), ("requested_at", TimestampNTZType()),
    ("actor_id", LongType()), ("actor_role", StringType()),
)
BOOKING_REQUESTS = _schema(
    *_REQUEST_HEAD, ("player_id", StringType()), ("court_id", StringType()),
    ("reservation_date", StringType()), ("start_time", StringType()),
    ("end_time", StringType()), ("notes", StringType()),
)
PAYMENT_REQUESTS = _schema(
    *_REQUEST_HEAD, ("player_id", StringType()), ("billing_id", StringType()),
    ("amount", StringType()), ("payment_type", StringType()),
    ("payment_method", StringType()), ("reference_number", StringType()),
)
BILLING_REQUESTS = _schema(
    *_REQUEST_HEAD, ("reservation_id", StringType()), ("down_payment", StringType()),
    ("due_date", StringType()), ("payment_method", StringType()),
    ("reference_number", StringType()),
)
ENTITY_ACTIONS = _schema(
    *_REQUEST_HEAD, ("entity", StringType()), ("target_id", StringType()),
    ("action", StringType()), ("value", StringType()), ("reason", StringType()),
)
USER_CHANGES = _schema(
    *_REQUEST_HEAD, ("mode", StringType()), ("id", LongType()), ("role", StringType()),
    ("first_name", StringType()), ("middle_name", StringType()),
    ("last_name", StringType()), ("email", StringType()),
    ("contact_number", StringType()), ("address", StringType()), ("gender", StringType()),
)
COURT_CHANGES = _schema(
    *_REQUEST_HEAD, ("mode", StringType()), ("id", LongType()),
    ("court_number", StringType()), ("sport_type", StringType()),
    ("location", StringType()), ("size_sqm", StringType()),
    ("hourly_rate", StringType()), ("description", StringType()), ("image", StringType()),
)
REQUEST_LOG = _schema(
    ("log_id", LongType()), ("ts", TimestampNTZType()), ("client_ip", StringType()),
    ("user_id", LongType()), ("method", StringType()), ("path", StringType()),
    ("status_code", IntegerType()), ("latency_ms", IntegerType()),
)

SCHEMAS = {
    "users": USERS,
    "courts": COURTS,
    "reservations": RESERVATIONS,
    "billings": BILLINGS,
    "payments": PAYMENTS,
    "booking_requests": BOOKING_REQUESTS,
    "payment_requests": PAYMENT_REQUESTS,
    "billing_requests": BILLING_REQUESTS,
    "entity_actions": ENTITY_ACTIONS,
    "user_changes": USER_CHANGES,
    "court_changes": COURT_CHANGES,
    "request_log": REQUEST_LOG,
}

# Key of each table: copies of a row share it, so de-duplication is by key.
KEYS = {
    "users": "id",
    "courts": "id",
    "reservations": "id",
    "billings": "id",
    "payments": "id",
    "booking_requests": "request_id",
    "payment_requests": "request_id",
    "billing_requests": "request_id",
    "entity_actions": "request_id",
    "user_changes": "request_id",
    "court_changes": "request_id",
    "request_log": "log_id",
}

FACT_TABLES = ("users", "courts", "reservations", "billings", "payments")

#: The large tables are stored by the month of this column, which no change alters.
MONTHS = {"reservations": "reservation_date", "billings": "created_at", "payments": "payment_date"}
