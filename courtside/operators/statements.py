"""What players owe: monthly account statements and reminders of overdue bills."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.money import zero_if_null
from courtside.functions.periods import wall_clock
from courtside.operators.changes import Change, stored_rows, with_replaced
from courtside.settings import DEFAULT_AS_OF
from courtside.sources.tables import Tables, unique_table


def player_statements(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per player and month: opening balance, charges, payments and closing balance, quiet months included.

    Bills that are neither cancelled nor waived are charged in the month in which they were made.  All sums are taken per
    month before they are added up, so a player has one row a month, however busy.
    """
    def monthly(rows: DataFrame, date: str, amount: str, name: str) -> DataFrame:
        month = F.trunc(date, "month").alias("first")
        other = "paid" if name == "charged" else "charged"
        return rows.groupBy("player_id", month).agg(F.sum(amount).alias(name)).withColumn(other, F.lit(0).cast("decimal(20,2)"))

    charges = t.billings.filter(~F.col("status").isin("cancelled", "waived") & (F.col("created_at") <= wall_clock(as_of)))
    charges = unique_table(t.replace(billings=charges), "billings", ["player_id", "created_at", "amount_due"])
    payments = t.payments.filter(F.col("payment_date") <= wall_clock(as_of))
    payments = unique_table(t.replace(payments=payments), "payments", ["player_id", "payment_date", "amount_paid"])
    moved = monthly(charges, "created_at", "amount_due", "charged").unionByName(monthly(payments, "payment_date", "amount_paid", "paid"))
    moved = moved.groupBy("player_id", "first").agg(F.sum("charged").alias("charged"), F.sum("paid").alias("paid"))

    # each month lasts until the player's next one with a charge or payment, the last until this month
    by_month = Window.partitionBy("player_id").orderBy("first")
    change = F.col("charged") - F.col("paid")
    now = F.lit(as_of.date().replace(day=1))
    until = F.coalesce(F.add_months(F.lead("first").over(by_month), -1), now)
    moved = moved.select("*", F.sum(change).over(by_month).alias("closing"), until.alias("until"))
    moved = moved.select("*", F.explode(F.sequence("first", "until", F.expr("interval 1 month"))).alias("of"))
    this = lambda name: F.when(F.col("of") == F.col("first"), F.col(name)).otherwise(0)
    money = lambda c, name: c.cast("decimal(20,2)").alias(name)
    return moved.select("player_id", F.date_format("of", "yyyy-MM").alias("month"), money(F.col("closing") - this("charged") + this("paid"), "opening"),
                        money(this("charged"), "charged"), money(this("paid"), "paid"), money(F.col("closing"), "closing"))


def chase_overdue(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> Change:
    """Mark unpaid bills past their due date as overdue; list what each player owes on overdue bills, by age in days."""
    today = F.lit(as_of.date())
    late = (F.col("status") == "unpaid") & (F.col("due_date") < today)
    rows = t.billings.filter(late | (F.col("status") == "overdue"))
    bills = unique_table(t.replace(billings=rows), "billings", ["player_id", "balance", "due_date", "status"])
    days = F.date_diff(today, F.col("due_date"))
    owed = lambda name, test: zero_if_null(F.sum(F.when(test, F.col("balance")))).alias(name)
    per_player = bills.filter("balance > 0").groupBy("player_id").agg(
        F.count("*").alias("bills"), F.count_if(F.col("status") == "unpaid").alias("newly_overdue"), F.min("due_date").alias("oldest_due_date"),
        owed("owed", F.lit(True)), owed("owed_30", days <= 30), owed("owed_60", days.between(31, 60)), owed("owed_90", days.between(61, 90)),
        owed("owed_older", days > 90))
    users = t.users.select(F.col("id").alias("player_id"), "first_name", "last_name", "email", "contact_number")
    found = per_player.join(users, "player_id", "left").select("player_id", *users.columns[1:], *per_player.columns[1:])
    newly = bills.filter("status = 'unpaid'").select("id", F.lit("overdue").alias("status"))
    return Change(found, {"billings": with_replaced(stored_rows(t, "billings"), "id", newly, ["status"])}, {"billings": [newly]})


PLAYER_STATEMENTS_SQL = """
WITH m AS (
  SELECT player_id, date_trunc('month', moment) AS m, sum(charge) AS charged, sum(pay) AS paid FROM (
    SELECT player_id, created_at AS moment, amount_due AS charge, 0 AS pay FROM (SELECT DISTINCT * FROM billings)
    WHERE status NOT IN ('cancelled','waived')
    UNION ALL SELECT player_id, payment_date, 0, amount_paid FROM (SELECT DISTINCT * FROM payments))
  WHERE moment <= TIMESTAMP '2024-06-15 12:00:00' GROUP BY ALL),
s AS (SELECT player_id, unnest(generate_series(min(m)::TIMESTAMP, TIMESTAMP '2024-06-01', INTERVAL 1 MONTH)) AS m FROM m GROUP BY 1),
r AS (SELECT player_id, m, coalesce(charged, 0) AS charged, coalesce(paid, 0) AS paid,
             sum(coalesce(charged, 0) - coalesce(paid, 0)) OVER (PARTITION BY player_id ORDER BY m) AS closing
      FROM s LEFT JOIN m USING (player_id, m))
SELECT player_id, strftime(m, '%Y-%m') AS month, CAST(closing - charged + paid AS DECIMAL(20,2)) AS opening,
       CAST(charged AS DECIMAL(20,2)) AS charged, CAST(paid AS DECIMAL(20,2)) AS paid, CAST(closing AS DECIMAL(20,2)) AS closing FROM r
"""

CHASE_OVERDUE_SQL = """
SELECT b.player_id, any_value(first_name), any_value(last_name), any_value(email), any_value(contact_number), count(*) AS bills,
       count(*) FILTER (b.status = 'unpaid') AS newly_overdue, min(due_date) AS oldest_due_date, CAST(sum(balance) AS DECIMAL(20,2)) AS owed,
       CAST(coalesce(sum(balance) FILTER (d <= 30), 0) AS DECIMAL(20,2)) AS owed_30,
       CAST(coalesce(sum(balance) FILTER (d BETWEEN 31 AND 60), 0) AS DECIMAL(20,2)) AS owed_60,
       CAST(coalesce(sum(balance) FILTER (d BETWEEN 61 AND 90), 0) AS DECIMAL(20,2)) AS owed_90,
       CAST(coalesce(sum(balance) FILTER (d > 90), 0) AS DECIMAL(20,2)) AS owed_older
FROM (SELECT DISTINCT *, DATE '2024-06-15' - due_date AS d FROM billings) b LEFT JOIN users u ON u.id = b.player_id
WHERE balance > 0 AND (b.status = 'overdue' OR (b.status = 'unpaid' AND d > 0)) GROUP BY 1
"""
