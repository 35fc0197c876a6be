"""Repairing an export so that its unique and foreign keys hold.

Accounts and courts that were entered twice become one, with the history of both.
Rows that lost their parent go, parents first, since a row that goes is no parent
itself.  Only keys are read to find what is wrong; whole rows are read for the
months that have something to mend.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.text import collated
from courtside.operators.changes import Change, stored_rows, with_replaced
from courtside.sources.shared import saved
from courtside.sources.tables import Tables, unique_table

#: By table: the references that a row can't do without, and those that may be empty, with the tables they lead to.
REFERENCES = {
    "reservations": ({"player_id": "users", "court_id": "courts"}, {"created_by_staff_id": "users"}),
    "billings": ({"player_id": "users", "reservation_id": "reservations"}, {}),
    "payments": ({"player_id": "users", "billing_id": "billings"}, {"received_by_staff_id": "users"}),
}


def kept_rows(rows: DataFrame, name: str) -> DataFrame:
    """(id, kept): each id with the smallest one whose ``name`` is equal but for case, accents and trailing spaces."""
    same = rows.filter(F.col(name).isNotNull()).groupBy(collated(name).alias("_same")).agg(F.min("id").alias("kept"), F.count("*").alias("n"))
    same = same.filter("n > 1").select("_same", "kept")  # few: no other row needs to move
    return rows.join(same, collated(name) == F.col("_same"), "left").select("id", F.coalesce("kept", "id").alias("kept"))


def _wrong_references(t: Tables, name: str, parents: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Rows to drop or update as (id, change, the references as they should be), and the (id, kept) of all that stay."""
    needed, optional = REFERENCES[name]
    rows = unique_table(t, name, [*needed, *optional])
    for column, parent in (needed | optional).items():
        now = parents[parent].select(F.col("id").alias(column), F.col("kept").alias(f"_{column}"))
        rows = rows.join(now, column, "left")
    every = lambda test: reduce(Column.__and__, map(test, [*needed, *optional]))
    lost = reduce(Column.__or__, [F.col(f"_{column}").isNull() for column in needed])
    change = F.when(lost, "dropped").when(~every(lambda column: F.col(column).eqNullSafe(F.col(f"_{column}"))), "updated")
    rows = rows.select("id", change.alias("change"), *[F.col(f"_{column}").alias(column) for column in (*needed, *optional)])
    wrong = saved(rows.filter("change is not null"))
    stay = unique_table(t, name, []).join(wrong.filter("change = 'dropped'"), "id", "left_anti").select("id", F.col("id").alias("kept"))
    return wrong, stay


def repair_export(t: Tables) -> Change:
    """Merge users by email and courts by number, then drop rows without a parent and clear unknown staff.

    Outcomes name every stored row that was merged (with ``kept_id``, the row that now stands for it), dropped, or
    updated because only its references changed.  Repairing the result changes nothing.
    """
    tables, touched, outcomes, parents = {}, {}, [], {}
    found = lambda name, rows, change, kept: rows.select(F.lit(name).alias("table_name"), "id", change.alias("change"), kept.cast("bigint").alias("kept_id"))
    for name, key in (("users", "email"), ("courts", "court_number")):
        rows = getattr(t, name).dropDuplicates(["id"])
        parents[name] = saved(kept_rows(rows, key))
        merged = parents[name].filter("id != kept")
        tables[name] = rows.join(merged, "id", "left_anti")
        outcomes.append(found(name, merged, F.lit("merged"), F.col("kept")))
    for name, references in REFERENCES.items():
        wrong, parents[name] = _wrong_references(t, name, parents)
        columns = [column for of in references for column in of]
        left = stored_rows(t, name).join(wrong.filter("change = 'dropped'"), "id", "left_anti")
        tables[name] = with_replaced(left, "id", wrong.filter("change = 'updated'"), columns)
        touched[name] = [wrong.select("id")]
        outcomes.append(found(name, wrong, F.col("change"), F.lit(None)))
    return Change(reduce(DataFrame.unionByName, outcomes), tables, touched)


_KEPT = """SELECT id, min(id) OVER (PARTITION BY strip_accents(lower(rtrim({key}, ' ')))) AS kept FROM (SELECT DISTINCT * FROM {table})"""

REPAIR_EXPORT_SQL = f"""
WITH u AS ({_KEPT.format(key='email', table='users')}), c AS ({_KEPT.format(key='court_number', table='courts')}),
r AS (SELECT x.id, p.kept IS NULL OR c.kept IS NULL AS lost,
             x.player_id = p.kept AND x.court_id = c.kept AND x.created_by_staff_id IS NOT DISTINCT FROM s.kept AS same
      FROM (SELECT DISTINCT * FROM reservations) x LEFT JOIN u p ON p.id = x.player_id LEFT JOIN c ON c.id = x.court_id
      LEFT JOIN u s ON s.id = x.created_by_staff_id),
b AS (SELECT x.id, p.kept IS NULL OR r.id IS NULL AS lost, x.player_id = p.kept AS same
      FROM (SELECT DISTINCT * FROM billings) x LEFT JOIN u p ON p.id = x.player_id
      LEFT JOIN r ON r.id = x.reservation_id AND NOT r.lost),
p AS (SELECT x.id, p.kept IS NULL OR b.id IS NULL AS lost,
             x.player_id = p.kept AND x.received_by_staff_id IS NOT DISTINCT FROM s.kept AS same
      FROM (SELECT DISTINCT * FROM payments) x LEFT JOIN u p ON p.id = x.player_id
      LEFT JOIN b ON b.id = x.billing_id AND NOT b.lost LEFT JOIN u s ON s.id = x.received_by_staff_id)
SELECT 'users' AS table_name, id, 'merged' AS change, kept AS kept_id FROM u WHERE id <> kept
UNION ALL SELECT 'courts', id, 'merged', kept FROM c WHERE id <> kept
UNION ALL SELECT 'reservations', id, CASE WHEN lost THEN 'dropped' ELSE 'updated' END, NULL FROM r WHERE lost OR NOT same
UNION ALL SELECT 'billings', id, CASE WHEN lost THEN 'dropped' ELSE 'updated' END, NULL FROM b WHERE lost OR NOT same
UNION ALL SELECT 'payments', id, CASE WHEN lost THEN 'dropped' ELSE 'updated' END, NULL FROM p WHERE lost OR NOT same
"""
