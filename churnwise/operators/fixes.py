"""Correction batches: pick the winning correction per event and apply it.

For each event a batch targets, the correction with the latest ``fixed_at``
wins, ties going to the larger ``fix_id``.  DELETE removes every ledger row
of the event; UPDATE and INSERT make the event exactly one row holding the
correction's values.  Winners are a partial aggregate (``max_by``) per event,
so applying a batch twice, or batches out of order, gives the same ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators.cleaning import build_clean_ledger
from churnwise.operators.history import rows_of_customers
from churnwise.sources.ledger import LEDGER_VALUE_FIELDS, RAW_SCHEMA

VALUE_COLUMNS = [f.name for f in LEDGER_VALUE_FIELDS]


def winning_fixes(fixes: DataFrame) -> DataFrame:
    """One row per corrected event: the winning correction's op and values."""
    return fixes.groupBy("event_seq").agg(
        F.max_by(
            F.struct("fix_id", "fixed_at", "op", *VALUE_COLUMNS),
            F.struct("fixed_at", "fix_id"),
        ).alias("_w")
    ).select("event_seq", "_w.*")


def corrected_ledger(raw: DataFrame, fixes: DataFrame) -> DataFrame:
    """The raw ledger with the winning corrections applied, in the raw
    layout.  Corrected rows carry ``fixed_at`` as ``loaded_at`` and name
    the correction in ``source_file``."""
    winners = winning_fixes(fixes)
    untouched = raw.join(winners.select("event_seq"), "event_seq", "left_anti")
    upserts = winners.where(F.col("op").isin("UPDATE", "INSERT")).select(
        "event_seq",
        *VALUE_COLUMNS,
        F.col("fixed_at").alias("loaded_at"),
        F.concat(F.lit("ledger_fixes/"), F.col("fix_id").cast("string")).alias("source_file"),
    )
    return untouched.unionByName(upserts).select(*RAW_SCHEMA.fieldNames())


def touched_customers(raw: DataFrame, fixes: DataFrame) -> DataFrame:
    """Customers (``cust_id``, NULL included) who have an event that ``fixes`` correct, in the
    ledger or in any of the corrections."""
    before = raw.join(fixes.select("event_seq"), "event_seq", "left_semi").select("cust_id")
    return before.unionByName(fixes.where("op <> 'DELETE'").select("cust_id")).distinct()


def corrected_rows_of(raw: DataFrame, fixes: DataFrame, customers: DataFrame) -> DataFrame:
    """The rows that ``customers`` have in the corrected ledger."""
    # Corrections can move an event to another customer, hence the second choice of rows.
    return rows_of_customers(corrected_ledger(rows_of_customers(raw, customers), fixes), customers)


def apply_ledger_fixes(raw: DataFrame, fixes: DataFrame) -> DataFrame:
    """The clean ledger rebuilt from the corrected raw ledger."""
    return build_clean_ledger(corrected_ledger(raw, fixes))


def absent_targets(raw: DataFrame, fixes: DataFrame) -> DataFrame:
    """Corrections whose event is in no ledger row (INSERTs included)."""
    return fixes.join(raw.select("event_seq"), "event_seq", "left_anti")
