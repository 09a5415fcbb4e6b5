"""Skew-safe building blocks for ordered per-customer history.

A customer's history is ordered by day (undated rows last) and then by
``event_seq``.  Windows partitioned by customer alone would send every row of
one customer to one task; a reseller account can hold a large share of the
ledger.  These helpers split the work at the (customer, day) grain instead:
state that crosses days is carried by a window over a per-customer-day
aggregate, whose size per customer is bounded by the number of distinct days,
and rows are joined back on (customer, day), so even the hottest customer is
spread over as many tasks as it has days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Key columns standing for (cust_id, transaction_date) with NULL as a value
#: of its own.  Joining and partitioning on the same plain columns lets the
#: window after a join reuse the join's hash partitioning.
DAY_KEYS = ["_cust_k", "_cust_null", "_day_k", "_day_null"]
CUSTOMER_KEYS = ["_cust_k", "_cust_null"]


def with_day_keys(df: DataFrame) -> DataFrame:
    """Add the NULL-safe (customer, day) key columns.

    A frame that carries them already (a cleaned ledger built with
    ``keep_day_keys``) is returned as it is: it is hash-partitioned on those
    very columns, so a later step on (customer, day) needs no new shuffle of
    the ledger.  Recomputed keys would be new columns to the planner.
    """
    if all(k in df.columns for k in DAY_KEYS):
        return df
    return df.withColumns(
        {
            "_cust_k": F.coalesce(F.col("cust_id"), F.lit(0).cast("bigint")),
            "_cust_null": F.col("cust_id").isNull(),
            "_day_k": F.coalesce(F.col("transaction_date"), F.lit("1970-01-01").cast(df.schema["transaction_date"].dataType)),
            "_day_null": F.col("transaction_date").isNull(),
        }
    )


def rows_of_customers(ledger: DataFrame, customers: DataFrame, few: bool = False) -> DataFrame:
    """Rows of ``ledger`` whose ``cust_id`` is in ``customers``; NULL counts as a customer.

    The customers are first matched with the ledger's customer-days, and the rows then with the
    days found, so the rows of a huge account are spread by day.

    With ``few``, for customers who have a small part of all days, each task holds its share of
    their days in memory while the ledger's rows pass by, and the ledger is not sorted.
    """
    keyed = with_day_keys(ledger)
    ids = customers.select(F.coalesce("cust_id", F.lit(0).cast("bigint")).alias("_cust_k"), F.col("cust_id").isNull().alias("_cust_null"))
    days = keyed.select(*DAY_KEYS).distinct().join(ids, CUSTOMER_KEYS, "left_semi")
    return keyed.join(days.hint("shuffle_hash") if few else days, DAY_KEYS, "left_semi").select(*ledger.columns)


def days_in_order() -> Window:
    """Window over a customer-day table, days in history order."""
    return Window.partitionBy(*CUSTOMER_KEYS).orderBy(F.col("_day_null"), F.col("_day_k"))


def rows_in_day() -> Window:
    """Window over one customer-day, rows by ``event_seq``."""
    return Window.partitionBy(*DAY_KEYS).orderBy("event_seq")


def with_previous(
    df: DataFrame, columns: Sequence[str], name: str = "_prev", read: Sequence[str] | None = None
) -> DataFrame:
    """Add ``name``: a struct of ``columns`` taken from the row just before in
    the customer's history (any type), NULL for the customer's first row.
    Rows with a NULL ``cust_id`` form one customer together.

    Exact repeats share ``event_seq``; either copy may come first, which
    gives the same rows either way.

    ``read`` names every column that the caller uses of a row.  The last row of each day is then
    found in the same moved rows as all others, so the ledger is moved once, not twice; of that
    row only ``columns`` go on.
    """
    keyed = with_day_keys(df)
    if read and keyed is not df:
        keyed = keyed.select(*read, *DAY_KEYS).repartition(*DAY_KEYS)
    last = keyed.groupBy(*DAY_KEYS).agg(F.max_by(F.struct(*(read or columns)), F.col("event_seq")).alias("_last"))
    kept = F.when(F.col("_last").isNotNull(), F.struct(*[F.col(f"_last.{c}").alias(c) for c in columns]))
    last_of_day = last.select(*DAY_KEYS, kept.alias("_last_of_day"))
    day_before = last_of_day.select(
        *DAY_KEYS, F.lag("_last_of_day").over(days_in_order()).alias("_day_before")
    )
    joined = keyed.join(day_before, on=DAY_KEYS, how="inner")
    within = rows_in_day()
    prev = F.when(F.row_number().over(within) == 1, F.col("_day_before")).otherwise(
        F.lag(F.struct(*columns)).over(within)
    )
    return joined.withColumn(name, prev).drop(*DAY_KEYS, "_day_before")


def with_last_before(df: DataFrame, when, columns: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: a struct of ``columns`` from the latest row strictly
    before this one in the customer's history that satisfies ``when`` (a
    boolean Column), NULL when there is none.  Same-day rows count by
    ``event_seq``.  Works at the customer-day grain like :func:`with_previous`.
    """
    keyed = with_day_keys(df)
    marker = F.when(when, F.struct(*columns))
    last_of_day = keyed.groupBy(*DAY_KEYS).agg(
        F.max_by(marker, F.when(when, F.col("event_seq"))).alias("_last_of_day")
    )
    earlier_days = days_in_order().rowsBetween(Window.unboundedPreceding, -1)
    day_before = last_of_day.select(
        *DAY_KEYS, F.last("_last_of_day", ignorenulls=True).over(earlier_days).alias("_day_before")
    )
    joined = keyed.join(day_before, on=DAY_KEYS, how="inner")
    earlier_rows = rows_in_day().rowsBetween(Window.unboundedPreceding, -1)
    within = F.last(marker, ignorenulls=True).over(earlier_rows)
    return joined.withColumn(name, F.coalesce(within, F.col("_day_before"))).drop(*DAY_KEYS, "_day_before")


def subscription_periods(clean: DataFrame) -> DataFrame:
    """Each customer's plan history as dated periods, one per state.

    State is (tier, price, country, subscribed); a CHURN ends the
    subscription.  Only dated rows of known customers count and same-day
    rows collapse to the last one by ``event_seq``.  A period starts on the
    day the state changes and ends the day before the next change (NULL for
    the open period); an event that repeats the current state starts no new
    period.  Works on one row per customer and day.
    """
    days = (
        clean.where(F.col("cust_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("cust_id", "transaction_date")
        .agg(
            F.max_by(
                F.struct(
                    "subscription_type",
                    "subscription_price",
                    "customer_country",
                    (~F.col("transaction_type").eqNullSafe(F.lit("CHURN"))).cast("int").alias("is_active"),
                ),
                F.col("event_seq"),
            ).alias("_s")
        )
        .select("cust_id", "transaction_date", "_s.*")
    )
    state = ["subscription_type", "subscription_price", "customer_country", "is_active"]
    w = Window.partitionBy("cust_id").orderBy("transaction_date")
    same = None
    for c in state:
        eq = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = eq if same is None else same & eq
    changed = F.lag("transaction_date").over(w).isNull() | ~same
    starts = days.withColumn("_changed", changed).where("_changed")
    return starts.select(
        "cust_id",
        F.col("transaction_date").alias("valid_from"),
        F.date_sub(F.lead("transaction_date").over(w), 1).alias("valid_to"),
        *state,
    )
