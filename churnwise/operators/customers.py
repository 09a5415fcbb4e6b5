"""Customer model: one row per customer from the clean ledger.

Everything here is a single ``groupBy('cust_id').agg(...)``.  Earliest and
latest values come from ``min_by``/``max_by`` over a sort key of (undated, day,
event_seq), so no window and no self-join is needed, and partial aggregation
collapses even the largest account map-side before the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.expressions import AS_OF_DEFAULT, order_key

ATTRIBUTES = ["customer_country", "customer_gender", "age_group", "referral_type"]
ROLLUP_COLUMNS = [
    "signup_date",
    "churn_date",
    "is_churned",
    "ever_upgraded",
    "ever_reduced",
    "initial_tier",
    "current_tier",
    "current_price",
]
SUMMARY_COLUMNS = ["cust_id"] + ATTRIBUTES + ROLLUP_COLUMNS + ["tenure_days"]


def _is(value: str) -> Column:
    return F.col("transaction_type").eqNullSafe(F.lit(value))


def _first_attributes_agg() -> Column:
    return F.min_by(F.struct(*ATTRIBUTES), order_key()).alias("_first")


def _rollup_aggs(churn: str) -> list[Column]:
    if churn not in ("last", "first"):
        raise ValueError("churn must be 'last' or 'first'")
    churn_day = F.when(_is("CHURN"), F.col("transaction_date"))
    return [
        F.min("transaction_date").alias("signup_date"),
        (F.max(churn_day) if churn == "last" else F.min(churn_day)).alias("churn_date"),
        F.max(_is("CHURN").cast("int")).alias("is_churned"),
        F.max(_is("UPGRADE").cast("int")).alias("ever_upgraded"),
        F.max(_is("REDUCTION").cast("int")).alias("ever_reduced"),
        F.min(F.when(_is("INITIAL"), F.col("subscription_type"))).alias("initial_tier"),
        # Latest row in ORDER, even a churn and even when its values are NULL;
        # an undated row counts as latest.
        F.max_by(F.struct("subscription_type", "subscription_price"), order_key()).alias("_latest"),
    ]


def _rollup_columns() -> list[Column]:
    return [
        F.col("signup_date"),
        F.col("churn_date"),
        F.col("is_churned"),
        F.col("ever_upgraded"),
        F.col("ever_reduced"),
        F.col("initial_tier"),
        F.col("_latest.subscription_type").alias("current_tier"),
        F.col("_latest.subscription_price").alias("current_price"),
    ]


def first_attributes(clean: DataFrame) -> DataFrame:
    """Country, gender, age group and channel from each customer's earliest
    row (day ascending, undated last, then ``event_seq``), as they stand
    there.  Rows with a NULL customer are ignored."""
    return (
        clean.where(F.col("cust_id").isNotNull())
        .groupBy("cust_id")
        .agg(_first_attributes_agg())
        .select("cust_id", *[F.col(f"_first.{a}").alias(a) for a in ATTRIBUTES])
    )


def lifecycle_rollup(clean: DataFrame, churn: str = "last") -> DataFrame:
    """Sign-up and churn dates, 0/1 flags, first tier and latest tier and price.

    ``signup_date`` is the earliest date of any row; ``churn_date`` the last
    (or, with ``churn='first'``, the first) CHURN date; ``initial_tier`` the
    alphabetically smallest tier among INITIAL rows.
    """
    return (
        clean.where(F.col("cust_id").isNotNull())
        .groupBy("cust_id")
        .agg(*_rollup_aggs(churn))
        .select("cust_id", *_rollup_columns())
    )


def customer_summary(
    clean: DataFrame, as_of: _dt.date | str = AS_OF_DEFAULT, churn: str = "last"
) -> DataFrame:
    """One row per customer: first attributes, lifecycle rollup and tenure.

    ``tenure_days`` runs from ``signup_date`` to ``churn_date``, or to
    ``as_of`` for customers who never churned; it includes gaps between
    lifecycles and is negative for sign-ups after ``as_of`` (which removes
    no rows).  A customer who churned and came back keeps ``is_churned`` 1.
    One aggregation: one shuffle of the clean ledger, combined map-side.
    """
    as_of_col = F.lit(as_of).cast("date")
    return (
        clean.where(F.col("cust_id").isNotNull())
        .groupBy("cust_id")
        .agg(_first_attributes_agg(), *_rollup_aggs(churn))
        .select(
            "cust_id",
            *[F.col(f"_first.{a}").alias(a) for a in ATTRIBUTES],
            *_rollup_columns(),
            F.datediff(F.coalesce(F.col("churn_date"), as_of_col), F.col("signup_date"))
            .cast("int")
            .alias("tenure_days"),
        )
    )


def customer_summary_first_churn(clean: DataFrame, as_of: _dt.date | str = AS_OF_DEFAULT) -> DataFrame:
    """The customer summary with ``churn_date`` taken as the first churn."""
    return customer_summary(clean, as_of, churn="first")


def customer_snapshot_at(clean: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """The customer summary as it stood on ``as_of``: only rows dated on or
    before that day count, so later arrivals never change a past snapshot.
    The date filter sits below the aggregation and reaches the scan."""
    kept = clean.where(F.col("transaction_date") <= F.lit(as_of).cast("date"))
    return customer_summary(kept, as_of)

