"""Approximate answers with stated error bounds, for very large ledgers.

- Distinct customers use HyperLogLog++ (``approx_count_distinct``) with a
  relative standard deviation of 1%, so a 5% error is five standard
  deviations away; repeated rows and customers never inflate a sketch.
- Tenure quantiles use Spark's Greenwald-Khanna ``percentile_approx`` with an
  accuracy of 10 000, a rank error of at most 0.01% of the group size.
- The monthly price mix keeps a partial count per (month, price) on every
  map task.  Distinct prices per month are few (list prices and discounts),
  so the aggregation state is as small as a frequent-items sketch would be,
  and the counts are exact, well inside the stated 1% bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.expressions import month_of

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_customers_by_country(std: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers per country value and month."""
    return (
        std.where(F.col("cust_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("customer_country", month_of("transaction_date").alias("month"))
        .agg(F.approx_count_distinct("cust_id", rsd).alias("approx_customers"))
        .orderBy(F.col("customer_country").asc_nulls_last(), "month")
    )


def approx_tenure_percentiles(summary: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Quartiles and the 90th percentile of tenure per channel; ``n`` exact."""
    q = F.percentile_approx("tenure_days", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        summary.where(F.col("tenure_days").isNotNull())
        .groupBy("referral_type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "referral_type",
            "n",
            *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(("p25", "p50", "p75", "p90"))],
        )
        .orderBy(F.col("n").desc())
    )


def approx_monthly_price_mix(std: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Prices charged in at least ``min_share`` of a month's rows, with their
    row counts."""
    rows = std.where(F.col("transaction_date").isNotNull() & F.col("subscription_price").isNotNull()).select(
        month_of("transaction_date").alias("month"), "subscription_price"
    )
    per_price = rows.groupBy("month", "subscription_price").agg(F.count(F.lit(1)).alias("approx_rows"))
    per_month = rows.groupBy("month").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_price.join(per_month, "month")
        .where(F.col("approx_rows") >= F.col("_n") * F.lit(min_share))
        .select("month", "subscription_price", "approx_rows")
        .orderBy("month", F.col("approx_rows").desc())
    )
