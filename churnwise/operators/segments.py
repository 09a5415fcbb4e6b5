"""Churn by customer segment: survival curves per market, demographics and a
country x channel x tier cube with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.expressions import mean_round, pct
from churnwise.functions.reference_sql import sql_mean, sql_pct


def survival_curve(summary: DataFrame, group: str) -> DataFrame:
    """Kaplan-Meier survival per value of the column ``group``, one row per tenure day with at
    least one churn.  Active customers are censored at their tenure.

    Customers are first counted per (group, tenure day); the at-risk
    count is a reverse running sum and the survival a running product over
    that small table, bounded per group by the number of distinct
    tenures.
    """
    counted = (
        summary.where(F.col("tenure_days").isNotNull() & (F.col("tenure_days") >= 0))
        .groupBy(group, F.col("tenure_days").alias("tenure_day"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("is_churned").cast("bigint").alias("churned"),
        )
    )
    from_here_on = (
        Window.partitionBy(group)
        .orderBy(F.col("tenure_day").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    events = counted.withColumn("at_risk", F.sum("_n").over(from_here_on).cast("bigint")).where(
        F.col("churned") > 0
    )
    so_far = (
        Window.partitionBy(group)
        .orderBy("tenure_day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    factor = F.lit(1.0) - F.col("churned").cast("double") / F.col("at_risk").cast("double")
    return events.select(
        group,
        F.col("tenure_day").cast("int").alias("tenure_day"),
        "at_risk",
        "churned",
        F.product(factor).over(so_far).alias("survival"),
    ).orderBy(F.col(group).asc_nulls_last(), "tenure_day")


def survival_curve_by_country(summary: DataFrame) -> DataFrame:
    """Kaplan-Meier survival per market."""
    return survival_curve(summary, "customer_country")


def churn_by_demographics(summary: DataFrame) -> DataFrame:
    """Size, churn and mean tenure per (gender, age group), values as given."""
    total = F.count(F.lit(1))
    churned = F.sum("is_churned").cast("bigint")
    return (
        summary.groupBy("customer_gender", "age_group")
        .agg(
            total.alias("total_customers"),
            churned.alias("churned_customers"),
            pct(churned, total).cast("double").alias("churn_rate_pct"),
            mean_round(F.col("tenure_days"), 0).cast("double").alias("avg_tenure_days"),
        )
        .orderBy(F.col("customer_gender").asc_nulls_last(), F.col("age_group").asc_nulls_last())
    )


def churn_by_segment_cube(summary: DataFrame) -> DataFrame:
    """Churn of every combination of country, channel and current tier with
    all subtotals and the grand total (``cube``).  ``rolled_up`` is the
    grouping id: 4 country, 2 channel, 1 tier; a rolled-up column is NULL
    while a NULL in a kept column is a real value."""
    total = F.count(F.lit(1))
    churned = F.sum("is_churned").cast("bigint")
    return (
        summary.cube("customer_country", "referral_type", "current_tier")
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            total.alias("total_customers"),
            churned.alias("churned_customers"),
            pct(churned, total).cast("double").alias("churn_rate_pct"),
        )
        .select(
            "customer_country",
            "referral_type",
            "current_tier",
            "rolled_up",
            "total_customers",
            "churned_customers",
            "churn_rate_pct",
        )
        .orderBy("rolled_up", F.col("total_customers").desc())
    )


# --------------------------------------------------------------------------- #
# Reference SQL (DuckDB) over a ``summary`` CTE.
# --------------------------------------------------------------------------- #

SURVIVAL_CURVE_BY_COUNTRY_SQL = """
WITH s AS (SELECT * FROM summary WHERE tenure_days IS NOT NULL AND tenure_days >= 0),
t AS (SELECT DISTINCT customer_country, tenure_days AS t FROM s WHERE is_churned = 1),
k AS (
  SELECT t.customer_country, t.t,
    (SELECT count(*) FROM s WHERE s.customer_country IS NOT DISTINCT FROM t.customer_country
       AND s.tenure_days >= t.t) AS at_risk,
    (SELECT count(*) FROM s WHERE s.customer_country IS NOT DISTINCT FROM t.customer_country
       AND s.tenure_days = t.t AND s.is_churned = 1) AS churned
  FROM t)
SELECT customer_country, CAST(t AS INTEGER) AS tenure_day, at_risk, churned,
  exp(sum(ln(1 - churned / at_risk)) OVER (PARTITION BY customer_country ORDER BY t)) AS survival
FROM k
"""

CHURN_BY_DEMOGRAPHICS_SQL = f"""
SELECT customer_gender, age_group, count(*) AS total_customers, sum(is_churned)::BIGINT AS churned_customers,
  {sql_pct('sum(is_churned)', 'count(*)')} AS churn_rate_pct, {sql_mean('tenure_days', 0)} AS avg_tenure_days
FROM summary GROUP BY ALL
"""

CHURN_BY_SEGMENT_CUBE_SQL = f"""
SELECT customer_country, referral_type, current_tier,
  CAST(grouping(customer_country, referral_type, current_tier) AS INTEGER) AS rolled_up,
  count(*) AS total_customers, sum(is_churned)::BIGINT AS churned_customers,
  {sql_pct('sum(is_churned)', 'count(*)')} AS churn_rate_pct
FROM summary GROUP BY CUBE (customer_country, referral_type, current_tier)
"""
