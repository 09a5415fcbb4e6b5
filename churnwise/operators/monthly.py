"""Month-end customer state and the revenue views built on it.

:func:`customer_monthly_state` expands each customer into one row per month
from their first dated month through the end of the observation window, with
the tier, price, country and subscribed flag standing at month end.  It never
joins a month grid to the ledger: the last row of each (customer, month) is a
partial aggregate, and each such row is carried forward to the month before
the customer's next event month with ``sequence`` + ``explode``.  The window
that finds the next event month runs over at most one row per customer and
month, so a hot account costs no more than any other.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.expressions import mean_round, month_of, pct

MONTHS_THROUGH_DEFAULT = _dt.date(2022, 12, 31)
MONEY = "decimal(20,2)"
#: What stands at a month's end.
STATE = ["is_active", "subscription_type", "subscription_price", "customer_country"]
#: What a month-end state can carry of its customer's past: their first month, and whether and in
#: which country they were subscribed at the end of the month before.
PAST = ["_first_month", "_open_active", "_open_country"]


def _is(value: str) -> Column:
    return F.col("transaction_type").eqNullSafe(F.lit(value))


def with_past(state: DataFrame) -> DataFrame:
    """Add the columns :data:`PAST` to month-end states.

    States built with ``keep_past`` have them already and are returned as they are; finding
    them afterwards sorts one row per customer and month.
    """
    if all(c in state.columns for c in PAST):
        return state
    months = Window.partitionBy("cust_id").orderBy("month")
    past = [F.min("month").over(months), F.lag("is_active").over(months), F.lag("customer_country").over(months)]
    return state.withColumns(dict(zip(PAST, past)))


def customer_monthly_state(
    clean: DataFrame,
    through: _dt.date | str = MONTHS_THROUGH_DEFAULT,
    keep_past: bool = False,
    columns: Sequence[str] = STATE,
) -> DataFrame:
    """One row per customer and month from the month of their earliest dated
    row through the month of ``through``: the latest row dated on or before
    the month's last day decides ``is_active`` (0 after a CHURN), tier, price
    and country.  Undated rows and rows after ``through`` are ignored.

    With ``keep_past`` the columns :data:`PAST` are added, found while a customer still has one
    row per month with events.  Only the named ``columns`` of the state are moved and returned;
    the past country needs ``customer_country`` among them."""
    end = F.lit(through).cast("date")
    dated = clean.where(
        F.col("cust_id").isNotNull() & F.col("transaction_date").isNotNull() & (F.col("transaction_date") <= end)
    )
    monthly = dated.groupBy("cust_id", month_of("transaction_date").alias("month")).agg(
        F.max_by(
            F.struct(
                (~_is("CHURN")).cast("int").alias("is_active"), *[c for c in STATE[1:] if c in columns]
            ),
            F.struct("transaction_date", "event_seq"),
        ).alias("_s")
    )
    months = Window.partitionBy("cust_id").orderBy("month")
    has_country = "customer_country" in columns
    spans = monthly.select("cust_id", "month", "_s.*").select(
        "*",
        F.col("month").alias("_since"),
        F.coalesce(F.add_months(F.lead("month").over(months), -1), month_of(end)).alias("_until"),
        F.min("month").over(months).alias("_first_month"),
        F.lag("is_active").over(months).alias("_active_before"),
        *([F.lag("customer_country").over(months).alias("_country_before")] if has_country else []),
    )
    state = spans.withColumn("month", F.explode(F.sequence("_since", "_until", F.expr("INTERVAL 1 MONTH"))))
    changed = F.col("month") == F.col("_since")
    past = [
        "_first_month",
        F.when(changed, F.col("_active_before")).otherwise(F.col("is_active")).alias("_open_active"),
    ]
    if has_country:
        past.append(F.when(changed, F.col("_country_before")).otherwise(F.col("customer_country")).alias("_open_country"))
    return state.select("cust_id", "month", *[c for c in STATE if c in columns], *(past if keep_past else []))


def lifetime_revenue(state: DataFrame) -> DataFrame:
    """Revenue each customer has brought: the monthly price for every
    month-end they were subscribed."""
    active = F.col("is_active") == 1
    return state.groupBy("cust_id").agg(
        F.count_if(active).alias("months_active"),
        F.coalesce(F.sum(F.when(active, F.col("subscription_price"))), F.lit(0)).cast(MONEY).alias(
            "lifetime_revenue"
        ),
        F.min("month").alias("first_month"),
        F.max(F.when(active, F.col("month"))).alias("last_active_month"),
    )


def channel_lifetime_value(lifetime: DataFrame, attributes: DataFrame) -> DataFrame:
    """Mean revenue and subscribed months per customer for each channel.
    Both inputs hold one row per customer, so the join has no hot key."""
    joined = lifetime.join(attributes.select("cust_id", "referral_type"), "cust_id")
    return (
        joined.groupBy("referral_type")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            mean_round(F.col("lifetime_revenue"), 2, scale=2).cast("double").alias("avg_lifetime_revenue"),
            mean_round(F.col("months_active"), 1).cast("double").alias("avg_months_active"),
            F.sum("lifetime_revenue").cast("decimal(30,2)").alias("total_revenue"),
        )
        .orderBy(F.col("avg_lifetime_revenue").desc_nulls_last(), F.col("referral_type").asc_nulls_last())
    )


def cohort_mrr_matrix(state: DataFrame) -> DataFrame:
    """MRR and subscribers of each monthly sign-up cohort by months since
    sign-up.  Every customer has a row for each month from their first, so
    the group size is the cohort size."""
    past = state if "_first_month" in state.columns else with_past(state)
    aged = past.withColumnRenamed("_first_month", "cohort_month").withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int")
    )
    active = F.col("is_active") == 1
    return (
        aged.groupBy("cohort_month", "months_since")
        .agg(
            F.count(F.lit(1)).alias("cohort_size"),
            F.count_if(active).alias("active_customers"),
            F.coalesce(F.sum(F.when(active, F.col("subscription_price"))), F.lit(0)).cast(MONEY).alias("mrr"),
        )
        .orderBy("cohort_month", "months_since")
    )


def monthly_churn_rate(state: DataFrame) -> DataFrame:
    """Share of each country's subscribers at the end of one month who are
    cancelled at the end of the next.  The opening state is the customer's
    row for the month before; they count under its country."""
    opened = with_past(state).where(F.col("_open_active") == 1)
    opening = F.count(F.lit(1))
    churned = F.count_if(F.col("is_active") == 0)
    return (
        opened.groupBy(F.col("_open_country").alias("customer_country"), "month")
        .agg(
            opening.alias("opening_customers"),
            churned.alias("churned_customers"),
            pct(churned, opening).cast("double").alias("churn_rate_pct"),
        )
        .orderBy(F.col("customer_country").asc_nulls_last(), "month")
    )


def active_subscribers_by_month(state: DataFrame) -> DataFrame:
    """Subscribers and MRR standing at each month end, per country."""
    return (
        state.where(F.col("is_active") == 1)
        .groupBy("customer_country", "month")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.sum("subscription_price").cast(MONEY).alias("mrr"),
        )
        .orderBy(F.col("customer_country").asc_nulls_last(), "month")
    )


# --------------------------------------------------------------------------- #
# Reference SQL (DuckDB) over a ``clean`` CTE: a month grid joined to the
# latest row on or before each month end.
# --------------------------------------------------------------------------- #

CUSTOMER_MONTHLY_STATE_SQL = """
WITH d AS (SELECT * FROM clean WHERE cust_id IS NOT NULL AND transaction_date IS NOT NULL
           AND transaction_date <= DATE '2022-12-31'),
firsts AS (SELECT cust_id, CAST(date_trunc('month', min(transaction_date)) AS DATE) AS m0 FROM d GROUP BY cust_id),
grid AS (SELECT cust_id, CAST(unnest(generate_series(m0, DATE '2022-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
         FROM firsts),
cand AS (
  SELECT g.cust_id, g.month, d.transaction_type, d.subscription_type, d.subscription_price, d.customer_country,
    row_number() OVER (PARTITION BY g.cust_id, g.month ORDER BY d.transaction_date DESC, d.event_seq DESC) AS rn
  FROM grid g JOIN d ON d.cust_id = g.cust_id
   AND d.transaction_date <= (g.month + INTERVAL 1 MONTH - INTERVAL 1 DAY))
SELECT cust_id, month,
  CASE WHEN transaction_type = 'CHURN' THEN 0 ELSE 1 END::INTEGER AS is_active,
  subscription_type, subscription_price, customer_country
FROM cand WHERE rn = 1
"""

LIFETIME_REVENUE_SQL = """
SELECT cust_id, count(*) FILTER (WHERE is_active = 1) AS months_active,
  CAST(coalesce(sum(subscription_price) FILTER (WHERE is_active = 1), 0) AS DECIMAL(20,2)) AS lifetime_revenue,
  min(month) AS first_month, max(month) FILTER (WHERE is_active = 1) AS last_active_month
FROM state GROUP BY cust_id
"""

COHORT_MRR_MATRIX_SQL = """
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
  count(*) AS cohort_size, count(*) FILTER (WHERE is_active = 1) AS active_customers,
  CAST(coalesce(sum(subscription_price) FILTER (WHERE is_active = 1), 0) AS DECIMAL(20,2)) AS mrr
FROM (SELECT *, min(month) OVER (PARTITION BY cust_id) AS cohort_month FROM state) s
GROUP BY ALL
"""

ACTIVE_SUBSCRIBERS_BY_MONTH_SQL = """
SELECT customer_country, month, count(*) AS active_customers,
  CAST(sum(subscription_price) AS DECIMAL(20,2)) AS mrr
FROM state WHERE is_active = 1 GROUP BY ALL
"""

MONTHLY_CHURN_RATE_SQL = """
SELECT o.customer_country, m.month, count(*) AS opening_customers,
  count(*) FILTER (WHERE m.is_active = 0) AS churned_customers,
  CAST((2 * count(*) FILTER (WHERE m.is_active = 0) * 1000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10
    AS churn_rate_pct
FROM state m JOIN state o ON o.cust_id = m.cust_id AND o.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
WHERE o.is_active = 1 GROUP BY ALL
"""

CHANNEL_LIFETIME_VALUE_SQL = """
WITH lt AS (SELECT cust_id, count(*) FILTER (WHERE is_active = 1) AS months_active,
              coalesce(sum(subscription_price) FILTER (WHERE is_active = 1), 0) AS lifetime_revenue
            FROM state GROUP BY cust_id),
attr AS (SELECT DISTINCT ON (cust_id) cust_id, referral_type FROM clean WHERE cust_id IS NOT NULL
         ORDER BY cust_id, transaction_date ASC NULLS LAST, event_seq)
SELECT referral_type, count(*) AS customers,
  CAST((2 * sum(CAST(lifetime_revenue * 100 AS HUGEINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
    AS avg_lifetime_revenue,
  CAST((2 * sum(months_active) * 10 + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS avg_months_active,
  CAST(sum(lifetime_revenue) AS DECIMAL(30,2)) AS total_revenue
FROM lt JOIN attr USING (cust_id) GROUP BY referral_type
"""
