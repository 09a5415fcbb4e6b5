"""Questions about the shape of customers' histories: country moves, activity
after a cancellation, lifecycle spans, same-day events, opening journeys,
re-activation and time to first upgrade.

Per-customer facts are partial aggregates or windows over the
(customer, day) grain, never a window over a customer's raw rows, so a single
very large account stays spread over many tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.expressions import AS_OF_DEFAULT, order_key, pct
from churnwise.operators.history import with_last_before


def _is(value: str) -> Column:
    return F.col("transaction_type").eqNullSafe(F.lit(value))


def _dated(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("cust_id").isNotNull() & F.col("transaction_date").isNotNull())


def country_movers(clean: DataFrame) -> DataFrame:
    """Customers whose rows name at least two distinct countries (compared
    exactly), with the first and last non-NULL country in history order."""
    has_country = F.col("customer_country").isNotNull()
    return (
        clean.where(F.col("cust_id").isNotNull())
        .groupBy("cust_id")
        .agg(
            F.count_distinct("customer_country").alias("n_countries"),
            F.min_by("customer_country", F.when(has_country, order_key())).alias("first_country"),
            F.max_by("customer_country", F.when(has_country, order_key())).alias("last_country"),
        )
        .where(F.col("n_countries") >= 2)
    )


def activity_after_churn(clean: DataFrame) -> DataFrame:
    """UPGRADE and REDUCTION rows whose latest earlier INITIAL-or-CHURN row
    (in history order, same-day rows by ``event_seq``) is a CHURN, with that
    churn's date."""
    marker = F.col("transaction_type").isin("INITIAL", "CHURN")
    marked = with_last_before(_dated(clean), marker, ["transaction_type", "transaction_date"], "_m")
    return marked.where(
        F.col("transaction_type").isin("UPGRADE", "REDUCTION") & (F.col("_m.transaction_type") == "CHURN")
    ).select(
        "event_seq",
        "cust_id",
        "transaction_type",
        "transaction_date",
        F.col("_m.transaction_date").alias("churn_date"),
    )


def lifecycle_spans(clean: DataFrame, as_of: _dt.date | str = AS_OF_DEFAULT) -> DataFrame:
    """One row per customer lifecycle (``lifecycle_num`` >= 1): start, first
    cancellation, number of events and length in days (to ``as_of`` while
    open)."""
    return (
        clean.where(F.col("cust_id").isNotNull() & (F.col("lifecycle_num") >= 1))
        .groupBy("cust_id", "lifecycle_num")
        .agg(
            F.min("transaction_date").alias("start_date"),
            F.min(F.when(_is("CHURN"), F.col("transaction_date"))).alias("churn_date"),
            F.count(F.lit(1)).alias("events"),
        )
        .withColumn(
            "span_days",
            F.datediff(F.coalesce("churn_date", F.lit(as_of).cast("date")), "start_date").cast("int"),
        )
    )


def same_day_events(clean: DataFrame) -> DataFrame:
    """(customer, day) groups with at least two rows, with the sorted distinct
    types involved.  The type set of a group is bounded by the few type
    spellings, however many rows the day holds."""
    return (
        _dated(clean)
        .groupBy("cust_id", "transaction_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array_sort(F.collect_set("transaction_type")).alias("types"),
        )
        .where(F.col("n_rows") >= 2)
    )


def customer_journey_paths(clean: DataFrame, steps: int = 4) -> DataFrame:
    """The most common opening sequences of event types: each customer's
    first ``steps`` rows in history order, NULL types kept.

    ``row_number() <= steps`` is planned with a window group limit, which
    keeps only the first ``steps`` rows per customer in every map task before
    the shuffle, so a huge account ships a handful of rows.
    """
    w = Window.partitionBy("cust_id").orderBy(
        F.col("transaction_date").asc_nulls_last(), F.col("event_seq")
    )
    first_rows = (
        clean.where(F.col("cust_id").isNotNull())
        .select("cust_id", "transaction_type", F.row_number().over(w).alias("_step"))
        .where(F.col("_step") <= steps)
    )
    paths = first_rows.groupBy("cust_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("_step", "transaction_type"))),
            lambda s: s["transaction_type"],
        ).alias("path")
    )
    total = paths.select(F.count(F.lit(1))).scalar()
    counted = paths.groupBy("path").agg(F.count(F.lit(1)).alias("n_customers"))
    return counted.withColumn(
        "pct_customers", pct(F.col("n_customers"), total, places=2).cast("double")
    ).orderBy(F.col("n_customers").desc())


def reactivation_rate(clean: DataFrame, attributes: DataFrame) -> DataFrame:
    """Per market (the customer's first country): churned customers, those
    who later sign up again, the share, and the median days away before
    the first return.  Computed on the customer-day table: one window per
    customer over at most one row per day."""
    days = (
        _dated(clean)
        .groupBy("cust_id", "transaction_date")
        .agg(
            F.coalesce(F.bool_or(_is("CHURN")), F.lit(False)).alias("has_churn"),
            F.coalesce(F.bool_or(_is("INITIAL")), F.lit(False)).alias("has_initial"),
        )
        .withColumn(
            "first_churn",
            F.min(F.when(F.col("has_churn"), F.col("transaction_date"))).over(Window.partitionBy("cust_id")),
        )
    )
    per_customer = (
        days.where(F.col("first_churn").isNotNull())
        .groupBy("cust_id")
        .agg(
            F.first("first_churn").alias("first_churn"),
            F.min(
                F.when(
                    F.col("has_initial") & (F.col("transaction_date") > F.col("first_churn")),
                    F.col("transaction_date"),
                )
            ).alias("returned_on"),
        )
        .withColumn("days_away", F.datediff("returned_on", "first_churn"))
    )
    joined = per_customer.join(attributes.select("cust_id", "customer_country"), "cust_id", "left")
    churned = F.count(F.lit(1))
    returned = F.count("returned_on")
    return (
        joined.groupBy("customer_country")
        .agg(
            churned.alias("churned_customers"),
            returned.alias("returned_customers"),
            pct(returned, churned).cast("double").alias("return_rate_pct"),
            F.round(F.percentile("days_away", 0.5).cast("decimal(20,1)"), 0).cast("double").alias(
                "median_days_away"
            ),
        )
        .orderBy(F.col("customer_country").asc_nulls_last())
    )


def time_to_first_upgrade(summary: DataFrame, clean: DataFrame) -> DataFrame:
    """Per channel: customers, those who upgrade, the share, and the median
    and 90th percentile of days from sign-up to first upgrade (exact,
    interpolated).  The first upgrade is a partial aggregate per customer
    joined to the summary, both one row per customer."""
    first_up = (
        clean.where(F.col("cust_id").isNotNull() & _is("UPGRADE"))
        .groupBy("cust_id")
        .agg(F.min("transaction_date").alias("_first_upgrade"))
    )
    joined = summary.join(first_up, "cust_id", "left").withColumn(
        "_days",
        F.when(
            F.col("_first_upgrade") >= F.col("signup_date"),
            F.datediff("_first_upgrade", "signup_date"),
        ),
    )
    total = F.count(F.lit(1))
    upgraded = F.count("_days")
    q = F.percentile("_days", [0.5, 0.9])
    return (
        joined.groupBy("referral_type")
        .agg(
            total.alias("total_customers"),
            upgraded.alias("upgraded_customers"),
            pct(upgraded, total).cast("double").alias("upgrade_pct"),
            q.alias("_q"),
        )
        .select(
            "referral_type",
            "total_customers",
            "upgraded_customers",
            "upgrade_pct",
            F.round(F.col("_q")[0], 0).alias("median_days_to_upgrade"),
            F.round(F.col("_q")[1], 0).alias("p90_days_to_upgrade"),
        )
        .orderBy(F.col("total_customers").desc(), F.col("referral_type").asc_nulls_last())
    )


# --------------------------------------------------------------------------- #
# Reference SQL (DuckDB) over ``clean`` / ``summary`` CTEs.
# --------------------------------------------------------------------------- #

COUNTRY_MOVERS_SQL = """
SELECT cust_id, count(DISTINCT customer_country) AS n_countries,
  (array_agg(customer_country ORDER BY transaction_date ASC NULLS LAST, event_seq)
     FILTER (WHERE customer_country IS NOT NULL))[1] AS first_country,
  (array_agg(customer_country ORDER BY transaction_date DESC NULLS FIRST, event_seq DESC)
     FILTER (WHERE customer_country IS NOT NULL))[1] AS last_country
FROM clean WHERE cust_id IS NOT NULL GROUP BY cust_id HAVING count(DISTINCT customer_country) >= 2
"""

ACTIVITY_AFTER_CHURN_SQL = """
SELECT event_seq, cust_id, transaction_type, transaction_date, churn_date FROM (
  SELECT *,
    last(CASE WHEN transaction_type IN ('INITIAL', 'CHURN') THEN transaction_type END IGNORE NULLS) OVER w AS mt,
    last(CASE WHEN transaction_type IN ('INITIAL', 'CHURN') THEN transaction_date END IGNORE NULLS) OVER w AS churn_date
  FROM clean WHERE cust_id IS NOT NULL AND transaction_date IS NOT NULL
  WINDOW w AS (PARTITION BY cust_id ORDER BY transaction_date, event_seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) x
WHERE transaction_type IN ('UPGRADE', 'REDUCTION') AND mt = 'CHURN'
"""

LIFECYCLE_SPANS_SQL = """
SELECT cust_id, lifecycle_num, min(transaction_date) AS start_date,
  min(transaction_date) FILTER (WHERE transaction_type = 'CHURN') AS churn_date, count(*) AS events,
  CAST(coalesce(churn_date, DATE '2022-12-31') - start_date AS INTEGER) AS span_days
FROM clean WHERE cust_id IS NOT NULL AND lifecycle_num >= 1 GROUP BY cust_id, lifecycle_num
"""

SAME_DAY_EVENTS_SQL = """
SELECT cust_id, transaction_date, count(*) AS n_rows,
  coalesce(list_sort(list_distinct(list(transaction_type) FILTER (WHERE transaction_type IS NOT NULL))),
           []::VARCHAR[]) AS types
FROM clean WHERE cust_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""

CUSTOMER_JOURNEY_PATHS_SQL = """
WITH p AS (
  SELECT cust_id, list(transaction_type ORDER BY transaction_date ASC NULLS LAST, event_seq) AS h
  FROM clean WHERE cust_id IS NOT NULL GROUP BY cust_id)
SELECT h[1:4] AS path, count(*) AS n_customers,
  CAST((2 * count(*) * 10000 + (SELECT count(*) FROM p)) // (2 * (SELECT count(*) FROM p)) AS DOUBLE) / 100
    AS pct_customers
FROM p GROUP BY ALL
"""

REACTIVATION_RATE_SQL = """
WITH d AS (SELECT * FROM clean WHERE cust_id IS NOT NULL AND transaction_date IS NOT NULL),
fc AS (SELECT cust_id, min(transaction_date) AS f FROM d WHERE transaction_type = 'CHURN' GROUP BY cust_id),
ret AS (SELECT fc.cust_id, fc.f, min(d.transaction_date) AS r FROM fc LEFT JOIN d ON d.cust_id = fc.cust_id
        AND d.transaction_type = 'INITIAL' AND d.transaction_date > fc.f GROUP BY fc.cust_id, fc.f),
attr AS (SELECT DISTINCT ON (cust_id) cust_id, customer_country FROM clean WHERE cust_id IS NOT NULL
         ORDER BY cust_id, transaction_date ASC NULLS LAST, event_seq)
SELECT attr.customer_country, count(*) AS churned_customers, count(r) AS returned_customers,
  CAST((2 * count(r) * 1000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS return_rate_pct,
  round(quantile_cont(r - f, 0.5)) AS median_days_away
FROM ret JOIN attr USING (cust_id) GROUP BY attr.customer_country
"""

TIME_TO_FIRST_UPGRADE_SQL = """
WITH up AS (SELECT cust_id, min(transaction_date) AS u FROM clean
            WHERE transaction_type = 'UPGRADE' AND cust_id IS NOT NULL GROUP BY cust_id),
j AS (SELECT s.*, CASE WHEN u >= signup_date THEN u - signup_date END AS days
      FROM summary s LEFT JOIN up USING (cust_id))
SELECT referral_type, count(*) AS total_customers, count(days) AS upgraded_customers,
  CAST((2 * count(days) * 1000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS upgrade_pct,
  round(quantile_cont(days, 0.5)) AS median_days_to_upgrade,
  round(quantile_cont(days, 0.9)) AS p90_days_to_upgrade
FROM j GROUP BY referral_type
"""
