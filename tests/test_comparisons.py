"""Comparisons over time against statements that spell out every pair."""

from __future__ import annotations

import pytest

from churnwise.plans import jobs
from tests.compare import same_rows

RETENTION_SQL = """
SELECT a.customer_country, b.month, count(*) AS customers, sum(a.subscription_price) AS start_mrr,
  sum(b.is_active * coalesce(b.subscription_price, 0)) AS end_mrr,
  sum(least(a.subscription_price, b.is_active * coalesce(b.subscription_price, 0))) AS kept_mrr
FROM state a JOIN state b ON a.cust_id = b.cust_id AND b.month = a.month + INTERVAL 12 MONTH
WHERE a.is_active = 1 AND a.subscription_price IS NOT NULL AND (b.is_active = 0 OR b.subscription_price IS NOT NULL)
GROUP BY ALL
"""

RISES_SQL = """
WITH rise AS (
  SELECT *, lag(list_price) OVER (PARTITION BY customer_country, subscription_type ORDER BY valid_from, plan_id) AS old_price FROM plan_catalog),
span AS (
  SELECT plan_id, customer_country AS c, subscription_type AS t, valid_from - 90 AS d0, valid_from - 1 AS d1, 'b' AS w FROM rise WHERE list_price > old_price
  UNION ALL SELECT plan_id, customer_country, subscription_type, valid_from, valid_from + 89, 'a' FROM rise WHERE list_price > old_price),
ledger AS (SELECT * FROM clean WHERE cust_id IS NOT NULL AND transaction_date IS NOT NULL),
latest AS (
  SELECT plan_id, w, d0, d1, c, t, cust_id, arg_max({'k': transaction_type, 'c': customer_country, 't': subscription_type}, (transaction_date, event_seq)) AS s
  FROM span JOIN ledger ON transaction_date < d0 GROUP BY ALL),
held AS (SELECT * FROM latest WHERE s.c = c AND s.t = t AND s.k IS DISTINCT FROM 'CHURN'),
found AS (
  SELECT plan_id, w,
    (SELECT count(DISTINCT event_seq) FROM ledger WHERE transaction_type = 'INITIAL' AND customer_country = c AND subscription_type = t AND transaction_date BETWEEN d0 AND d1) AS signups,
    (SELECT count(*) FROM held h WHERE h.plan_id = span.plan_id AND h.w = span.w) AS customers,
    (SELECT count(*) FROM held h WHERE h.plan_id = span.plan_id AND h.w = span.w AND h.cust_id IN
      (SELECT l.cust_id FROM ledger l WHERE l.transaction_type = 'CHURN' AND l.transaction_date BETWEEN span.d0 AND span.d1)) AS churned
  FROM span)
SELECT b.plan_id, r.customer_country, r.subscription_type, r.valid_from AS rise_date, r.old_price, r.list_price AS new_price, b.signups AS signups_before,
  a.signups AS signups_after, b.customers AS customers_before, b.churned AS churned_before, a.customers AS customers_after, a.churned AS churned_after
FROM found b JOIN found a ON a.plan_id = b.plan_id AND a.w = 'a' AND b.w = 'b' JOIN rise r ON r.plan_id = b.plan_id
"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_price_rises_equal_the_statement(spark, data_root, folder):
    ok, detail = same_rows(jobs.price_rise_response(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", RISES_SQL)
    assert ok, detail


def test_revenue_retention_equals_a_join_of_both_months(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.001"
    jobs.customer_monthly_state(spark, data_dir).write.parquet(f"{scratch_dir}/state")
    found = jobs.net_revenue_retention(spark, data_dir)
    sql = RETENTION_SQL.replace("state", f"'{scratch_dir}/state/*.parquet'")
    ok, detail = same_rows(found.drop("net_retention_pct", "gross_retention_pct"), data_dir, sql)
    assert ok, detail
    assert found.where("gross_retention_pct > least(net_retention_pct, 100) or net_retention_pct is null and start_mrr > 0").isEmpty()


def test_mix_effects_add_up_to_the_change(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    summary = jobs.summary(spark, data_dir).where("signup_date <= date'2022-07-04'")
    rate = {r.y: r.r for r in summary.selectExpr("year(signup_date) y", "if(tenure_days >= 180 or is_churned = 0, 1, 0) k").groupBy("y").agg({"k": "avg"}).toDF("y", "r").collect()}
    effects = jobs.cohort_mix_effect(spark, data_dir).groupBy("cohort_year").agg({"mix_effect": "sum", "within_effect": "sum"}).collect()
    years = sorted(rate)
    assert {r.cohort_year for r in effects} == set(years[1:])
    for r in effects:
        before = rate[years[years.index(r.cohort_year) - 1]]
        assert abs(r["sum(mix_effect)"] + r["sum(within_effect)"] - (rate[r.cohort_year] - before)) < 1e-9
