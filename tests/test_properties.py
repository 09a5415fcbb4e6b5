"""Laws the results must obey, and the shape of the physical plans."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from churnwise.operators import approx, cleaning, customers, segments
from churnwise.plans import jobs
from churnwise.sources.ledger import read_ledger


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return read_ledger(spark, data_dir)


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.build_clean_ledger(raw).cache()


@pytest.fixture(scope="module")
def summary(clean):
    return customers.customer_summary(clean).cache()


def test_duplicate_removal_is_idempotent_and_only_drops_churns(raw):
    std = cleaning.standardize(raw)
    once = cleaning.drop_duplicate_churns(std)
    twice = cleaning.drop_duplicate_churns(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    dropped = std.exceptAll(once)
    assert dropped.where(F.col("transaction_type") != "CHURN").count() == 0


def test_result_does_not_depend_on_partitioning(raw, clean):
    shuffled = cleaning.build_clean_ledger(raw.repartition(7, F.rand(3)))
    assert sorted(shuffled.collect()) == sorted(clean.collect())


def test_first_churn_tenure_never_exceeds_last_churn_tenure(clean, summary):
    first = customers.customer_summary_first_churn(clean).select("cust_id", F.col("tenure_days").alias("t1"))
    joined = summary.join(first, "cust_id")
    assert joined.where(F.col("t1") > F.col("tenure_days")).count() == 0


def test_survival_is_monotone_and_bounded(summary):
    rows = segments.survival_curve_by_country(summary).collect()
    by_country = {}
    for r in rows:
        assert 0.0 <= r.survival <= 1.0
        by_country.setdefault(r.customer_country, []).append((r.tenure_day, r.survival))
    for points in by_country.values():
        values = [s for _, s in sorted(points)]
        assert all(a >= b for a, b in zip(values, values[1:]))


def test_cube_levels_add_to_the_grand_total(summary):
    cube = segments.churn_by_segment_cube(summary)
    n = summary.count()
    for r in cube.groupBy("rolled_up").agg(F.sum("total_customers").alias("t")).collect():
        assert r.t == n


def test_approximate_answers_stay_in_bounds(raw, summary):
    std = cleaning.standardize(raw)
    rows = std.where("cust_id IS NOT NULL AND transaction_date IS NOT NULL")
    exact = rows.groupBy("customer_country", F.trunc("transaction_date", "month").alias("month")).agg(
        F.count_distinct("cust_id").alias("e")
    )
    est = approx.approx_customers_by_country(std)
    both = est.join(exact, [est["customer_country"].eqNullSafe(exact["customer_country"]), est["month"] == exact["month"]])
    assert both.count() == exact.count() == est.count()
    assert both.where(F.abs(F.col("approx_customers") - F.col("e")) > F.col("e") * 0.05).count() == 0

    q = approx.approx_tenure_percentiles(summary).collect()
    values = {}
    for r in summary.where("tenure_days IS NOT NULL").select("referral_type", "tenure_days").collect():
        values.setdefault(r.referral_type, []).append(r.tenure_days)
    for r in q:
        v = values[r.referral_type]
        n = len(v)
        assert r.n == n
        for p, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            below = sum(1 for x in v if x < got)
            at_or_below = sum(1 for x in v if x <= got)
            assert below <= -(-(p * n + 0.01 * n) // 1)
            assert at_or_below >= (p * n - 0.01 * n) // 1


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


PLAN_JOBS = [
    "clean_ledger",
    "customer_summary",
    "channel_retention",
    "net_revenue_by_country",
    "mrr_trend",
    "customer_monthly_state",
    "activity_after_churn",
    "customer_journey_paths",
    "churn_gaps",
    "reseller_share",
    "price_off_list",
]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plans_stay_in_the_jvm_and_never_cross_join(spark, data_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, data_dir))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def test_journey_paths_limit_rows_before_the_shuffle(spark, data_dir):
    plan = plan_text(jobs.customer_journey_paths(spark, data_dir))
    assert "WindowGroupLimit" in plan


def test_price_list_is_broadcast(spark, data_dir):
    plan = plan_text(jobs.price_off_list(spark, data_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def _scans(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("FileScan")


def test_mrr_trend_builds_the_ledger_once(spark, data_dir):
    """The trend reads the monthly movement once: no self-join, no subquery
    that would build the cleaned ledger again."""
    movement = jobs.net_revenue_by_country(spark, data_dir)
    assert _scans(jobs.mrr_trend(spark, data_dir)) == _scans(movement)
