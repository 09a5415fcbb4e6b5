"""Propensity models: the scored customers and labels follow the rules
exactly (checked against a brute-force SQL statement), and the held-out
ROC AUC beats chance clearly."""

from __future__ import annotations

from churnwise.operators import cleaning, models
from churnwise.operators.customers import customer_summary
from churnwise.sources.ledger import read_ledger
from tests.compare import run_reference

ACTIVE_AND_LABEL_SQL = """
SELECT cust_id,
  CASE WHEN EXISTS (SELECT 1 FROM clean c2 WHERE c2.cust_id = a.cust_id AND c2.transaction_type = 'CHURN'
         AND c2.transaction_date > DATE '2022-06-30' AND c2.transaction_date <= DATE '2022-09-28') THEN 1 ELSE 0 END
    AS label
FROM (SELECT cust_id, (array_agg(transaction_type ORDER BY transaction_date DESC, event_seq DESC))[1] AS t
      FROM clean WHERE cust_id IS NOT NULL AND transaction_date <= DATE '2022-06-30' GROUP BY cust_id) a
WHERE t IS DISTINCT FROM 'CHURN'
"""


def test_churn_model_rows_labels_and_quality(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    result = models.churn_propensity(cleaning.build_clean_ledger(read_ledger(spark, data_dir)))
    got = {(r.cust_id, r.label) for r in result.scores.collect()}
    _, ref = run_reference(data_dir, ACTIVE_AND_LABEL_SQL)
    assert got == {(r[0], r[1]) for r in ref}
    scores = [r.churn_score for r in result.scores.collect()]
    assert all(0.0 <= s <= 1.0 for s in scores)
    assert result.holdout_auc is not None and result.holdout_auc > 0.65


def test_segments_cover_every_customer(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    from churnwise.operators import customers

    summary = customers.customer_summary(cleaning.build_clean_ledger(read_ledger(spark, data_dir)))
    seg = models.customer_segments(summary)
    assert seg.count() == summary.count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} == {0, 1, 2, 3}


def test_scores_ignore_what_follows_the_cutoff(spark, data_root):
    clean = cleaning.build_clean_ledger(read_ledger(spark, f"{data_root}/sf0.001"))
    past = clean.where("transaction_date <= DATE '2022-06-30'")
    scores = [
        {r.cust_id: round(r.churn_score, 6) for r in models.churn_propensity(rows).scores.collect()} for rows in (clean, past)
    ]
    assert scores[0] == scores[1]


def test_forecast_starts_after_the_last_month_and_uses_all_months(spark):
    """Two made-up markets; the second loses its last subscriber in February."""
    rows = [("A", f"2022-0{m}-01", 100.0 * m) for m in range(1, 6)] + [("B", "2022-01-01", 50.0), ("B", "2022-02-01", 50.0)]
    months = spark.createDataFrame(rows, "customer_country string, month string, mrr double")
    months = months.withColumn("month", months["month"].cast("date"))
    found = {(r.customer_country, str(r.month)): r for r in models.mrr_forecast(months).collect()}
    assert float(found["A", "2022-06-01"].forecast_mrr) == 600.0
    assert found["B", "2022-06-01"].history_months == 5 and len(found) == 12


def test_lifetime_value_and_profiles_follow_their_rules(spark, data_root):
    clean = cleaning.build_clean_ledger(read_ledger(spark, f"{data_root}/sf0.001"))
    rows = models.lifetime_value_forecast(clean, "2022-06-30", months=3).collect()
    assert {r.cust_id for r in rows} == {r.cust_id for r in models.churn_propensity(clean, "2022-06-30").scores.collect()}
    for r in rows:
        if r.current_price is None:
            assert r.expected_revenue is None and r.value_at_risk is None
        else:
            expected = float(r.current_price) * sum((1 - r.churn_score) ** (m / 3) for m in (1, 2, 3))
            assert abs(r.expected_revenue - expected) < 1e-6 and abs(r.expected_revenue + r.value_at_risk - 3 * float(r.current_price)) < 1e-6
    summary = customer_summary(clean)
    profiles = models.segment_profiles(summary).collect()
    total = summary.selectExpr("count(*) n", "sum(is_churned) churned", "avg(tenure_days) tenure").first()
    assert sum(p.customers for p in profiles) == total.n and 2 <= len(profiles) <= 10
    assert round(sum(p.customers * p.churn_rate for p in profiles)) == total.churned
