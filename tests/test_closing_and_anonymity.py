"""Revenue closes against the ledger as it was known, and published rows against the rule they keep."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from churnwise.operators import anonymity
from churnwise.plans import pipelines

AMOUNTS = ["new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr", "net_mrr_movement"]


def _amounts(df) -> dict:
    """Amounts per country and month; NULL counts as 0 and rows of zeros are left out."""
    rows = {(r.customer_country, r.month): tuple(float(r[a] or 0) for a in AMOUNTS) for r in df.collect()}
    return {k: v for k, v in rows.items() if any(v)}


def test_closed_months_are_posted_once(spark, data_root):
    first = pipelines.close_revenue_months(spark, f"{data_root}/sf0.001").collect()
    again = pipelines.close_revenue_months(spark, f"{data_root}/sf0.001").collect()
    assert first and sorted(map(str, first)) == sorted(map(str, again))
    assert isinstance(first[0].close_month, datetime.date)


@pytest.mark.parametrize(
    ("sizes", "withheld"),
    [
        ({("a", "x"): 5, ("b", "y"): 3}, 0),
        ({("a", "x"): 5, ("a", "y"): 1, ("a", None): 2}, 3),  # three look alike once y and NULL are withheld
        ({("a", "x"): 9, ("b", "y"): 1}, 3),  # two of the nine join the one
        ({("a", "x"): 4, ("b", "y"): 1}, 5),  # the four cannot spare two
        ({(None, None): 1, ("b", "y"): 1}, None),
        ({}, None),
    ],
)
def test_rare_values_are_withheld(spark, sizes, withheld):
    rows = [(*values, i) for values, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame([(a, b, None if i == 0 else i) for i, (a, b, _) in enumerate(rows)], "p string, q string, id long")
    found = anonymity.withhold_rare(table, ["p", "q"], 3, "id").collect()
    assert len(found) == (0 if withheld is None else len(rows))
    assert sum("*" in (r.p, r.q) for r in found) == (withheld or 0)
    groups = [(r.p, r.q) for r in found]
    assert all(groups.count(g) >= 3 for g in groups)


def test_published_customers_keep_the_rule_and_the_churn_rate(spark, data_root):
    published = pipelines.publish_anonymous_customers(spark, f"{data_root}/sf0.001")
    summary = pipelines.publish_customer_summary(spark, f"{data_root}/sf0.001")
    assert published.columns == anonymity.PUBLISHED and anonymity.smallest_group(published) >= 10
    rate = [df.agg(F.count("*"), F.sum("is_churned")).first() for df in (published, summary)]
    assert rate[0] == rate[1]
