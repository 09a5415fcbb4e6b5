"""Campaigns, channel names, churn pairs and the churn risk model on small made-up ledgers."""

from __future__ import annotations

import datetime
import math
import random

import numpy as np
import pytest

from churnwise.operators import campaigns, channels, hazards, models, monthly
from churnwise.operators.customers import SUMMARY_COLUMNS, customer_snapshot_at
from churnwise.plans import jobs

LEDGER = "event_seq long, cust_id long, transaction_type string, transaction_date date, subscription_type string, subscription_price decimal(10,2), customer_country string, referral_type string"
START = datetime.date(2021, 1, 1)


def _ledger(spark, rows):
    """Rows (customer, type, day after START or None, tier) as a ledger in event order."""
    day = lambda n: None if n is None else START + datetime.timedelta(n)
    return spark.createDataFrame([(i, c, t, day(n), tier, None, "Norway", None) for i, (c, t, n, tier) in enumerate(rows)], LEDGER)


def test_campaigns_see_only_what_came_before_the_due_date(spark):
    history = [
        (1, "INITIAL", 0, "BASIC"), (1, "UPGRADE", 30, "PRO"), (1, "CHURN", 60, "PRO"), (1, "INITIAL", 89, None),
        (2, "UPGRADE", 5, "PRO"), (2, "CHURN", 10, "PRO"), (2, "INITIAL", 10, "PRO"),
        (3, None, 0, "MAX"), (4, "CHURN", 0, "BASIC"), (None, "INITIAL", 0, "BASIC"), (5, "INITIAL", None, "BASIC"),
    ]
    found = {(r.cust_id, r.campaign): (r.due_date, r.subscription_type) for r in campaigns.campaign_calendar(_ledger(spark, history)).collect()}
    due = lambda n: START + datetime.timedelta(n)
    assert found == {
        (1, "upgrade prompt"): (due(30), "BASIC"), (1, "re-engagement 60"): (due(60), "PRO"), (1, "re-engagement 90"): (due(90), None),
        (2, "re-engagement 60"): (due(65), "PRO"), (2, "re-engagement 90"): (due(95), "PRO"),
        (3, "re-engagement 60"): (due(60), "MAX"), (3, "re-engagement 90"): (due(90), "MAX"),
    }


def test_channel_spellings_share_the_commonest_name(spark):
    values = ["Paid Search"] * 3 + ["Paid_Search", "Paid Search ", "Paid-Search?Id=1", "Été", "ÉTÉ", "--", "?x", None]
    rows = spark.createDataFrame([(v,) for v in values], "referral_type string")
    found = {r.referral_type: (r.channel, r.n_rows) for r in channels.channel_name_map(rows).collect()}
    assert {v: found[v][0] for v in found} == {v: "Paid Search" if v[0] == "P" else "ÉTÉ" if v[0] in "É" else v for v in found}
    assert sum(n for _, n in found.values()) == len(values) - 1 and found["Paid Search"][1] == 3


def test_snapshot_ignores_later_rows_before_and_after_cleaning(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    snapshot = jobs.customer_snapshot_at(spark, data_dir, "2021-06-30")
    expected = customer_snapshot_at(jobs.clean_ledger(spark, data_dir), "2021-06-30")
    assert sorted(map(str, snapshot.collect())) == sorted(map(str, expected.collect())) and not snapshot.isEmpty()


def _brute_force(people, columns):
    """Newton steps over every churn's own risk set; people are (first levels, day of upgrade, last day, churned)."""
    def x(person, day):
        levels, upgrade, _, _ = person
        return np.array([float(levels[c] == level) if c != "upgraded" else float(upgrade is not None and upgrade < day) for c, level in columns])

    beta = np.zeros(len(columns))
    for _ in range(30):
        slope, information = np.zeros(len(columns)), np.zeros((len(columns),) * 2)
        for person in people:
            if person[3]:
                day = person[2]
                at_risk = np.array([x(p, day) for p in people if p[2] >= day])
                weight = np.exp(at_risk @ beta)
                mean = weight @ at_risk / weight.sum()
                slope += x(person, day) - mean
                information += (at_risk * weight[:, None]).T @ at_risk / weight.sum() - np.outer(mean, mean)
        beta += np.linalg.solve(information, slope)
    return np.exp(beta), np.sqrt(np.diag(np.linalg.inv(information)))


def test_hazard_ratios_equal_a_fit_over_every_risk_set(spark):
    rng = random.Random(5)
    people, rows, ledger = [], [], []
    for i in range(260):
        levels = {"customer_country": rng.choice(["Norway", "Norway", "Sweden"]), "referral_type": rng.choice("aab"), "initial_tier": rng.choice(["PRO", "PRO", None])}
        last, churned = rng.randrange(0, 40), int(rng.random() < 0.6)
        upgrade = rng.choice([None, rng.randrange(0, 40)])
        if i < 2:
            levels["referral_type"] = "rare"
        people.append((levels, upgrade, last, churned))
        values = dict.fromkeys(SUMMARY_COLUMNS) | levels | {"cust_id": i, "signup_date": START, "tenure_days": last, "is_churned": churned}
        rows.append(tuple(values[c] for c in ("cust_id", "customer_country", "referral_type", "initial_tier", "signup_date", "tenure_days", "is_churned")))
        ledger += [(i, "UPGRADE", upgrade, "MAX")] if upgrade is not None else []
    rows += [(900 + i, "Iceland", "a", "PRO", START, 20, 0) for i in range(9)] + [(999, "Norway", "a", "PRO", START, -4, 1)]
    summary = spark.createDataFrame(rows, "cust_id long, customer_country string, referral_type string, initial_tier string, signup_date date, tenure_days int, is_churned int")
    found = {(r.covariate, r.level): (r.hazard_ratio, r.std_error) for r in hazards.churn_hazard_ratios(summary, _ledger(spark, ledger)).collect()}
    assert found.pop(("customer_country", "Iceland")) == (None, None)
    for levels, *_ in people:
        levels["initial_tier"] = levels["initial_tier"] or "OTHER"
        levels["referral_type"] = levels["referral_type"].replace("rare", "OTHER")
    if not any(p[3] for p in people if p[0]["referral_type"] == "OTHER"):
        assert found.pop(("referral_type", "OTHER")) == (None, None)
        people = [p for p in people if p[0]["referral_type"] != "OTHER"]
    ratios, errors = _brute_force(people, list(found))
    assert set(found) >= {("customer_country", "Sweden"), ("referral_type", "b"), ("initial_tier", "OTHER"), ("upgraded", "yes")}
    for (ratio, error), expected, expected_error in zip(found.values(), ratios, errors):
        assert math.isclose(ratio, expected, rel_tol=1e-6) and math.isclose(error, expected_error, rel_tol=1e-6)


@pytest.mark.parametrize(
    "name",
    [
        "customer_lifetime_value_forecast",
        "churn_hazard_ratios",
        "net_revenue_retention",
        "monthly_churn_rate",
        "channel_lifetime_value",
        "cohort_mrr_matrix",
        "churn_model_evaluation",
    ],
)
def test_no_row_is_joined_for_unused_lifecycle_numbers(spark, data_root, monkeypatch, name):
    """Only churns are matched with their customer's days.  Of the models, just the ledger they get is looked at."""
    for module, model in [(models, "lifetime_value_forecast"), (hazards, "churn_hazard_ratios"), (models, "churn_propensity"), (models, "upgrade_propensity")]:
        monkeypatch.setattr(module, model, lambda *frames: frames[-1])
    monkeypatch.setattr(models, "model_evaluation", lambda found: found["churn_propensity"].unionByName(found["upgrade_propensity"]))
    plan = getattr(jobs, name)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "_day_k" in line]
    assert joins and all("LeftAnti" in line for line in joins)


@pytest.mark.parametrize("name", ["monthly_churn_rate", "cohort_mrr_matrix"])
def test_views_looking_back_sort_no_row_per_month(spark, data_root, name):
    """A customer's past is found before their history is spread over all months."""
    folder = f"{data_root}/sf0.001"
    found = getattr(jobs, name)(spark, folder)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan[: plan.index("Generate explode")]
    afterwards = getattr(monthly, name)(jobs.customer_monthly_state(spark, folder))
    assert found.collect() == afterwards.collect()


def test_the_ledger_is_not_sorted_to_find_repeat_churners(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.repeat_churner_history(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joins = [line for line in plan.splitlines() if "Join [_cust_k" in line and "_day_k" in line]
    assert joins and all("ShuffledHashJoin" in line for line in joins)


def test_more_customers_make_more_files_of_segment_features(spark, data_root, monkeypatch):
    monkeypatch.setattr(models, "FEATURES_PER_FILE", 100)
    summary = jobs.summary(spark, f"{data_root}/sf0.001")
    assert len(models.customer_segments(summary).inputFiles()) >= summary.count() / 100 > 2


def test_month_end_views_move_only_what_they_read(spark, data_root):
    """Country and tier play no part in the cohorts' revenue, so no grouping carries them."""
    plan = jobs.cohort_mrr_matrix(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    groupings = [line for line in plan.splitlines() if "Aggregate" in line]
    assert groupings and not [line for line in groupings if "customer_country" in line or "subscription_type" in line]
