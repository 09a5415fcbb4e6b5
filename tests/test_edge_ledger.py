"""Golden results on a small hand-made ledger that hits the edge cases:
runs of churns, same-day churns, re-subscription, rows before sign-up,
hyphenated channels and the 30/180/365-day edges.  All rows are made up for
the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnwise.operators import cleaning, customers
from churnwise.sources.ledger import RAW_SCHEMA

EDGE_ROWS = """\
1,1,initial,2020-01-01,BASIC,33.00,Female,18-24,Sweden,facebook
2,2,initial,2020-01-01,BASIC,33.00,Male,25-34,Sweden,facebook
3,2,UPGRADE,2020-02-01,PRO,65.00,Male,25-34,Sweden,facebook
4,2,REDUCTION,2020-03-01,BASIC,33.00,Male,25-34,Sweden,facebook
5,2,CHURN,2020-06-29,BASIC,33.00,Male,25-34,Denmark,facebook
6,3,initial,2020-01-01,PRO,65.00,Other,35-44,Denmark,TV
7,3,CHURN,2020-01-31,PRO,65.00,Other,35-44,Denmark,TV
8,3,CHURN,2020-03-01,PRO,65.00,Other,35-44,Denmark,TV
9,3,churn,2020-04-01,PRO,65.00,Other,35-44,Denmark,TV
10,4,initial,2020-01-01,PRO,65.00,Female,45-54,Denmark,TV
11,4,CHURN,2020-03-31,PRO,65.00,Female,45-54,Denmark,TV
12,4,initial,2020-06-01,MAX,99.00,Female,45-54,Denmark,TV
13,4,CHURN,2020-12-31,MAX,99.00,Female,45-54,Denmark,TV
14,4,CHURN,2021-02-01,MAX,99.00,Female,45-54,Denmark,TV
15,5,REDUCTION,2020-02-01,BASIC,33.00,Male,55+,Norway,paid-social
16,5,initial,2020-03-01,PRO,65.00,Male,55+,Norway,paid-social
17,6,UPGRADE,2020-02-01,MAX,99.00,Female,25-34,Finland,Bing
18,7,initial,2020-01-01,BASIC,33.00,Male,18-24,Finland,Bing
19,7,CHURN,2020-02-01,BASIC,33.00,Male,18-24,Finland,Bing
20,7,CHURN,2020-02-01,BASIC,33.00,Male,18-24,Finland,Bing
21,8,initial,2022-12-15,BASIC,33.00,Other,25-34,Sweden,organic search
22,8,UPGRADE,2022-12-15,PRO,65.00,Other,25-34,Sweden,organic search
23,9,initial,2020-01-01,BASIC,33.00,Female,35-44,Denmark,organic search
24,9,CHURN,2020-02-01,BASIC,33.00,Female,35-44,Denmark,organic search
25,9,UPGRADE,2020-02-01,PRO,65.00,Female,35-44,Denmark,organic search
26,9,CHURN,2020-03-01,PRO,65.00,Female,35-44,Denmark,organic search
"""


@pytest.fixture(scope="module")
def raw(spark):
    loaded = dt.datetime(2023, 1, 1)
    rows = []
    for line in EDGE_ROWS.splitlines():
        f = line.split(",")
        rows.append(
            (int(f[0]), int(f[1]), f[2], f[3], f[4], Decimal(f[5]), f[6], f[7], f[8], f[9], loaded, "edge.csv")
        )
    return spark.createDataFrame(rows, RAW_SCHEMA)


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.build_clean_ledger(raw).cache()


@pytest.fixture(scope="module")
def summary(clean):
    return customers.customer_summary(clean).cache()


def test_duplicate_churns_and_lifecycles(clean):
    rows = {r.event_seq: r.lifecycle_num for r in clean.collect()}
    assert sorted(set(range(1, 27)) - set(rows)) == [8, 9, 14, 26]
    assert {k for k, v in rows.items() if v == 2} == {12, 13}
    assert {k for k, v in rows.items() if v == 0} == {15, 17}
    assert all(v == 1 for k, v in rows.items() if k not in {12, 13, 15, 17})


def test_drop_is_idempotent(raw):
    once = cleaning.drop_duplicate_churns(cleaning.standardize(raw))
    twice = cleaning.drop_duplicate_churns(once)
    assert sorted(once.collect()) == sorted(twice.collect())


SUMMARY = {
    1: ("2020-01-01", None, 0, 0, 0, "BASIC", "BASIC", "33.00", 1095),
    2: ("2020-01-01", "2020-06-29", 1, 1, 1, "BASIC", "BASIC", "33.00", 180),
    3: ("2020-01-01", "2020-01-31", 1, 0, 0, "PRO", "PRO", "65.00", 30),
    4: ("2020-01-01", "2020-12-31", 1, 0, 0, "MAX", "MAX", "99.00", 365),
    5: ("2020-02-01", None, 0, 0, 1, "PRO", "PRO", "65.00", 1064),
    6: ("2020-02-01", None, 0, 1, 0, None, "MAX", "99.00", 1064),
    7: ("2020-01-01", "2020-02-01", 1, 0, 0, "BASIC", "BASIC", "33.00", 31),
    8: ("2022-12-15", None, 0, 1, 0, "BASIC", "PRO", "65.00", 16),
    9: ("2020-01-01", "2020-02-01", 1, 1, 0, "BASIC", "PRO", "65.00", 31),
}


def _summary_tuple(r):
    return (
        str(r.signup_date),
        None if r.churn_date is None else str(r.churn_date),
        r.is_churned,
        r.ever_upgraded,
        r.ever_reduced,
        r.initial_tier,
        r.current_tier,
        str(r.current_price),
        r.tenure_days,
    )


def test_customer_summary(summary):
    got = {r.cust_id: _summary_tuple(r) for r in summary.collect()}
    assert got == SUMMARY
    assert summary.where("cust_id = 2").first().customer_country == "Sweden"


def test_first_churn_summary_differs_only_for_customer_4(clean):
    got = {r.cust_id: _summary_tuple(r) for r in customers.customer_summary_first_churn(clean).collect()}
    expected = dict(SUMMARY)
    expected[4] = ("2020-01-01", "2020-03-31", 1, 0, 0, "MAX", "MAX", "99.00", 90)
    assert got == expected


def test_null_customer_and_dates(spark, raw):
    # Made-up rows: two churns of an unknown customer, and a customer whose
    # only dated row is followed by an undated one.
    extra = spark.createDataFrame(
        [
            (100, None, "CHURN", "2020-05-01", "PRO", Decimal("10.00"), None, None, "Sweden", "tv",
             dt.datetime(2023, 1, 1), "edge.csv"),
            (101, None, "CHURN", "2020-06-01", "PRO", Decimal("10.00"), None, None, "Sweden", "tv",
             dt.datetime(2023, 1, 1), "edge.csv"),
            (102, 20, "INITIAL", "2020-01-01", "BASIC", Decimal("5.00"), None, None, "Sweden", "tv",
             dt.datetime(2023, 1, 1), "edge.csv"),
            (103, 20, "UPGRADE", None, "MAX", Decimal("9.00"), None, None, "Sweden", "tv",
             dt.datetime(2023, 1, 1), "edge.csv"),
            (104, 21, "INITIAL", "2023-01-10", "BASIC", Decimal("5.00"), None, None, "Sweden", "tv",
             dt.datetime(2023, 1, 1), "edge.csv"),
        ],
        RAW_SCHEMA,
    )
    clean = cleaning.build_clean_ledger(raw.unionByName(extra))
    assert clean.where(F.col("cust_id").isNull()).count() == 2
    summary = {r.cust_id: r for r in customers.customer_summary(clean).collect()}
    assert None not in summary
    assert (summary[20].current_tier, str(summary[20].current_price)) == ("MAX", "9.00")
    assert summary[21].tenure_days == -10


def test_bad_date_rows_are_quarantined(spark):
    # Made-up rows with impossible or wrongly shaped dates.
    rows = [
        (1, 1, "INITIAL", "2020-02-30", "PRO", Decimal("1.00"), None, None, "Sweden", "tv", dt.datetime(2023, 1, 1), "f"),
        (2, 1, "INITIAL", "31/01/2021", "PRO", Decimal("1.00"), None, None, "Sweden", "tv", dt.datetime(2023, 1, 1), "f"),
        (3, 1, "INITIAL", "2020-02-28", "PRO", Decimal("1.00"), None, None, "Sweden", "tv", dt.datetime(2023, 1, 1), "f"),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    assert [r.event_seq for r in cleaning.build_clean_ledger(raw).collect()] == [3]
    bad = {(r.event_seq, r.rule, r.raw_value) for r in cleaning.quarantine_invalid_rows(raw).collect()}
    assert bad == {(1, "bad_date", "2020-02-30"), (2, "bad_date", "31/01/2021")}
