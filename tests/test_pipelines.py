"""Stored pipelines, tables kept up to date and streaming jobs give the same
rows as the batch operators, survive restarts and are idempotent."""

from __future__ import annotations

import datetime
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnwise.operators import cleaning, customers
from churnwise.plans import pipelines
from churnwise.sources.ledger import  load_transactions, read_ledger


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return read_ledger(spark, data_dir)


@pytest.fixture(scope="module")
def batch_clean(raw):
    return cleaning.build_clean_ledger(raw).cache()


def same(a, b):
    cols = a.columns
    return Counter(tuple(r) for r in a.select(*cols).collect()) == Counter(
        tuple(r) for r in b.select(*cols).collect()
    )


def _chunks(raw, n):
    """The ledger split into ``n`` arrival-ordered slices by ``loaded_at``."""
    bounds = raw.select(F.percentile_approx("loaded_at", [i / n for i in range(1, n)])).first()[0]
    edges = [None, *bounds, None]
    out = []
    for lo, hi in zip(edges, edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("loaded_at") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("loaded_at") <= F.lit(hi))
        out.append(raw.where(cond))
    return out


def test_stored_clean_ledger_is_replaced_on_rerun(spark, data_dir, batch_clean):
    first = pipelines.build_clean_ledger(spark, data_dir)
    assert same(first, batch_clean)
    again = pipelines.build_clean_ledger(spark, data_dir)
    assert same(again, batch_clean)


def test_partitioned_ledger_rebuilds_only_chosen_months(spark, data_dir, scratch_dir):
    raw = read_ledger(spark, data_dir)
    raw.write.parquet(f"{scratch_dir}/sub_txn.parquet")
    whole = pipelines.write_clean_ledger_partitioned(spark, scratch_dir)
    assert same(whole.drop("event_month"), cleaning.build_clean_ledger(raw))
    # March 2021 and the undated rows leave the ledger, and so does all of April but for one row.
    gone = F.coalesce(F.col("transaction_date").startswith("2021-03"), F.lit(True))
    april = F.coalesce(F.col("transaction_date").startswith("2021-04"), F.lit(False))
    kept = raw.where(~gone & ~april).unionByName(raw.where(april).limit(1)).checkpoint()
    kept.write.mode("overwrite").parquet(f"{scratch_dir}/sub_txn.parquet")
    partial = pipelines.write_clean_ledger_partitioned(spark, scratch_dir, months=["2021-03-01", None])
    months = {r.event_month: r.n for r in partial.groupBy("event_month").agg(F.count("*").alias("n")).collect()}
    assert None not in months and datetime.date(2021, 3, 1) not in months
    assert months[datetime.date(2021, 4, 1)] > 1


def test_clean_audits_read_one_stored_ledger(spark, data_dir, batch_clean):
    paths = {r.audit: r.path for r in pipelines.audit_clean_ledger(spark, data_dir).collect()}
    folder = paths["resubscriber_history"].rpartition("/")[0]
    assert len(paths) == 3 and same(spark.read.parquet(f"{folder}/clean_ledger"), batch_clean)


def _copy_tables(spark, data_dir, folder):
    for name in ("sub_txn", "ledger_fixes", "plan_catalog"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").limit(300).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def part_files(spark, data_dir, tmp_path_factory):
    """Tables stored as folders of part files."""
    folder = str(tmp_path_factory.mktemp("part-files"))
    for name in ("sub_txn", "ledger_fixes"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_refresh_resumes_and_follows_its_input(spark, data_dir, scratch_dir):
    _copy_tables(spark, data_dir, scratch_dir)
    first = {r.step: r.status for r in pipelines.refresh_dashboard(spark, scratch_dir).collect()}
    assert set(first.values()) == {"done"}
    assert {r.status for r in pipelines.refresh_dashboard(spark, scratch_dir).collect()} == {"skipped"}
    spark.read.parquet(f"{data_dir}/sub_txn.parquet").limit(5).write.mode("append").parquet(f"{scratch_dir}/sub_txn.parquet")
    assert {r.status for r in pipelines.refresh_dashboard(spark, scratch_dir).collect()} == {"done"}
