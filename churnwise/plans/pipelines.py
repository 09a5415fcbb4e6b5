"""Batch pipelines that store their results: the clean ledger and its
quarantine, the month-partitioned ledger, published tables and views, the
resumable dashboard refresh, correction batches and summary upserts.

All tables live under :func:`~churnwise.sources.tables.work_root` (the
cluster's shared checkpoint folder, or the warehouse when none is set),
in a folder named after the job and the input folder, so a re-run replaces
or resumes its own earlier output and never touches anything else.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.expressions import month_of
from churnwise.operators import anonymity, audits, channels, cleaning, closing, customers, dashboard, fixes, quality, reports, revenue
from churnwise.plans import upkeep
from churnwise.sources.ledger import (
    CATALOG_TABLE,
    LEDGER_TABLE,
    read_fixes,
    read_ledger,
    read_plan_catalog,
    table_path,
)
from churnwise.sources.tables import publish, replace_table, work_root

NAMESPACE = "analytics"


def job_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """Stable folder of one job on one input folder."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/{job}/{key}"


def input_version(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> str:
    """Changes whenever a file of the tables is added, removed or rewritten.  Only the files'
    names, sizes and times are read."""
    files = [
        spark.read.format("binaryFile").load(table_path(data_dir, name)).select("path", "length", "modificationTime")
        for name in tables
    ]
    every = reduce(DataFrame.union, files)
    n, total, mixed = every.agg(F.count("*"), F.sum("length"), F.bit_xor(F.xxhash64(*every.columns))).first()
    return hashlib.sha1(f"{n} {total} {mixed}".encode()).hexdigest()[:12]


def _done(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(f"{path}/_SUCCESS").schema
    except AnalysisException:
        return False
    return True


def ensure_namespace(spark: SparkSession, name: str = NAMESPACE) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")


# --------------------------------------------------------------------------- #
# Clean ledger
# --------------------------------------------------------------------------- #


def store_clean_ledger(raw: DataFrame, folder: str) -> DataFrame:
    """Write the quarantined rows and the clean ledger under ``folder``,
    replacing an earlier run, and return the stored clean ledger."""
    replace_table(cleaning.quarantine_invalid_rows(raw).where(F.col("rule") == "bad_date"), f"{folder}/quarantine")
    return replace_table(cleaning.build_clean_ledger(raw), f"{folder}/clean_ledger")


def build_clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, quarantine unparseable dates, clean and store the ledger."""
    return store_clean_ledger(read_ledger(spark, data_dir), job_folder(spark, "clean_ledger", data_dir))


def write_clean_ledger_partitioned(
    spark: SparkSession, data_dir: str, months: Sequence[_dt.date | str | None] | None = None
) -> DataFrame:
    """Store the clean ledger partitioned by event month as ``analytics.clean_ledger_by_month``.

    ``months`` are the first days of the months to rebuild, None standing for undated rows; all
    others stay as they are, and a rebuilt month without rows disappears.  Without ``months`` the
    whole table is replaced.  A month with many rows is dealt to several tasks and files.
    """
    ensure_namespace(spark)
    path, table = f"{job_folder(spark, 'clean_ledger_by_month', data_dir)}/table", f"{NAMESPACE}.clean_ledger_by_month"
    clean = cleaning.build_clean_ledger(read_ledger(spark, data_dir)).withColumn("event_month", month_of("transaction_date"))
    if months is not None:
        wanted = [F.col("event_month").eqNullSafe(F.lit(m).cast("date")) for m in months]
        clean = clean.where(reduce(Column.__or__, wanted, F.lit(False)))
    writer = clean.hint("rebalance", "event_month").write.mode("overwrite").partitionBy("event_month")
    writer.option("partitionOverwriteMode", "static" if months is None else "dynamic").parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=path, source="parquet")
    spark.sql(f"MSCK REPAIR TABLE {table}")
    if months:
        clear_empty_months(clean, table, months)
    return spark.read.parquet(path)


def clear_empty_months(rows: DataFrame, table: str, months: Sequence[_dt.date | str | None]) -> None:
    """Empty the partitions of those ``months`` that have no ``rows``; a dynamic overwrite leaves them."""
    found = {row.event_month for row in rows.select("event_month").distinct().collect()}  # len(months) at most
    none = rows.drop("event_month").where("false")
    for month in {m if m is None else _dt.date.fromisoformat(str(m)) for m in months} - found:
        value = "NULL" if month is None else f"DATE'{month}'"
        rows.sparkSession.sql(f"INSERT OVERWRITE {table} PARTITION (event_month = {value}) SELECT * FROM {{none}}", none=none)


# --------------------------------------------------------------------------- #
# Publishing
# --------------------------------------------------------------------------- #


def publish_table(df: DataFrame, name: str, folder: str) -> DataFrame:
    """Store ``df`` whole as ``analytics.<name>`` and as a view ``<name>``,
    replacing earlier versions."""
    spark = df.sparkSession
    ensure_namespace(spark)
    df.write.mode("overwrite").option("path", f"{folder}/{name}").saveAsTable(f"{NAMESPACE}.{name}")
    return publish(spark.table(f"{NAMESPACE}.{name}"), name)


def publish_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer summary and publish it by name."""
    summary = customers.customer_summary(cleaning.build_clean_ledger(read_ledger(spark, data_dir)))
    return publish_table(summary, "customer_summary", job_folder(spark, "published", data_dir))


def publish_anonymous_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Publish customer rows in which every combination of identifying values stands on ``k``
    customers.  The stored rows are checked first; an earlier version stays if they fail."""
    folder = job_folder(spark, "anonymous_customers", data_dir)
    clean = store_clean_ledger(read_ledger(spark, data_dir), folder)
    found = anonymity.anonymous_customers(customers.customer_summary(clean), channels.channel_name_map(clean), k)
    checked = replace_table(found, f"{folder}/checked")
    smallest = anonymity.smallest_group(checked)
    if smallest is not None and smallest < k:
        raise ValueError(f"a combination stands on {smallest} customers, fewer than {k}; nothing is published")
    return publish_table(checked, "anonymous_customers", folder)


def close_revenue_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post each month's change of the revenue movement once, for finance.

    Months that are closed already stay as they were posted, so run it when the last month of the
    ledger has ended.
    """
    path = f"{job_folder(spark, 'revenue_closes', data_dir)}/postings"
    postings = closing.revenue_postings(read_ledger(spark, data_dir))
    stored = spark.read.schema(postings.schema)
    if _done(spark, path):
        closed = [row.close_month for row in stored.parquet(path).select("close_month").distinct().collect()]
        postings = postings.where(~F.col("close_month").isin(closed))
    writer = postings.repartition("close_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("close_month").parquet(path)
    return stored.parquet(path).select(*postings.columns)


def dashboard_reports(clean: DataFrame, summary: DataFrame) -> dict[str, DataFrame]:
    """The summary and the six dashboard reports, by published name."""
    return {
        "customer_summary": summary,
        "channel_retention": reports.channel_retention(summary),
        "churn_timing_by_country": reports.churn_timing_by_country(summary),
        "net_revenue_by_country": revenue.net_revenue_by_country(clean),
        "tier_transitions": reports.tier_transitions(clean),
        "upgrader_tenure": reports.upgrader_tenure(summary),
        "cohort_retention": reports.cohort_retention(summary),
    }


def publish_dashboard_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the summary and the six reports, replacing earlier versions.
    The clean ledger and summary are stored once and every report reads the
    stored summary.  Returns one row per published table with its size."""
    folder = job_folder(spark, "published", data_dir)
    clean = store_clean_ledger(read_ledger(spark, data_dir), folder)
    summary = publish_table(customers.customer_summary(clean), "customer_summary", folder)
    sizes = []
    for name, df in dashboard_reports(clean, summary).items():
        table = summary if name == "customer_summary" else publish_table(df, name, folder)
        sizes.append((name, f"{NAMESPACE}.{name}", table.count()))
    return spark.createDataFrame(sizes, "report string, table_name string, row_count long")


# --------------------------------------------------------------------------- #
# Whole batch, resumable
# --------------------------------------------------------------------------- #


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole batch: quarantine, raw audits, clean ledger, clean
    audits, customer summary, every report and the price checks.  Each step
    stores its table in a folder for this state of the input files; a step whose
    table is complete there is skipped, so a run stopped half way resumes where it
    stopped, and changed input starts afresh.  Returns one row per step with its status."""
    version = input_version(spark, data_dir, [LEDGER_TABLE, CATALOG_TABLE])
    folder = f"{job_folder(spark, 'refresh', data_dir)}/{version}"
    raw = read_ledger(spark, data_dir)
    status: list[tuple[str, str]] = []

    def step(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        path = f"{folder}/{name}"
        if _done(spark, path):
            status.append((name, "skipped"))
        else:
            build().write.mode("overwrite").parquet(path)
            status.append((name, "done"))
        return spark.read.parquet(path)

    step("quarantine", lambda: cleaning.quarantine_invalid_rows(raw))
    std = cleaning.standardize(raw)
    for name, audit in raw_audits(std).items():
        step(f"audit_{name}", lambda a=audit: a)
    clean = step("clean_ledger", lambda: cleaning.build_clean_ledger(raw))
    for name, audit in clean_audits(clean).items():
        step(f"audit_{name}", lambda a=audit: a)
    summary = step("customer_summary", lambda: customers.customer_summary(clean))
    for name, report in dashboard_reports(clean, summary).items():
        if name != "customer_summary":
            step(name, lambda r=report: r)
    for name, figure in dashboard_figures(clean, summary).items():
        step(name, lambda f=figure: f)
    catalog = read_plan_catalog(spark, data_dir)
    step("plan_catalog_issues", lambda: quality.validate_plan_catalog(catalog))
    off_list = step("price_off_list", lambda: quality.price_off_list(std, catalog))
    step("discount_leakage", lambda: quality.discount_leakage(off_list))
    return spark.createDataFrame(status, "step string, status string")


def dashboard_figures(clean: DataFrame, summary: DataFrame) -> dict[str, DataFrame]:
    return {
        "kpi_overview": dashboard.kpi_overview(summary),
        "country_churn": dashboard.country_churn(summary),
        "channel_upgrade_rate": dashboard.channel_upgrade_rate(summary),
        "upgrader_lift": dashboard.upgrader_lift(summary),
        "mrr_trend": revenue.mrr_trend(revenue.net_revenue_by_country(clean)),
        "tier_transition_matrix": dashboard.tier_transition_matrix(clean),
        "cohort_retention_by_year": reports.cohort_retention_by_year(summary),
    }


# --------------------------------------------------------------------------- #
# Audits kept with each load
# --------------------------------------------------------------------------- #


def raw_audits(std: DataFrame) -> dict[str, DataFrame]:
    """The seven checks of the standardized ledger before duplicate removal."""
    return {
        "null_audit": audits.null_audit(std),
        "transaction_type_counts": audits.transaction_type_counts(std),
        "customers_by_country": audits.customers_by_country(std),
        "repeat_churners": audits.repeat_churners(std),
        "repeat_churner_history": audits.repeat_churner_history(std),
        "churn_gaps": audits.churn_gaps(std),
        "churn_gap_classes": audits.churn_gap_classes(std),
    }


def clean_audits(clean: DataFrame) -> dict[str, DataFrame]:
    """The three checks of the clean ledger."""
    return {
        "remaining_repeat_churners": audits.remaining_repeat_churners(clean),
        "resubscriber_history": audits.resubscriber_history(clean),
        "events_before_signup": audits.events_before_signup(clean),
    }


def _store_audits(spark: SparkSession, found: dict[str, DataFrame], folder: str) -> DataFrame:
    rows = []
    for name, df in found.items():
        stored = replace_table(df, f"{folder}/{name}")
        rows.append((name, f"{folder}/{name}", stored.count()))
    return spark.createDataFrame(rows, "audit string, path string, row_count long")


def audit_raw_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and store the seven raw-ledger audits; one row per audit."""
    std = cleaning.standardize(read_ledger(spark, data_dir))
    return _store_audits(spark, raw_audits(std), job_folder(spark, "audits_raw", data_dir))


def audit_clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and store the three clean-ledger checks; one row per check.  The clean ledger is stored
    first, since every check reads it, some of them more than once."""
    folder = job_folder(spark, "audits_clean", data_dir)
    clean = replace_table(cleaning.build_clean_ledger(read_ledger(spark, data_dir)), f"{folder}/clean_ledger")
    return _store_audits(spark, clean_audits(clean), folder)


# --------------------------------------------------------------------------- #
# Corrections and upserts
# --------------------------------------------------------------------------- #


def apply_ledger_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every correction batch and store the clean ledger that results, beside the
    corrections whose event is in no ledger row (``absent_targets``)."""
    folder = job_folder(spark, "ledger_fixes", data_dir)
    raw, batch = read_ledger(spark, data_dir), read_fixes(spark, data_dir)
    replace_table(fixes.absent_targets(raw, batch), f"{folder}/absent_targets")
    return replace_table(fixes.apply_ledger_fixes(raw, batch), f"{folder}/clean_ledger")


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every broken rule of every raw ledger row in a table of its own."""
    found = cleaning.quarantine_invalid_rows(read_ledger(spark, data_dir))
    return replace_table(found, f"{job_folder(spark, 'quarantine', data_dir)}/rows")


def ledger_folder(spark: SparkSession, data_dir: str, job: str) -> str:
    """Folder of a job for the present state of the ledger's files."""
    return f"{job_folder(spark, job, data_dir)}/{input_version(spark, data_dir, [LEDGER_TABLE])}"


def upsert_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the corrections to a stored summary, writing only the customers they touch;
    re-running changes nothing, and other corrections replace the earlier ones."""
    folder = ledger_folder(spark, data_dir, "summary_upserts")
    return upkeep.correct_summary(folder, read_ledger(spark, data_dir), read_fixes(spark, data_dir))


def subscription_history_scd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored plan history; a run rewrites only the customers whose ledger changed."""
    return upkeep.update_history(job_folder(spark, "plan_history", data_dir), build_clean_ledger(spark, data_dir))


__all__ = [
    "apply_ledger_fixes",
    "audit_clean_ledger",
    "audit_raw_ledger",
    "build_clean_ledger",
    "close_revenue_months",
    "publish_anonymous_customers",
    "publish_customer_summary",
    "publish_dashboard_reports",
    "quarantine_invalid_rows",
    "refresh_dashboard",
    "subscription_history_scd",
    "upsert_customer_summary",
    "write_clean_ledger_partitioned",
]
