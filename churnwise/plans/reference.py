"""Reference SQL for the jobs in :mod:`churnwise.plans.jobs`, in the DuckDB
dialect, over views named after the input tables (``sub_txn``,
``ledger_fixes``, ``plan_catalog``), the stored clean ledger (``clean``) and the
stored customer summary (``summary``).

Each statement restates a job's rules independently of the Spark code, so the
test suite can compare the two on real tables.
"""

from __future__ import annotations

from churnwise.streaming import ledger_streams
from churnwise.operators import (
    audits,
    cleaning,
    dashboard,
    lifecycle,
    monthly,
    quality,
    segments,
)


def with_ctes(ctes: str, sql: str) -> str:
    """Put common table expressions in front of a statement, merging them
    into the statement's own ``WITH`` list when it has one."""
    body = sql.lstrip()
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def over_std(sql: str) -> str:
    """Prefix a statement over ``std`` with the standardized ledger."""
    return with_ctes(f"std AS ({cleaning.STANDARDIZED_LEDGER_SQL})", sql)


STANDARDIZE_LEDGER_SQL = cleaning.STANDARDIZED_LEDGER_SQL
QUARANTINE_INVALID_ROWS_SQL = cleaning.QUARANTINE_SQL

NULL_AUDIT_SQL = over_std(audits.NULL_AUDIT_SQL)
TRANSACTION_TYPE_COUNTS_SQL = over_std(audits.TRANSACTION_TYPE_COUNTS_SQL)
CUSTOMERS_BY_COUNTRY_SQL = over_std(audits.CUSTOMERS_BY_COUNTRY_SQL)
REPEAT_CHURNERS_SQL = over_std(audits.REPEAT_CHURNERS_SQL.format(src="std"))
REPEAT_CHURNER_HISTORY_SQL = over_std(audits.REPEAT_CHURNER_HISTORY_SQL)
REMAINING_REPEAT_CHURNERS_SQL = audits.REPEAT_CHURNERS_SQL.format(src="clean")
RESUBSCRIBER_HISTORY_SQL = audits.RESUBSCRIBER_HISTORY_SQL



KPI_OVERVIEW_SQL = dashboard.KPI_OVERVIEW_SQL
COUNTRY_CHURN_SQL = dashboard.COUNTRY_CHURN_SQL
CHANNEL_UPGRADE_RATE_SQL = dashboard.CHANNEL_UPGRADE_RATE_SQL
UPGRADER_LIFT_SQL = dashboard.UPGRADER_LIFT_SQL
TIER_TRANSITION_MATRIX_SQL = dashboard.TIER_TRANSITION_MATRIX_SQL


def over_state(sql: str) -> str:
    """Prefix a statement over ``state`` with the month-end customer state."""
    return with_ctes(f"state AS ({monthly.CUSTOMER_MONTHLY_STATE_SQL})", sql)


_VALID = cleaning.VALID_DATE_SQL
_TITLE = cleaning.TITLE_CASE_SQL.format(col="referral_type")

CUSTOMER_MONTHLY_STATE_SQL = monthly.CUSTOMER_MONTHLY_STATE_SQL
LIFETIME_REVENUE_SQL = over_state(monthly.LIFETIME_REVENUE_SQL)
COHORT_MRR_MATRIX_SQL = over_state(monthly.COHORT_MRR_MATRIX_SQL)
ACTIVE_SUBSCRIBERS_BY_MONTH_SQL = over_state(monthly.ACTIVE_SUBSCRIBERS_BY_MONTH_SQL)
MONTHLY_CHURN_RATE_SQL = over_state(monthly.MONTHLY_CHURN_RATE_SQL)
CHANNEL_LIFETIME_VALUE_SQL = over_state(monthly.CHANNEL_LIFETIME_VALUE_SQL)

COUNTRY_MOVERS_SQL = lifecycle.COUNTRY_MOVERS_SQL
ACTIVITY_AFTER_CHURN_SQL = lifecycle.ACTIVITY_AFTER_CHURN_SQL
LIFECYCLE_SPANS_SQL = lifecycle.LIFECYCLE_SPANS_SQL
SAME_DAY_EVENTS_SQL = lifecycle.SAME_DAY_EVENTS_SQL
CUSTOMER_JOURNEY_PATHS_SQL = lifecycle.CUSTOMER_JOURNEY_PATHS_SQL
REACTIVATION_RATE_SQL = lifecycle.REACTIVATION_RATE_SQL
TIME_TO_FIRST_UPGRADE_SQL = lifecycle.TIME_TO_FIRST_UPGRADE_SQL

SURVIVAL_CURVE_BY_COUNTRY_SQL = segments.SURVIVAL_CURVE_BY_COUNTRY_SQL
CHURN_BY_DEMOGRAPHICS_SQL = segments.CHURN_BY_DEMOGRAPHICS_SQL
CHURN_BY_SEGMENT_CUBE_SQL = segments.CHURN_BY_SEGMENT_CUBE_SQL

VALIDATION_SUMMARY_SQL = with_ctes(f"q AS ({cleaning.QUARANTINE_SQL})", quality.VALIDATION_SUMMARY_SQL)
EXACT_DUPLICATE_ROWS_SQL = quality.EXACT_DUPLICATE_ROWS_SQL
LATE_ARRIVALS_SQL = quality.LATE_ARRIVALS_SQL.format(valid=_VALID)
SOURCE_FILE_MANIFEST_SQL = quality.SOURCE_FILE_MANIFEST_SQL.format(valid=_VALID)
CHANNEL_SPELLING_AUDIT_SQL = quality.CHANNEL_SPELLING_AUDIT_SQL.format(valid=_VALID, title=_TITLE)
PRICE_OFF_LIST_SQL = over_std(quality.PRICE_OFF_LIST_SQL)
DISCOUNT_LEAKAGE_SQL = over_std(with_ctes(f"off AS ({quality.PRICE_OFF_LIST_SQL})", quality.DISCOUNT_LEAKAGE_SQL))
VALIDATE_PLAN_CATALOG_SQL = quality.VALIDATE_PLAN_CATALOG_SQL
FIX_AUDIT_SQL = quality.FIX_AUDIT_SQL
RESELLER_SHARE_SQL = quality.RESELLER_SHARE_SQL

STREAM_LATE_ARRIVAL_MONITOR_SQL = ledger_streams.LATE_ARRIVAL_MONITOR_SQL
STREAM_DAILY_CHURN_COUNTS_SQL = ledger_streams.DAILY_CHURN_COUNTS_SQL
LOAD_TRANSACTIONS_SQL = "SELECT * FROM sub_txn"
INCREMENTAL_INGEST_SQL = "SELECT * FROM sub_txn"
