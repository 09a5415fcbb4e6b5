"""Ready-to-run jobs: each takes a Spark session and a data folder holding
``sub_txn.parquet`` (and, where needed, ``ledger_fixes.parquet`` and
``plan_catalog.parquet``) and returns the result as a lazy DataFrame.

The jobs read the raw tables with their declared schemas and build every
intermediate step (standardized ledger, clean ledger, customer summary) as
one logical plan, so Catalyst prunes columns and pushes filters down to the
Parquet scan for each report separately.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.expressions import AS_OF_DEFAULT
from churnwise.operators import (
    approx,
    audits,
    campaigns,
    channels,
    cleaning,
    comparisons,
    customers,
    dashboard,
    hazards,
    lifecycle,
    models,
    monthly,
    quality,
    reports,
    restatement,
    revenue,
    segments,
)
from churnwise.sources.ledger import read_fixes, read_ledger, read_plan_catalog


# --------------------------------------------------------------------------- #
# Pipeline stages
# --------------------------------------------------------------------------- #


def standardized_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.standardize(read_ledger(spark, data_dir))


def clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.build_clean_ledger(read_ledger(spark, data_dir))


def _clean_ledger_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean ledger with its (customer, day) keys, for the steps that walk
    a customer's history; they reuse its partitioning and drop the keys."""
    return cleaning.build_clean_ledger(read_ledger(spark, data_dir), keep_day_keys=True)


def summary(spark: SparkSession, data_dir: str, as_of: _dt.date | str = AS_OF_DEFAULT) -> DataFrame:
    """The customer summary.  It needs no lifecycle numbers, so the ledger is not joined for them."""
    return customers.customer_summary(drop_duplicate_churns(spark, data_dir), as_of)


# --------------------------------------------------------------------------- #
# Loading and cleaning
# --------------------------------------------------------------------------- #


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ledger as stored, with its declared schema."""
    return read_ledger(spark, data_dir)


def standardize_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardized_ledger(spark, data_dir)


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.quarantine_invalid_rows(read_ledger(spark, data_dir))


def drop_duplicate_churns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_duplicate_churns(standardized_ledger(spark, data_dir))


def number_lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.number_lifecycles(drop_duplicate_churns(spark, data_dir))


# --------------------------------------------------------------------------- #
# Audits
# --------------------------------------------------------------------------- #


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.null_audit(standardized_ledger(spark, data_dir))


def transaction_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.transaction_type_counts(standardized_ledger(spark, data_dir))


def customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.customers_by_country(standardized_ledger(spark, data_dir))


def repeat_churners(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.repeat_churners(standardized_ledger(spark, data_dir))


def repeat_churner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.repeat_churner_history(standardized_ledger(spark, data_dir))


def churn_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.churn_gaps(standardized_ledger(spark, data_dir))


def churn_gap_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.churn_gap_classes(standardized_ledger(spark, data_dir))


def remaining_repeat_churners(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.remaining_repeat_churners(clean_ledger(spark, data_dir))


def resubscriber_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.resubscriber_history(_clean_ledger_keyed(spark, data_dir))


def events_before_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.events_before_signup(clean_ledger(spark, data_dir))


# --------------------------------------------------------------------------- #
# Customer model
# --------------------------------------------------------------------------- #


def first_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.first_attributes(clean_ledger(spark, data_dir))


def lifecycle_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.lifecycle_rollup(clean_ledger(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary(spark, data_dir)


def customer_summary_first_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_summary_first_churn(clean_ledger(spark, data_dir))


def customer_snapshot_at(spark: SparkSession, data_dir: str, as_of: _dt.date | str = "2021-06-30") -> DataFrame:
    """The customer summary as it stood on a past day.  Later rows change no cleaning rule for earlier
    ones, so they are left out before the ledger is cleaned."""
    known = standardized_ledger(spark, data_dir).where(F.col("transaction_date") <= F.lit(as_of).cast("date"))
    return customers.customer_snapshot_at(cleaning.drop_duplicate_churns(known), as_of)


# --------------------------------------------------------------------------- #
# Reports and dashboard figures
# --------------------------------------------------------------------------- #


def channel_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.channel_retention(summary(spark, data_dir))


def churn_timing_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.churn_timing_by_country(summary(spark, data_dir))


def events_with_prev_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.events_with_prev_price(_clean_ledger_keyed(spark, data_dir))


def net_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.net_revenue_by_country(_clean_ledger_keyed(spark, data_dir))


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tier_transitions(clean_ledger(spark, data_dir))


def upgrader_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.upgrader_tenure(summary(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cohort_retention(summary(spark, data_dir))


def cohort_retention_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cohort_retention_by_year(summary(spark, data_dir))


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.kpi_overview(summary(spark, data_dir))


def country_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.country_churn(summary(spark, data_dir))


def channel_upgrade_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.channel_upgrade_rate(summary(spark, data_dir))


def upgrader_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.upgrader_lift(summary(spark, data_dir))


def mrr_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.mrr_trend(net_revenue_by_country(spark, data_dir))


def tier_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.tier_transition_matrix(_clean_ledger_keyed(spark, data_dir))


# --------------------------------------------------------------------------- #
# Month-end state and revenue
# --------------------------------------------------------------------------- #


def customer_monthly_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.customer_monthly_state(drop_duplicate_churns(spark, data_dir))


def _monthly_state_with_past(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The named columns of the month-end states, with what the views looking back need of each customer's past."""
    return monthly.customer_monthly_state(drop_duplicate_churns(spark, data_dir), keep_past=True, columns=columns)


def lifetime_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.lifetime_revenue(customer_monthly_state(spark, data_dir))


def channel_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = drop_duplicate_churns(spark, data_dir)
    return monthly.channel_lifetime_value(
        monthly.lifetime_revenue(monthly.customer_monthly_state(clean)), customers.first_attributes(clean)
    )


def cohort_mrr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.cohort_mrr_matrix(_monthly_state_with_past(spark, data_dir, "is_active", "subscription_price"))


def monthly_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.monthly_churn_rate(_monthly_state_with_past(spark, data_dir, "is_active", "customer_country"))


def active_subscribers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.active_subscribers_by_month(customer_monthly_state(spark, data_dir))


# --------------------------------------------------------------------------- #
# Customer histories and segments
# --------------------------------------------------------------------------- #


def country_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.country_movers(clean_ledger(spark, data_dir))


def activity_after_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.activity_after_churn(_clean_ledger_keyed(spark, data_dir))


def lifecycle_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.lifecycle_spans(clean_ledger(spark, data_dir))


def same_day_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.same_day_events(clean_ledger(spark, data_dir))


def customer_journey_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.customer_journey_paths(clean_ledger(spark, data_dir))


def reactivation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_ledger(spark, data_dir)
    return lifecycle.reactivation_rate(clean, customers.first_attributes(clean))


def time_to_first_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_ledger(spark, data_dir)
    return lifecycle.time_to_first_upgrade(customers.customer_summary(clean), clean)


def survival_curve_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.survival_curve_by_country(summary(spark, data_dir))


def churn_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.churn_by_demographics(summary(spark, data_dir))


def churn_by_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.churn_by_segment_cube(summary(spark, data_dir))


# --------------------------------------------------------------------------- #
# Data quality
# --------------------------------------------------------------------------- #


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validation_summary(read_ledger(spark, data_dir))


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.exact_duplicate_rows(read_ledger(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrivals(read_ledger(spark, data_dir))


def source_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.source_file_manifest(read_ledger(spark, data_dir))


def channel_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.channel_spelling_audit(read_ledger(spark, data_dir))


def price_off_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.price_off_list(standardized_ledger(spark, data_dir), read_plan_catalog(spark, data_dir))


def discount_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.discount_leakage(price_off_list(spark, data_dir))


def validate_plan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_plan_catalog(read_plan_catalog(spark, data_dir))


def fix_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.fix_audit(read_fixes(spark, data_dir), read_ledger(spark, data_dir))


def reseller_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reseller_share(clean_ledger(spark, data_dir))


# --------------------------------------------------------------------------- #
# Approximate answers
# --------------------------------------------------------------------------- #


def approx_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_customers_by_country(standardized_ledger(spark, data_dir))


def approx_tenure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_tenure_percentiles(summary(spark, data_dir))


def approx_monthly_price_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_monthly_price_mix(standardized_ledger(spark, data_dir))


# --------------------------------------------------------------------------- #
# Models
# --------------------------------------------------------------------------- #


def churn_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn scores of customers active on 2022-06-30 with their 90-day label."""
    return models.churn_propensity(drop_duplicate_churns(spark, data_dir)).scores


def upgrade_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upgrade scores of active BASIC and PRO customers on 2022-06-30."""
    return models.upgrade_propensity(drop_duplicate_churns(spark, data_dir)).scores


def churn_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ROC AUC of both propensity models."""
    clean = drop_duplicate_churns(spark, data_dir)
    return models.model_evaluation(
        {"churn_propensity": models.churn_propensity(clean), "upgrade_propensity": models.upgrade_propensity(clean)}
    )


def mrr_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.mrr_forecast(active_subscribers_by_month(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.customer_segments(summary(spark, data_dir))


# --------------------------------------------------------------------------- #
# Campaigns, restated revenue, channel names and churn risk
# --------------------------------------------------------------------------- #


def campaign_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers due an upgrade prompt or a re-engagement campaign."""
    return campaigns.campaign_calendar(clean_ledger(spark, data_dir))


def mrr_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of the reported revenue movement by the correction batches."""
    return restatement.mrr_restatement(read_ledger(spark, data_dir), read_fixes(spark, data_dir))


def channel_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name for every spelling of an acquisition channel."""
    return channels.channel_name_map(clean_ledger(spark, data_dir))


def churn_hazard_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """How market, channel, first tier, sign-up year and upgrading change the risk of churn."""
    clean = drop_duplicate_churns(spark, data_dir)
    return hazards.churn_hazard_ratios(customers.customer_summary(clean), clean)


def survival_curve_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier survival per acquisition channel."""
    return segments.survival_curve(summary(spark, data_dir), "referral_type")


def customer_lifetime_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected revenue of the next twelve months and value at risk of every active customer."""
    return models.lifetime_value_forecast(drop_duplicate_churns(spark, data_dir))


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the customers of each behaviour segment are like."""
    return models.segment_profiles(summary(spark, data_dir))


# --------------------------------------------------------------------------- #
# Comparisons over time
# --------------------------------------------------------------------------- #


def net_revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of a year ago that is still there, with and without upgrades."""
    return comparisons.net_revenue_retention(customer_monthly_state(spark, data_dir))


def price_rise_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups and churn before and after each list-price rise."""
    return comparisons.price_rise_response(clean_ledger(spark, data_dir), read_plan_catalog(spark, data_dir))


def cohort_mix_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether newer sign-up years retain better by their channels or by the mix of channels."""
    return comparisons.cohort_mix_effect(summary(spark, data_dir), channel_name_map(spark, data_dir))
