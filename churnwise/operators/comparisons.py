"""Comparisons over time: revenue kept from a year ago, the response to price rises, and what
changed the retention of newer sign-up years."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.expressions import AS_OF_DEFAULT, pct
from churnwise.operators.history import subscription_periods
from churnwise.operators.revenue import MONEY

PRICE_WINDOW_DAYS = 90
RETAINED_DAYS = 180


def net_revenue_retention(state: DataFrame, months: int = 12) -> DataFrame:
    """Per country and month: how much of the revenue of ``months`` earlier is still there.

    ``state`` is the month-end state of customers, one row for each of their months without gaps, so
    the earlier month is found by counting rows back.  Customers stay in the country they were in
    then; those without a known price in either month are left out.
    """
    history = Window.partitionBy("cust_id").orderBy("month")
    then = F.lag(F.struct("is_active", "subscription_price", "customer_country"), months).over(history)
    price = F.when(F.col("is_active") == 0, 0).otherwise(F.col("subscription_price"))
    counted = state.select("month", then.alias("then"), price.alias("end")).where(
        (F.col("then.is_active") == 1) & F.col("then.subscription_price").isNotNull() & F.col("end").isNotNull()
    )
    start = F.col("then.subscription_price")
    sums = counted.groupBy(F.col("then.customer_country").alias("customer_country"), "month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(start).cast(MONEY).alias("start_mrr"),
        F.sum("end").cast(MONEY).alias("end_mrr"),
        F.sum(F.least(start, "end")).cast(MONEY).alias("kept_mrr"),
    )

    def share(amount: str) -> Column:
        return F.when(F.col("start_mrr") > 0, pct(F.col(amount) * 100, F.col("start_mrr") * 100)).cast("double")

    return sums.withColumns({"net_retention_pct": share("end_mrr"), "gross_retention_pct": share("kept_mrr")})


def price_rises(catalog: DataFrame) -> DataFrame:
    """Rows of the price list whose price is above the one before it for the same country and tier."""
    earlier = F.lag("list_price").over(Window.partitionBy("customer_country", "subscription_type").orderBy("valid_from", "plan_id"))
    return catalog.withColumn("old_price", earlier).where("list_price > old_price").select(
        "plan_id", "customer_country", "subscription_type", F.col("valid_from").alias("rise_date"), "old_price", F.col("list_price").alias("new_price")
    )


def price_rise_response(clean: DataFrame, catalog: DataFrame, days: int = PRICE_WINDOW_DAYS) -> DataFrame:
    """One row per list-price rise with sign-ups, customers and churned customers of its country and
    tier in the ``days`` before it and from it on.

    Customers of a window are those whose plan on its eve has that country and tier; churned ones
    have a CHURN within it.  Plans come from the customers' plan history, so a window meets one
    period of a customer and not their rows.
    """
    rises = price_rises(catalog)
    plan = ["customer_country", "subscription_type"]
    window = lambda name, first: F.struct(F.lit(name).alias("window"), first.alias("first"), F.date_add(first, days - 1).alias("last"))
    rise = F.col("rise_date")
    windows = rises.select("plan_id", *plan, F.inline(F.array(window("before", F.date_sub(rise, days)), window("after", rise))))

    events = clean.where(F.col("cust_id").isNotNull() & F.col("transaction_date").isNotNull())
    dated = F.col("transaction_date").between(F.col("first"), F.col("last"))
    signups = events.where("transaction_type = 'INITIAL'").join(windows, plan).where(dated).groupBy("plan_id", "window").agg(F.count_distinct("event_seq").alias("signups"))

    eve = F.date_sub("first", 1)
    customers = (
        subscription_periods(events)
        .where("is_active = 1")
        .join(windows, plan)
        .where((F.col("valid_from") <= eve) & (F.col("valid_to").isNull() | (F.col("valid_to") >= eve)))
        .select("plan_id", "window", "first", "last", "cust_id")
    )
    churn_days = events.where("transaction_type = 'CHURN'").select("cust_id", "transaction_date").distinct()
    churned = customers.join(churn_days, "cust_id").where(dated).select("plan_id", "window", "cust_id").distinct()
    count = lambda rows, name: rows.groupBy("plan_id", "window").agg(F.count(F.lit(1)).alias(name))
    names = ("signups", "customers", "churned")
    found = [signups, count(customers, "customers"), count(churned, "churned")]
    figures = found[0].join(found[1], ["plan_id", "window"], "full").join(found[2], ["plan_id", "window"], "full")
    wide = figures.groupBy("plan_id").agg(
        *[F.max(F.when(F.col("window") == w, F.col(n))).alias(f"{n}_{w}") for n in names for w in ("before", "after")]
    )
    order = ["signups_before", "signups_after", "customers_before", "churned_before", "customers_after", "churned_after"]
    return rises.join(wide, "plan_id", "left").select(*rises.columns, *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in order])


def cohort_mix_effect(summary: DataFrame, channels: DataFrame, as_of: _dt.date | str = AS_OF_DEFAULT) -> DataFrame:
    """What changed retention from one sign-up year to the next: per channel, the effect of its
    share of the customers (``mix_effect``) and of its own retention (``within_effect``).

    ``channels`` names each spelling's channel.  Customers who signed up less than 180 days before
    ``as_of`` are left out.  The effects of a year add up to the change of its retention.
    """
    retained = (F.col("tenure_days") >= RETAINED_DAYS) | (F.col("is_churned") == 0)
    counts = (
        summary.where(F.col("signup_date") <= F.date_sub(F.lit(as_of).cast("date"), RETAINED_DAYS))
        .join(channels.select("referral_type", "channel"), "referral_type", "left")
        .groupBy(F.year("signup_date").alias("year"), "channel")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(retained).alias("kept"))
    )
    # One row per year.
    years = counts.groupBy("year").agg(F.sum("n").alias("total"), (F.sum("kept") / F.sum("n")).alias("rate"))
    years = years.withColumn("next_year", F.lead("year").over(Window.orderBy("year")))
    rows = counts.join(years, "year").withColumns({"share": F.col("n") / F.col("total"), "retention": F.col("kept") / F.col("n")})
    side = lambda year, new: F.struct(F.col(year).alias("cohort_year"), F.lit(new).alias("new"))
    both = rows.select("channel", "share", "retention", F.inline(F.array(side("year", True), side("next_year", False))))
    pick = lambda column, new: F.max(F.when(F.col("new") == new, F.col(column)))
    pairs = both.where("cohort_year is not null").groupBy("cohort_year", "channel").agg(
        F.coalesce(pick("share", True), F.lit(0.0)).alias("share"),
        F.coalesce(pick("share", False), F.lit(0.0)).alias("prev_share"),
        F.coalesce(pick("retention", True), pick("retention", False)).alias("retention"),
        F.coalesce(pick("retention", False), pick("retention", True)).alias("prev_retention"),
    )
    earlier = years.where("next_year is not null").select(F.col("next_year").alias("cohort_year"), F.col("rate").alias("prev_rate"))
    rates = earlier.join(years.select(F.col("year").alias("cohort_year"), "rate"), "cohort_year")
    level = (F.col("retention") + F.col("prev_retention") - F.col("rate") - F.col("prev_rate")) / 2
    return pairs.join(rates, "cohort_year").select(
        *pairs.columns,
        ((F.col("share") - F.col("prev_share")) * level).alias("mix_effect"),
        ((F.col("retention") - F.col("prev_retention")) * (F.col("share") + F.col("prev_share")) / 2).alias("within_effect"),
    )
