"""Marketing campaigns that fall due a fixed number of days after sign-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days after sign-up on which each campaign falls due.
CAMPAIGNS = {"upgrade prompt": 30, "re-engagement 60": 60, "re-engagement 90": 90}
UPGRADE_PROMPT = "upgrade prompt"


def campaign_calendar(clean: DataFrame) -> DataFrame:
    """(cust_id, campaign, due_date, subscription_type, subscription_price, customer_country).

    A campaign is judged by the customer's rows dated before its due date; the last of them, by
    day and event number, must not be a CHURN.  The upgrade prompt also goes only to customers who
    never upgraded and are not on MAX.  Rows without customer or date are left out.

    Rows are folded to one per customer and day first, so each customer's days, and not their
    rows, come together; all campaigns are then judged in one aggregation.
    """
    t = F.col("transaction_type")
    days = (
        clean.where(F.col("cust_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("cust_id", "transaction_date")
        .agg(
            F.max_by(F.struct("transaction_type", "subscription_type", "subscription_price", "customer_country"), "event_seq").alias("state"),
            F.coalesce(F.bool_or(t == "UPGRADE"), F.lit(False)).alias("upgraded"),
        )
        .withColumn("signup", F.min("transaction_date").over(Window.partitionBy("cust_id")))
        .where(F.col("transaction_date") < F.date_add("signup", max(CAMPAIGNS.values())))
    )

    def judged(campaign: str, after: int):
        due = F.date_add("signup", after)
        before = F.col("transaction_date") < due
        return F.struct(
            F.lit(campaign).alias("campaign"),
            F.max(due).alias("due_date"),
            F.max_by(F.when(before, F.col("state")), F.when(before, F.col("transaction_date"))).alias("state"),
            F.bool_or(before & F.col("upgraded")).alias("upgraded"),
        )

    found = days.groupBy("cust_id").agg(F.array(*[judged(c, n) for c, n in CAMPAIGNS.items()]).alias("campaigns"))
    prompted = ~F.col("upgraded") & ~F.col("subscription_type").eqNullSafe("MAX")
    return (
        found.select("cust_id", F.inline("campaigns"))
        .select("cust_id", "campaign", "due_date", "state.*", "upgraded")
        .where(~F.col("transaction_type").eqNullSafe("CHURN") & ((F.col("campaign") != UPGRADE_PROMPT) | prompted))
        .drop("transaction_type", "upgraded")
    )
