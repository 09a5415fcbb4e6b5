"""Predictive models: churn and upgrade propensity, an MRR forecast and
behaviour segments, all trained with Spark ML on per-customer features.

Features for a cutoff day use only ledger rows dated on or before it; they
are one ``groupBy('cust_id')`` aggregation, so the largest account is
combined map-side like any other.  Customers are split into training and
held-out sets by a hash of ``cust_id``, which is stable across runs and
partitionings.
"""

from __future__ import annotations

import datetime as _dt
import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.expressions import AS_OF_DEFAULT, order_key
from churnwise.sources.tables import ensure_checkpoint_dir, new_run_folder

log = logging.getLogger(__name__)

CUTOFF_DEFAULT = _dt.date(2022, 6, 30)
HORIZON_DAYS = 90
HOLDOUT_BUCKETS = 5  # one bucket of five is held out
COUNTRIES = ("Sweden", "Denmark", "Finland", "Norway")
TIERS = ("BASIC", "PRO", "MAX")


def _is(value: str) -> Column:
    return F.col("transaction_type").eqNullSafe(F.lit(value))


def held_out() -> Column:
    """True for the customers kept out of training."""
    return F.pmod(F.xxhash64(F.col("cust_id"), F.lit("holdout")), F.lit(HOLDOUT_BUCKETS)) == 0


def _day(day: Column | _dt.date | str) -> Column:
    return day if isinstance(day, Column) else F.lit(day).cast("date")


def features_at(clean: DataFrame, cutoff: _dt.date | str = CUTOFF_DEFAULT) -> DataFrame:
    """Per customer with a row dated on or before ``cutoff``: activity counts,
    tenure, recency, latest tier, price and country, and whether the
    customer is active (latest row not a CHURN)."""
    cut = _day(cutoff)
    rows = clean.where(
        F.col("cust_id").isNotNull() & F.col("transaction_date").isNotNull() & (F.col("transaction_date") <= cut)
    )
    latest = F.max_by(
        F.struct("transaction_type", "subscription_type", "subscription_price", "customer_country"), order_key()
    )
    agg = rows.groupBy("cust_id").agg(
        F.min("transaction_date").alias("_first"),
        F.max("transaction_date").alias("_last"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(_is("INITIAL")).alias("n_initials"),
        F.count_if(_is("UPGRADE")).alias("n_upgrades"),
        F.count_if(_is("REDUCTION")).alias("n_reductions"),
        F.count_if(_is("CHURN")).alias("n_churns"),
        F.max(F.when(_is("UPGRADE") | _is("REDUCTION"), F.col("transaction_date"))).alias("_last_change"),
        latest.alias("_l"),
    )
    out = agg.select(
        "cust_id",
        (~F.col("_l.transaction_type").eqNullSafe(F.lit("CHURN"))).alias("active"),
        F.col("_l.subscription_type").alias("current_tier"),
        F.datediff(cut, "_first").cast("double").alias("tenure_days"),
        F.datediff(cut, "_last").cast("double").alias("days_since_last_event"),
        F.coalesce(F.datediff(cut, "_last_change"), F.datediff(cut, "_first")).cast("double").alias(
            "days_since_plan_change"
        ),
        F.col("n_events").cast("double").alias("n_events"),
        F.col("n_initials").cast("double").alias("n_initials"),
        F.col("n_upgrades").cast("double").alias("n_upgrades"),
        F.col("n_reductions").cast("double").alias("n_reductions"),
        F.col("n_churns").cast("double").alias("n_churns"),
        F.coalesce(F.col("_l.subscription_price").cast("double"), F.lit(0.0)).alias("current_price"),
        *[(F.col("_l.subscription_type") == t).cast("double").alias(f"tier_{t.lower()}") for t in TIERS],
        *[(F.col("_l.customer_country") == c).cast("double").alias(f"country_{c.lower()}") for c in COUNTRIES],
    )
    return out.fillna(0.0)


FEATURES = [
    "tenure_days",
    "days_since_last_event",
    "days_since_plan_change",
    "n_events",
    "n_initials",
    "n_upgrades",
    "n_reductions",
    "n_churns",
    "current_price",
    *[f"tier_{t.lower()}" for t in TIERS],
    *[f"country_{c.lower()}" for c in COUNTRIES],
]


def label_within(clean: DataFrame, kind: str, cutoff, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Customers with a row typed exactly ``kind`` dated after ``cutoff`` and
    no later than ``cutoff + horizon_days``."""
    cut = _day(cutoff)
    d = F.col("transaction_date")
    return (
        clean.where(
            F.col("cust_id").isNotNull() & _is(kind) & (d > cut) & (d <= F.date_add(cut, horizon_days))
        )
        .select("cust_id")
        .distinct()
        .withColumn("label", F.lit(1))
    )


@dataclass
class PropensityResult:
    """Scores of every eligible customer and the held-out ROC AUC."""

    scores: DataFrame
    holdout_auc: float | None
    n_train: int
    n_holdout: int


def _past_and_present(clean: DataFrame, kind: str, cutoff, horizon_days: int, eligible: Column) -> tuple[DataFrame, DataFrame]:
    """Training rows, with features ``horizon_days`` before the cutoff and labels up to it,
    and the rows to score at the cutoff, with what really followed."""
    earlier = F.date_add(F.lit(cutoff).cast("date"), -horizon_days)

    def rows(at) -> DataFrame:
        labels = label_within(clean, kind, at, horizon_days)
        return features_at(clean, at).where(eligible).join(labels, "cust_id", "left").fillna(0, ["label"])

    return rows(earlier), rows(cutoff)


def _fit_and_score(past: DataFrame, present: DataFrame, score_name: str) -> PropensityResult:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    model = Pipeline(
        stages=[assembler, LogisticRegression(featuresCol="_features", labelCol="label", maxIter=50, regParam=0.01)]
    )
    ensure_checkpoint_dir(past.sparkSession)
    data = past.withColumn("_holdout", held_out()).checkpoint()
    train = data.where(~F.col("_holdout"))
    holdout = data.where(F.col("_holdout"))
    fitted = model.fit(train)
    scored = fitted.transform(present).withColumn(score_name, vector_to_array("probability")[1])
    auc = None
    n_holdout = holdout.count()
    if n_holdout and holdout.where("label = 1").count() and holdout.where("label = 0").count():
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC"
        )
        auc = evaluator.evaluate(fitted.transform(holdout))
    log.info("%s held-out ROC AUC: %s", score_name, auc)
    return PropensityResult(
        scores=scored.select("cust_id", score_name, F.col("label").cast("int").alias("label")),
        holdout_auc=auc,
        n_train=train.count(),
        n_holdout=n_holdout,
    )


def churn_propensity(clean: DataFrame, cutoff=CUTOFF_DEFAULT, horizon_days: int = HORIZON_DAYS) -> PropensityResult:
    """Chance that a customer active at ``cutoff`` cancels within the next
    ``horizon_days`` days, from a logistic regression trained on history up
    to the cutoff; the ROC AUC is measured on held-out customers."""
    past, present = _past_and_present(clean, "CHURN", cutoff, horizon_days, F.col("active"))
    return _fit_and_score(past, present, "churn_score")


def upgrade_propensity(clean: DataFrame, cutoff=CUTOFF_DEFAULT, horizon_days: int = HORIZON_DAYS) -> PropensityResult:
    """Chance that a customer active on BASIC or PRO at ``cutoff`` upgrades
    within ``horizon_days`` days."""
    eligible = F.col("active") & F.col("current_tier").isin("BASIC", "PRO")
    past, present = _past_and_present(clean, "UPGRADE", cutoff, horizon_days, eligible)
    return _fit_and_score(past, present, "upgrade_score")


def model_evaluation(results: dict[str, PropensityResult]) -> DataFrame:
    """One row per model: held-out ROC AUC and the sizes of both sets."""
    spark = next(iter(results.values())).scores.sparkSession
    rows = [(name, r.holdout_auc, r.n_train, r.n_holdout) for name, r in results.items()]
    return spark.createDataFrame(rows, "model string, holdout_auc double, n_train long, n_holdout long")


def mrr_forecast(active_by_month: DataFrame, horizon_months: int = 6) -> DataFrame:
    """Forecast each country's standing MRR for the ``horizon_months`` after the ledger's last
    month, from a least-squares trend over all its months (one aggregation over a table of
    countries x months).  A month without subscribers counts as zero."""
    mrr = active_by_month.where(F.col("month").isNotNull()).select(
        "customer_country", "month", F.coalesce(F.col("mrr"), F.lit(0)).cast("double").alias("mrr")
    )
    country = Window.partitionBy("customer_country").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(country), -1), F.max("month").over(Window.partitionBy()))
    # Each month is followed by the empty ones up to the country's next month.
    month = F.explode(F.sequence("month", "_until", F.expr("interval 1 month"))).alias("_m")
    recent = (
        mrr.select("*", until.alias("_until"), F.max("month").over(Window.partitionBy()).alias("_last"))
        .select("customer_country", "month", "mrr", "_last", month)
        .select(
            "customer_country",
            "_last",
            F.when(F.col("_m") == F.col("month"), F.col("mrr")).otherwise(0.0).alias("mrr"),
            F.months_between("_m", "_last").cast("double").alias("_x"),
        )
    )
    fit = recent.groupBy("customer_country").agg(
        F.max("_last").alias("_last"),
        F.regr_slope("mrr", "_x").alias("trend_per_month"),
        F.regr_intercept("mrr", "_x").alias("_level"),
        F.count(F.lit(1)).alias("history_months"),
    )
    ahead = fit.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(horizon_months))).alias("months_ahead")
    )
    level = F.coalesce(F.col("_level"), F.lit(0.0))
    slope = F.coalesce(F.col("trend_per_month"), F.lit(0.0))
    return ahead.select(
        "customer_country",
        F.add_months("_last", F.col("months_ahead")).alias("month"),
        "months_ahead",
        F.round(F.greatest(level + slope * F.col("months_ahead"), F.lit(0.0)), 2)
        .cast("decimal(20,2)")
        .alias("forecast_mrr"),
        F.round(slope, 2).alias("trend_per_month"),
        "history_months",
    ).orderBy(F.col("customer_country").asc_nulls_last(), "month")


SEGMENT_FEATURES = ["tenure_days", "current_price", "ever_upgraded", "ever_reduced", "is_churned"]
#: Customers in one file of stored features.  A task takes several small files, some 30 at most.
FEATURES_PER_FILE = 50_000


def customer_segments(summary: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Behaviour segments from k-means on standardized tenure, price,
    plan-change flags and churn.  Segments are numbered by mean tenure,
    shortest first, so numbers are stable across runs.

    The features are stored first, since every pass of the clustering reads them, in files of a
    bounded number of customers: more customers make more files and tasks, not larger ones."""
    data = summary.select(
        "cust_id",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in SEGMENT_FEATURES],
    )
    path = new_run_folder(summary.sparkSession, "segment-features")
    data.write.option("maxRecordsPerFile", FEATURES_PER_FILE).parquet(path)
    data = summary.sparkSession.read.schema(data.schema).parquet(path)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=seed),
        ]
    )
    clustered = pipeline.fit(data).transform(data)
    order = clustered.groupBy("_cluster").agg(F.avg("tenure_days").alias("_t"))
    ranked = order.select(
        "_cluster", (F.row_number().over(Window.orderBy("_t", "_cluster")) - 1).cast("int").alias("segment")
    )
    # ``ranked`` holds one row per cluster, so exactly k rows.
    return clustered.join(F.broadcast(ranked), "_cluster").select("cust_id", "segment", *SEGMENT_FEATURES)


def segment_profiles(summary: DataFrame) -> DataFrame:
    """Size, mean tenure and price, and rates of plan changes and churn of each behaviour segment.

    Means skip missing values; the clustering itself counts them as 0.
    """
    ensure_checkpoint_dir(summary.sparkSession)
    summary = summary.checkpoint()  # read by the clustering and by the profiles
    changed = F.greatest("ever_upgraded", "ever_reduced")
    return (
        summary.join(customer_segments(summary).select("cust_id", "segment"), "cust_id")
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg("tenure_days").alias("avg_tenure_days"),
            F.avg(F.col("current_price").cast("double")).alias("avg_price"),
            F.avg(changed).alias("plan_change_rate"),
            F.avg("is_churned").alias("churn_rate"),
        )
        .orderBy("segment")
    )


def lifetime_value_forecast(clean: DataFrame, cutoff: _dt.date | str = AS_OF_DEFAULT, months: int = 12) -> DataFrame:
    """Revenue to expect in the next ``months`` from every customer active at ``cutoff``.

    The churn score is the chance of churning within a quarter, so a customer is still there after
    m months with the chance (1 - score) ** (m / 3).  What their full price would bring beyond
    that is at risk.  Rows dated after the cutoff, and undated ones, are not looked at.
    """
    known = clean.where(F.col("transaction_date") <= F.lit(cutoff).cast("date"))
    scores = churn_propensity(known, cutoff).scores.select("cust_id", "churn_score")
    prices = known.groupBy("cust_id").agg(F.max_by(F.struct("subscription_price"), order_key())["subscription_price"].alias("current_price"))
    stays = 1 - F.col("churn_score")
    expected = F.col("current_price").cast("double") * sum((F.pow(stays, F.lit(m / 3)) for m in range(1, months + 1)), F.lit(0.0))
    return scores.join(prices, "cust_id").select(
        "cust_id", "churn_score", "current_price", expected.alias("expected_revenue"), (months * F.col("current_price").cast("double") - expected).alias("value_at_risk")
    )


__all__ = [
    "PropensityResult",
    "churn_propensity",
    "customer_segments",
    "features_at",
    "lifetime_value_forecast",
    "model_evaluation",
    "mrr_forecast",
    "segment_profiles",
    "upgrade_propensity",
]
