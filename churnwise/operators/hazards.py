"""A Cox proportional-hazards model of churn.

The model tells how a customer's market, channel, first tier, sign-up year and upgrading raise or
lower the risk of churning on any day.  All covariates are categories, so customers with the same
levels are interchangeable: Spark counts them per set of levels and tenure day, and every Newton
step is an aggregation over these counts.  Their number depends on the levels and the span of
days, not on the number of customers.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.sources.tables import ensure_checkpoint_dir

FIXED = ("customer_country", "referral_type", "initial_tier", "signup_year")
COVARIATES = (*FIXED, "upgraded")
OTHER = "OTHER"
#: Values held by a smaller share of the customers are joined to :data:`OTHER`.
LEAST_SHARE = 0.01
MAX_STEPS = 50


def _with_common_levels(customers: DataFrame) -> DataFrame:
    """Replace NULL and rare values of the fixed covariates by :data:`OTHER`."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("covariate"), F.col(c).alias("level")) for c in FIXED]))
    counts = customers.select(values.alias("v")).groupBy("v.covariate", "v.level").count()
    total = F.sum("count").over(Window.partitionBy("covariate"))
    # At most 1 / LEAST_SHARE levels of each covariate reach the driver.
    common = counts.withColumn("total", total).where((F.col("count") >= LEAST_SHARE * F.col("total")) & F.col("level").isNotNull()).collect()
    levels = {c: [row.level for row in common if row.covariate == c] for c in FIXED}
    return customers.withColumns({c: F.when(F.col(c).isin(levels[c]), F.col(c)).otherwise(OTHER) for c in FIXED})


def risk_counts(summary: DataFrame, clean: DataFrame) -> DataFrame:
    """Customers per set of levels, as changes by tenure day.

    Those at risk on day t are the sum of ``n`` over the days from t on; ``churned`` of them churn
    on the day itself.  A customer counts as upgraded from the day after their first UPGRADE: they
    leave the set of levels without it on that day and are in the one with it afterwards.
    """
    upgrades = clean.where(F.col("transaction_type").eqNullSafe("UPGRADE")).groupBy("cust_id").agg(F.min("transaction_date").alias("upgraded_on"))
    customers = summary.where("tenure_days >= 0").join(upgrades, "cust_id", "left").select(
        "customer_country",
        "referral_type",
        "initial_tier",
        F.year("signup_date").cast("string").alias("signup_year"),
        F.col("tenure_days").alias("last_day"),
        "is_churned",
        F.datediff("upgraded_on", "signup_date").alias("upgrade_day"),
    )

    def change(upgraded: str, day: Column, n: int, churned: Column) -> Column:
        return F.struct(F.lit(upgraded).alias("upgraded"), day.alias("day"), F.lit(n).alias("n"), churned.alias("churned"))

    last, upgrade, churned, none = F.col("last_day"), F.col("upgrade_day"), F.col("is_churned"), F.lit(0)
    changes = F.when(
        upgrade < last,
        F.array(change("no", upgrade, 1, none), change("yes", upgrade, -1, none), change("yes", last, 1, churned)),
    ).otherwise(F.array(change("no", last, 1, churned)))
    changes = _with_common_levels(customers).select(*FIXED, F.inline(changes))
    return changes.groupBy(*COVARIATES, "day").agg(F.sum("n").alias("n"), F.sum("churned").alias("churned"))


class Level(NamedTuple):
    covariate: str
    level: str
    customers: int
    churned: int


def _levels(counts: DataFrame) -> list[Level]:
    found = F.inline(F.array(*[F.struct(F.lit(c).alias("covariate"), F.col(c).alias("level")) for c in COVARIATES]))
    rows = counts.select("n", "churned", found).groupBy("covariate", "level").agg(F.sum("n"), F.sum("churned"))
    return [Level(*row) for row in rows.collect()]


def _reference(levels: list[Level]) -> Level:
    """'no' of upgraded, else the level of most customers, ties to the smallest text."""
    if levels[0].covariate == "upgraded":
        return next((x for x in levels if x.level == "no"), levels[0])
    return min(levels, key=lambda x: (-x.customers, x.level))


class _Fit:
    """Partial likelihood (ties by Breslow) over cells (active levels, day, n, churned)."""

    def __init__(self, cells: DataFrame, size: int):
        self.cells, self.size = cells, size
        days = cells.groupBy("day").agg(F.sum("churned").alias("churned")).orderBy("day").collect()
        self.days = [row.day for row in days]  # one row per tenure day
        self.churned = np.array([row.churned for row in days], float)
        own = dict(cells.select("churned", F.explode("active").alias("i")).groupBy("i").agg(F.sum("churned")).collect())
        self.observed = np.array([own.get(i, 0) for i in range(size)], float)

    def _weighted(self, beta: np.ndarray) -> DataFrame:
        value = F.array(*[F.lit(float(b)) for b in beta])
        risk = F.exp(F.aggregate("active", F.lit(0.0), lambda total, i: total + F.get(value, i)))
        return self.cells.withColumn("risk", risk * F.col("n"))

    def slope(self, beta: np.ndarray) -> tuple[float, np.ndarray]:
        """Log-likelihood and its gradient; keeps what :meth:`information` needs."""
        everyone = F.concat("active", F.array(F.lit(self.size)))
        sums = self._weighted(beta).select("day", "risk", F.explode(everyone).alias("i")).groupBy("day", "i").agg(F.sum("risk")).collect()
        at, per_day = {day: k for k, day in enumerate(self.days)}, np.zeros((len(self.days), self.size + 1))
        for day, i, risk in sums:
            per_day[at[day], i] = risk
        at_risk = per_day[::-1].cumsum(0)[::-1]
        with_churn = self.churned > 0
        churned, total = self.churned[with_churn], at_risk[with_churn, self.size]
        self.means = at_risk[with_churn, : self.size] / total[:, None]
        self.hazard = np.zeros(len(self.days))
        self.hazard[with_churn] = churned / total
        return float(self.observed @ beta - churned @ np.log(total)), self.observed - churned @ self.means

    def information(self, beta: np.ndarray) -> np.ndarray:
        """Observed information at ``beta``, for which :meth:`slope` was called last."""
        spark = self.cells.sparkSession
        hazard = spark.createDataFrame(list(zip(self.days, self.hazard.cumsum().tolist())), "day int, hazard double")
        pairs = F.flatten(F.transform("active", lambda i: F.transform("active", lambda j: F.struct(i.alias("i"), j.alias("j")))))
        sums = self._weighted(beta).join(hazard, "day").select((F.col("risk") * F.col("hazard")).alias("x"), F.inline(pairs))
        second = np.zeros((self.size, self.size))
        for i, j, x in sums.groupBy("i", "j").agg(F.sum("x")).collect():
            second[i, j] = x
        churned = self.churned[self.churned > 0]
        return second - (self.means * churned[:, None]).T @ self.means

    def maximum(self) -> tuple[np.ndarray, np.ndarray]:
        """Coefficients and their standard errors, by Newton steps that are halved while they
        lower the likelihood."""
        beta = np.zeros(self.size)
        height, slope = self.slope(beta)
        for _ in range(MAX_STEPS):
            inverse = np.linalg.pinv(self.information(beta), hermitian=True)
            step = inverse @ slope
            if slope @ step < 1e-9 * (1 + abs(height)):
                return beta + step, np.sqrt(np.maximum(np.diag(inverse), 0))
            new_height, new_slope = self.slope(beta + step)
            while new_height < height - 1e-9 * abs(height):
                step /= 2
                new_height, new_slope = self.slope(beta + step)
            beta, height, slope = beta + step, new_height, new_slope
        return beta, np.sqrt(np.maximum(np.diag(inverse), 0))


def churn_hazard_ratios(summary: DataFrame, clean: DataFrame) -> DataFrame:
    """(covariate, level, hazard_ratio, std_error) for every level but each covariate's reference.

    The reference is 'no' for ``upgraded``, else the level of most customers.  A level without
    churns has NULL for both figures, and customers leave the fit while they are at it; where the
    reference itself has no churns, its covariate has no ratios.  Customers without a tenure, or
    with a negative one, are left out.
    """
    spark = summary.sparkSession
    ensure_checkpoint_dir(spark)
    counts = risk_counts(summary, clean).checkpoint()
    found = _levels(counts)
    by_covariate = {c: [x for x in found if x.covariate == c] for c in COVARIATES}
    references = {c: _reference(levels) for c, levels in by_covariate.items() if levels}
    fitted: list[Level] = []
    for c, reference in references.items():
        with_churn = sorted((x for x in by_covariate[c] if x.churned), key=lambda x: x.level)
        base = reference if reference.churned else next(iter(with_churn), None)
        fitted += [x for x in with_churn if x != base]
    number = {(x.covariate, x.level): i for i, x in enumerate(fitted)}

    ratios: dict[tuple[str, str], tuple[float, float]] = {}
    if fitted:
        kept = F.lit(True)
        for x in found:
            if not x.churned:
                kept = kept & (F.col(x.covariate) != x.level)
        active = F.array_compact(F.array(*[F.when(F.col(c) == level, F.lit(i)) for (c, level), i in number.items()]))
        cells = counts.where(kept).groupBy(active.alias("active"), "day").agg(F.sum("n").alias("n"), F.sum("churned").alias("churned"))
        beta, errors = _Fit(cells.checkpoint(), len(fitted)).maximum()
        ratios = {key: (math.exp(beta[i]), float(errors[i])) for key, i in number.items() if references[key[0]].churned}
    rows = [(x.covariate, x.level, *ratios.get((x.covariate, x.level), (None, None))) for x in found if x != references[x.covariate]]
    return spark.createDataFrame(rows, "covariate string, level string, hazard_ratio double, std_error double")
