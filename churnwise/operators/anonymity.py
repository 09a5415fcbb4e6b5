"""Customer rows that nobody can be recognised by."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.operators.reports import tenure_bucket
from churnwise.sources.tables import ensure_checkpoint_dir

WITHHELD = "*"
IDENTIFYING = ["customer_country", "customer_gender", "age_group", "channel", "tenure_bucket"]
PUBLISHED = [*IDENTIFYING, "current_tier", "is_churned", "ever_upgraded", "ever_reduced"]


def _plan(groups: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """Add ``shown`` to ``groups`` (one row per combination of values, ``n`` customers): the columns
    to show, NULL where fewer than ``k`` customers are left even with every value withheld.

    Combinations of ``k`` customers stay whole.  The rest are merged by withholding one column,
    then two, and so on, as soon as ``k`` of them look alike.
    """
    groups = groups.withColumn("shown", F.lit(None).cast("array<string>"))
    for size in range(len(columns), -1, -1):
        for shown in combinations(columns, size):
            alike = F.sum(F.when(F.col("shown").isNull(), F.col("n"))).over(Window.partitionBy(*shown))
            keep = F.array(*map(F.lit, shown)).cast("array<string>")
            groups = groups.withColumn("shown", F.coalesce("shown", F.when(alike >= k, keep)))
        groups = groups.checkpoint()
    return groups


def _mask(columns: Sequence[str]) -> list:
    return [F.when(F.array_contains("shown", c), F.col(c)).otherwise(WITHHELD).alias(c) for c in columns]


def withhold_rare(rows: DataFrame, columns: Sequence[str], k: int, key: str) -> DataFrame:
    """Replace values of the text ``columns`` by ``*`` until every combination stands on ``k`` rows.

    ``key`` identifies a row.  Where fewer than ``k`` rows are left that match no others, rows of
    one published combination join them with all values withheld: just as many as are missing if
    that combination can spare them, else all of it, which are fewer than ``2 * k``.  NULL is a
    value of its own.  A table of fewer than ``k`` rows gives none.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    plan = _plan(rows.groupBy(*columns).agg(F.count("*").alias("n")), columns, k)
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"p.{c}")) for c in columns]
    planned = rows.alias("r").join(plan.alias("p"), same).select("r.*", "p.shown")
    left = plan.where("shown is null").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    if left:
        missing = k - left
        shown = plan.where("shown is not null").groupBy("shown", *[m.alias(f"_{c}") for m, c in zip(_mask(columns), columns)])
        taken = F.when(F.col("n") >= k + missing, missing).otherwise(F.col("n"))
        lost = taken * F.size("shown")
        donor = shown.agg(F.sum("n").alias("n")).orderBy(lost, "shown", *[f"_{c}" for c in columns]).withColumn("taken", taken).first()
        if donor is None:
            return rows.limit(0)
        member = F.col("shown") == F.array(*map(F.lit, donor.shown)).cast("array<string>")
        for c in donor.shown:
            member = member & F.col(c).eqNullSafe(F.lit(donor[f"_{c}"]))
        # Fewer than 2 * k keys.
        keys = [r[0] for r in planned.where(member).orderBy(F.col(key).asc_nulls_last()).limit(donor.taken).select(key).collect()]
        chosen = F.coalesce(F.col(key).isin([x for x in keys if x is not None]), F.lit(None in keys))
        nothing = F.array().cast("array<string>")
        planned = planned.withColumn("shown", F.when(chosen, nothing).otherwise(F.coalesce("shown", nothing)))
    masks = dict(zip(columns, _mask(columns)))
    return planned.select(*[masks.get(c, F.col(c)) for c in rows.columns])


def anonymous_customers(summary: DataFrame, channel_names: DataFrame, k: int = 10) -> DataFrame:
    """The customer summary without ids, dates and prices, such that every combination of country,
    gender, age group, channel and tenure bucket stands on ``k`` customers.

    ``channel_names`` maps ``referral_type`` to ``channel``.
    """
    named = summary.join(channel_names.select("referral_type", "channel"), "referral_type", "left")
    rows = named.withColumn("tenure_bucket", tenure_bucket()).select("cust_id", *PUBLISHED)
    return withhold_rare(rows, IDENTIFYING, k, "cust_id").select(*PUBLISHED)


def smallest_group(published: DataFrame) -> int | None:
    """Rows of the rarest combination of identifying values; None for an empty table."""
    return published.groupBy(*IDENTIFYING).count().agg(F.min("count")).first()[0]
