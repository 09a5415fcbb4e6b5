"""Cleaning: validate, standardize, remove duplicate cancellations and number
lifecycles.

The per-customer steps need the order of each customer's history.  A plain
window partitioned by customer would put all rows of one customer in one task,
and a single reseller account can hold a large share of the ledger.  Both
steps therefore work in two levels:

1. a *customer-day* aggregate (partial aggregation, so map-side combine shrinks
   the hot account before the shuffle) holds what each day contributes;
2. a window over that small table, whose size per customer is bounded by the
   number of distinct days, carries state across days;
3. the result is joined back on (customer, day), which spreads even the hottest
   customer over as many tasks as it has days, and a window partitioned by
   (customer, day) finishes the same-day ordering by ``event_seq``.

The ledger itself is shuffled once, on (customer, day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.expressions import is_bad_date, parse_iso_date, title_case
from churnwise.operators.history import DAY_KEYS, with_day_keys
from churnwise.sources.ledger import CLEAN_COLUMNS, STD_COLUMNS

KNOWN_TYPES = ("INITIAL", "UPGRADE", "REDUCTION", "CHURN")
KNOWN_TIERS = ("BASIC", "PRO", "MAX")

def _is(col: str, value: str) -> Column:
    """Exact, NULL-safe text test: NULL is never equal to ``value``."""
    return F.col(col).eqNullSafe(F.lit(value))


# --------------------------------------------------------------------------- #
# Validation and standardization
# --------------------------------------------------------------------------- #


def valid_dates(raw: DataFrame) -> DataFrame:
    """Rows whose date is NULL or a valid ``yyyy-MM-dd`` day."""
    return raw.where(~is_bad_date("transaction_date"))


def standardize(raw: DataFrame, *load_columns: str) -> DataFrame:
    """Upper-case the type, parse the date and title-case the channel.

    Rows with an unparseable date are left out (see
    :func:`quarantine_invalid_rows`).  Nothing is trimmed, so ``' churn'``
    becomes ``' CHURN'``; every other column passes unchanged and the load
    columns are dropped but for those named.  A pure projection: no shuffle.
    """
    return valid_dates(raw).select(
        "event_seq",
        "cust_id",
        F.upper("transaction_type").alias("transaction_type"),
        parse_iso_date("transaction_date").alias("transaction_date"),
        "subscription_type",
        "subscription_price",
        "customer_gender",
        "age_group",
        "customer_country",
        title_case("referral_type").alias("referral_type"),
        *load_columns,
    )


def quarantine_invalid_rows(raw: DataFrame) -> DataFrame:
    """One row per raw row and broken validation rule, with the offending text.

    Rules: null_customer, null_date, bad_date, null_type, unknown_type,
    unknown_tier, null_price and negative_price.  Only ``bad_date`` rows are
    removed from the clean ledger; the others are reported.  A narrow
    projection and ``explode``: no shuffle.
    """
    none = F.lit(None).cast("string")
    t = F.col("transaction_type")
    tier = F.col("subscription_type")
    price = F.col("subscription_price")

    def rule(name: str, broken: Column, value: Column) -> Column:
        return F.when(broken, F.struct(F.lit(name).alias("rule"), value.alias("raw_value")))

    checks = F.array(
        rule("null_customer", F.col("cust_id").isNull(), none),
        rule("null_date", F.col("transaction_date").isNull(), none),
        rule("bad_date", is_bad_date("transaction_date"), F.col("transaction_date")),
        rule("null_type", t.isNull(), none),
        rule("unknown_type", t.isNotNull() & ~F.upper(t).isin(*KNOWN_TYPES), t),
        rule("unknown_tier", tier.isNotNull() & ~tier.isin(*KNOWN_TIERS), tier),
        rule("null_price", price.isNull(), none),
        rule("negative_price", price < 0, price.cast("string")),
    )
    return raw.select(
        "event_seq",
        F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("_bad"),
        "source_file",
    ).select("event_seq", "_bad.rule", "_bad.raw_value", "source_file")


# --------------------------------------------------------------------------- #
# Customer-day state
# --------------------------------------------------------------------------- #


def customer_days(std: DataFrame) -> DataFrame:
    """What each (customer, day) carries into the cleaning rules.

    One row per distinct (cust_id, transaction_date), NULLs included, with:

    - ``drops_churn``: CHURN rows of that day are duplicates.  True when an
      earlier day of the same customer has a churn and no day strictly
      between that churn and this day has other activity (any non-NULL type
      other than CHURN).  Same-day rows never count as "between".
    - ``initials_before``: INITIAL rows of the customer on earlier days
      (undated rows sort last).

    Every pair of churns is judged on the input, as a pairwise definition
    would; only the latest earlier churn and latest earlier activity matter,
    which is what makes a running ``max`` over days enough.
    """
    daily = with_day_keys(std).groupBy(*DAY_KEYS).agg(
        F.coalesce(F.bool_or(_is("transaction_type", "CHURN")), F.lit(False)).alias("has_churn"),
        F.coalesce(
            F.bool_or(F.col("transaction_type").isNotNull() & ~_is("transaction_type", "CHURN")),
            F.lit(False),
        ).alias("has_activity"),
        F.count_if(_is("transaction_type", "INITIAL")).alias("n_initial"),
    )
    before = (
        Window.partitionBy("_cust_k", "_cust_null")
        .orderBy(F.col("_day_null"), F.col("_day_k"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_churn = F.max(F.when(F.col("has_churn") & ~F.col("_day_null"), F.col("_day_k"))).over(before)
    last_activity = F.max(F.when(F.col("has_activity") & ~F.col("_day_null"), F.col("_day_k"))).over(before)
    dated = ~F.col("_cust_null") & ~F.col("_day_null")
    return daily.select(
        *DAY_KEYS,
        (
            dated
            & F.col("has_churn")
            & last_churn.isNotNull()
            & (last_activity.isNull() | (last_activity <= last_churn))
        ).alias("drops_churn"),
        F.coalesce(F.sum("n_initial").over(before), F.lit(0)).alias("initials_before"),
    )


def _join_days(df: DataFrame, days: DataFrame) -> DataFrame:
    # Every row has its own (customer, day) in `days`: an inner equi-join on
    # the NULL-safe keys.  AQE turns it into a broadcast when `days` is small
    # at run time and keeps the shuffle join (split further by skew handling)
    # when it is not.
    return with_day_keys(df).join(days, on=DAY_KEYS, how="inner")


def _number_within_days(df: DataFrame) -> DataFrame:
    """Add ``lifecycle_num`` from ``initials_before`` and a same-day count."""
    same_day = (
        Window.partitionBy(*DAY_KEYS)
        .orderBy("event_seq")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within = F.sum(_is("transaction_type", "INITIAL").cast("int")).over(same_day)
    return df.withColumn("lifecycle_num", (F.col("initials_before") + within).cast("int"))


def _repeat_churner_days(std: DataFrame) -> DataFrame:
    """The days with churns and with other activity of customers who have churns on several days.

    Days are gathered by customer in one move, each a date; all other customers, most of them, go
    no further.  A customer has as many dates at most as the ledger has days."""
    is_churn, day = _is("transaction_type", "CHURN"), F.col("transaction_date")
    known = std.where(F.col("cust_id").isNotNull() & day.isNotNull() & F.col("transaction_type").isNotNull())
    found = known.groupBy("cust_id").agg(
        F.collect_set(F.when(is_churn, day)).alias("_churns"), F.collect_set(F.when(~is_churn, day)).alias("_others")
    )

    def typed(days: str, kind: str) -> Column:
        return F.transform(days, lambda d: F.struct(d.alias("transaction_date"), F.lit(kind).alias("transaction_type")))

    both = F.concat(typed("_churns", "CHURN"), typed("_others", "OTHER"))
    return found.where(F.size("_churns") > 1).select("cust_id", F.inline(both))


def drop_duplicate_churns(std: DataFrame) -> DataFrame:
    """Remove a CHURN that follows an earlier CHURN of the same customer with
    no other activity strictly between them.

    A run of churns keeps only its first; two churns on one day never remove
    each other; rows with a NULL customer or date are never dropped and never
    cause a drop.  Idempotent.
    """
    days = customer_days(_repeat_churner_days(std)).where("drops_churn").select(*DAY_KEYS)
    is_churn = _is("transaction_type", "CHURN")
    # Only CHURN rows can be dropped, so only they are moved to be joined.
    churns = with_day_keys(std.where(is_churn)).join(days, DAY_KEYS, "left_anti")
    return std.where(~is_churn).select(*STD_COLUMNS).unionByName(churns.select(*STD_COLUMNS))


def number_lifecycles(ledger: DataFrame) -> DataFrame:
    """Add ``lifecycle_num``: INITIAL rows of the customer so far, this row
    included, ordered by day (undated last) then ``event_seq``.

    Rows before the first INITIAL get 0; every INITIAL raises the count,
    churn or not.  Rows with a NULL customer are numbered as one customer.
    """
    days = customer_days(ledger).select(*DAY_KEYS, "initials_before")
    return _number_within_days(_join_days(ledger, days)).select(*CLEAN_COLUMNS)


def clean_ledger(std: DataFrame, keep_day_keys: bool = False) -> DataFrame:
    """Duplicate-churn removal and lifecycle numbering in one pass.

    Dropping a churn never changes INITIAL counts, so both rules read the
    same customer-day table and the ledger is joined to it once.

    With ``keep_day_keys`` the (customer, day) key columns stay in the
    output.  The result is hash-partitioned on them, and the customer-history
    steps (previous row, last earlier marker) then reuse that partitioning
    instead of shuffling the whole ledger again.
    """
    days = customer_days(std)
    joined = _join_days(std, days).where(~(F.col("drops_churn") & _is("transaction_type", "CHURN")))
    keys = DAY_KEYS if keep_day_keys else []
    return _number_within_days(joined).select(*CLEAN_COLUMNS, *keys)


def build_clean_ledger(raw: DataFrame, keep_day_keys: bool = False) -> DataFrame:
    """Raw ledger to clean ledger: drop unparseable dates, standardize, remove
    duplicate churns and number lifecycles.  Exact repeats are kept."""
    return clean_ledger(standardize(raw), keep_day_keys)


# --------------------------------------------------------------------------- #
# Reference SQL (DuckDB dialect) stating the same rules independently: the
# pairwise churn rule is written as correlated EXISTS / NOT EXISTS.
# --------------------------------------------------------------------------- #

VALID_DATE_SQL = (
    "(transaction_date IS NULL OR (regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"
    " AND try_cast(transaction_date AS DATE) IS NOT NULL))"
)

TITLE_CASE_SQL = (
    "array_to_string(list_transform(regexp_extract_all({col}, '[\\p{{L}}\\p{{Nd}}]+|[^\\p{{L}}\\p{{Nd}}]+'),"
    " lambda x: upper(x[1]) || lower(x[2:])), '')"
)

STANDARDIZED_LEDGER_SQL = f"""
SELECT event_seq, cust_id, upper(transaction_type) AS transaction_type,
       try_cast(transaction_date AS DATE) AS transaction_date, subscription_type, subscription_price,
       customer_gender, age_group, customer_country,
       CASE WHEN referral_type IS NOT NULL THEN {TITLE_CASE_SQL.format(col='referral_type')} END
         AS referral_type
FROM sub_txn
WHERE {VALID_DATE_SQL}
"""

QUARANTINE_SQL = f"""
SELECT event_seq, b.rule AS rule, b.raw_value AS raw_value, source_file FROM (
  SELECT event_seq, source_file, unnest([
    CASE WHEN cust_id IS NULL THEN {{'rule': 'null_customer', 'raw_value': NULL::VARCHAR}} END,
    CASE WHEN transaction_date IS NULL THEN {{'rule': 'null_date', 'raw_value': NULL::VARCHAR}} END,
    CASE WHEN NOT {VALID_DATE_SQL} THEN {{'rule': 'bad_date', 'raw_value': transaction_date}} END,
    CASE WHEN transaction_type IS NULL THEN {{'rule': 'null_type', 'raw_value': NULL::VARCHAR}} END,
    CASE WHEN transaction_type IS NOT NULL
          AND upper(transaction_type) NOT IN ('INITIAL', 'UPGRADE', 'REDUCTION', 'CHURN')
         THEN {{'rule': 'unknown_type', 'raw_value': transaction_type}} END,
    CASE WHEN subscription_type IS NOT NULL AND subscription_type NOT IN ('BASIC', 'PRO', 'MAX')
         THEN {{'rule': 'unknown_tier', 'raw_value': subscription_type}} END,
    CASE WHEN subscription_price IS NULL THEN {{'rule': 'null_price', 'raw_value': NULL::VARCHAR}} END,
    CASE WHEN subscription_price < 0
         THEN {{'rule': 'negative_price', 'raw_value': CAST(subscription_price AS VARCHAR)}} END
  ]) AS b FROM sub_txn
) t
WHERE b IS NOT NULL
"""
