"""Column expressions shared by every operator.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.  None depends on the session
time zone or on ANSI mode, so results are the same under any session settings.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Default end date of the observation window used for tenure.
AS_OF_DEFAULT = _dt.date(2022, 12, 31)

#: A strictly shaped ISO day: four-digit year, two-digit month and day.
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

#: Runs of letters and digits (any script) and the runs between them.
_WORD_OR_GAP = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+"

#: Columns that define the order of a customer's history: undated rows last,
#: then by day, then by event number.
ORDER_COLUMNS = ("transaction_date", "event_seq")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text into a date; NULL for NULL or anything else.

    The shape check rejects ``2021-1-5``, ``20210105`` and trailing junk; the
    parse rejects impossible days such as ``2021-02-30`` and month ``00``.
    """
    text = _col(text)
    return F.when(text.rlike(_ISO_DAY), F.try_to_date(text, "yyyy-MM-dd"))


def is_bad_date(text: Column | str) -> Column:
    """True when the text is present but is not a valid ``yyyy-MM-dd`` day."""
    text = _col(text)
    return text.isNotNull() & parse_iso_date(text).isNull()


def title_case(text: Column | str) -> Column:
    """Upper-case the first character of each run of letters and digits and
    lower-case the rest; every other character stays as it is.

    ``paid-social`` gives ``Paid-Social``, ``TV`` gives ``Tv`` and
    ``e_mail x2y`` gives ``E_Mail X2y``.  Spark's ``initcap`` splits on blanks
    only, so the text is split into runs first and re-joined afterwards.
    """
    text = _col(text)
    runs = F.regexp_extract_all(text, F.lit(_WORD_OR_GAP), 0)
    cased = F.transform(
        runs,
        lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
    )
    return F.when(text.isNotNull(), F.array_join(cased, ""))


def month_of(day: Column | str) -> Column:
    """First day of the month of a date column (NULL stays NULL)."""
    return F.trunc(_col(day), "month")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))


def order_key(date_col: str = "transaction_date", seq_col: str = "event_seq") -> Column:
    """Sort key of a customer's history: dated rows first by day, undated last,
    then by event number.  Used with ``min_by``/``max_by`` and in windows."""
    return F.struct(
        F.col(date_col).isNull().alias("undated"),
        F.col(date_col).alias("day"),
        F.col(seq_col).alias("seq"),
    )


def round_half_away(value: Column, places: int) -> Column:
    """Round a decimal half away from zero (Spark's ``round`` on decimals)."""
    return F.round(value, places)


def pct(k: Column, n: Column, places: int = 1) -> Column:
    """``100 * k / n`` rounded half away from zero, computed in exact decimals.

    The quotient keeps 18 decimals before the single rounding step, which is
    exact for any count below 10**17.  NULL when ``n`` is 0 or NULL.
    """
    num = (k.cast("decimal(20,0)") * F.lit(100)).cast("decimal(20,0)")
    den = n.cast("decimal(19,0)")
    return F.round(F.try_divide(num, den), places)


def mean_round(value: Column, places: int, scale: int = 0) -> Column:
    """Exact mean of the non-NULL values of ``value`` rounded once, half away
    from zero.  ``scale`` is the number of decimals the input carries.

    Spark's ``avg`` of integers is a double and can round the wrong way at a
    half; a decimal sum over a count keeps at least 14 exact decimals.
    """
    total = F.sum(value.cast(f"decimal(24,{scale})")).cast(f"decimal(24,{scale})")
    return F.round(F.try_divide(total, F.count(value).cast("decimal(19,0)")), places)
