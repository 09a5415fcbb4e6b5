"""Shared column expressions."""

from churnwise.functions.expressions import (
    AS_OF_DEFAULT,
    ORDER_COLUMNS,
    is_bad_date,
    mean_round,
    month_of,
    order_key,
    parse_iso_date,
    pct,
    round_half_away,
    title_case,
    utc_day,
)

__all__ = [
    "AS_OF_DEFAULT",
    "ORDER_COLUMNS",
    "is_bad_date",
    "mean_round",
    "month_of",
    "order_key",
    "parse_iso_date",
    "pct",
    "round_half_away",
    "title_case",
    "utc_day",
]
