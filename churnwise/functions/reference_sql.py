"""Text helpers for reference SQL written in the DuckDB dialect.

DuckDB turns decimal division into a double, so exact rates and means are
stated with integer arithmetic: ``q = sign(N) * ((2|N| + D) // (2D))`` is
``N / D`` rounded half away from zero.
"""

from __future__ import annotations


def sql_pct(k: str, n: str, places: int = 1) -> str:
    """``100 * k / n`` rounded half away from zero; NULL when ``n`` is 0."""
    num = f"(CAST({k} AS HUGEINT) * {100 * 10**places})"
    den = f"CAST(NULLIF({n}, 0) AS HUGEINT)"
    return f"CAST(((2 * {num} + {den}) // (2 * {den})) AS DOUBLE) / {10**places}"


def sql_mean(x: str, places: int, scale: int = 0) -> str:
    """Exact mean of ``x`` (carrying ``scale`` decimals) rounded half away
    from zero to ``places``; NULL over no values."""
    num = f"(CAST(sum(CAST(round(({x}) * {10**scale}) AS HUGEINT)) AS HUGEINT) * {10**places})"
    den = f"(CAST(NULLIF(count({x}), 0) AS HUGEINT) * {10**scale})"
    return (
        f"CAST(sign({num}) * ((2 * abs({num}) + {den}) // (2 * {den})) AS DOUBLE) / {10**places}"
    )


def sql_round_double(x: str, places: int = 0) -> str:
    """Round a double half away from zero."""
    return f"round({x}, {places})"
