"""Exact two-decimal rounding.

Rates and means are rounded half away from zero from their exact rational
value.  Rounding a floating-point quotient can land on the wrong side of a
tie (41/40 is not exactly 1.025 as a double), so the hundredths are computed
with integer arithmetic: for a ratio a/n with n > 0,
``hundredths = sign(a) * ((200 * |a| + n) div (2 * n))``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _sql(c: Column | str) -> str | None:
    """SQL text of a column given by name; None for a Column object."""
    return f"`{c}`" if isinstance(c, str) else None


def _hundredths_sql(a: str, n: str) -> str:
    a, n = f"CAST({a} AS BIGINT)", f"CAST({n} AS BIGINT)"
    return (f"CASE WHEN {n} <> 0 THEN (CASE WHEN {a} < 0 THEN -1 ELSE 1 END) "
            f"* ((abs({a}) * 200 + {n}) div ({n} * 2)) END")


def _decimal_sql(hundredths_sql: str, precision: int) -> str:
    return f"CAST(CAST({hundredths_sql} AS DECIMAL(38,0)) / 100 AS DECIMAL({precision},2))"


def hundredths(numerator: Column | str, denominator: Column | str) -> Column:
    """round(numerator / denominator, 2) * 100 as a long, half away from zero; NULL when n is 0."""
    a, n = _sql(numerator), _sql(denominator)
    if a is not None and n is not None:
        return F.expr(_hundredths_sql(a, n))
    a_col = (F.col(numerator) if isinstance(numerator, str) else numerator).cast("long")
    n_col = (F.col(denominator) if isinstance(denominator, str) else denominator).cast("long")
    sign = F.when(a_col < 0, F.lit(-1).cast("long")).otherwise(F.lit(1).cast("long"))
    return F.when(n_col != 0, sign * int_div(F.abs(a_col) * 200 + n_col, n_col * 2))


def int_div(x: Column, m: Column) -> Column:
    """Exact floor division of non-negative longs.

    ``x - pmod(x, m)`` is an exact multiple of ``m``, so its decimal quotient
    has no fractional part and converts to a long without rounding."""
    exact = (x - F.pmod(x, m)).cast("decimal(38,0)") / m.cast("decimal(38,0)")
    return exact.cast("long")


def to_decimal(hundredths_col: Column, precision: int) -> Column:
    return (hundredths_col.cast("decimal(38,0)") / F.lit(100)).cast(f"decimal({precision},2)")


def pct_2dp(count: Column | str, total: Column | str, precision: int = 5) -> Column:
    """100 * count / total rounded to two decimals as ``decimal(precision, 2)``."""
    c, n = _sql(count), _sql(total)
    if c is not None and n is not None:
        return F.expr(_decimal_sql(_hundredths_sql(f"CAST({c} AS BIGINT) * 100", n), precision))
    c_col = F.col(count) if isinstance(count, str) else count
    return to_decimal(hundredths(c_col.cast("long") * 100, total), precision)


def mean_2dp(total: Column | str, count: Column | str, precision: int = 10) -> Column:
    """total / count rounded to two decimals as ``decimal(precision, 2)``."""
    t, n = _sql(total), _sql(count)
    if t is not None and n is not None:
        return F.expr(_decimal_sql(_hundredths_sql(t, n), precision))
    return to_decimal(hundredths(total, count), precision)
