"""Display labels of the dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_label(value: Column | str, decimals: int) -> Column:
    """Value rounded half away from zero to ``decimals`` places, with thousands
    separators, a leading ``-`` when negative and a trailing ``%``.

    ``format_number`` rounds half to even, so the value is rounded first."""
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(F.format_number(F.round(v, decimals), decimals), F.lit("%"))


def ratio_label(part: str, whole: str, decimals: int) -> Column:
    """``100 * part / whole`` with a trailing ``%``, rounded once from the exact value, half away from zero.

    Both columns hold non-negative whole numbers."""
    scale = 10**decimals
    digits = f"((200 * {scale} * cast({part} AS bigint) + {whole}) div (2 * {whole}))"
    tail = f", '.', lpad({digits} % {scale}, {decimals}, '0')" if decimals else ""
    return F.expr(f"concat({digits} div {scale}{tail}, '%')")
