"""Status rules.

The source keys appointment outcomes as free text.  The warehouse reads a
status the way the source database compares text by default: case does not
matter and trailing spaces are ignored, so ``'noshow '`` counts as a no-show
while ``' Completed'`` (leading space), ``'No Show'`` and ``'Cancelled'`` are
not recognised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical outcomes and the normalised spelling that selects each of them.
CANONICAL = {
    "completed": "Completed",
    "noshow": "NoShow",
    "canceled": "Canceled",
    "rescheduled": "Rescheduled",
}

FLAG_COLUMNS = {
    "IsCompleted": "completed",
    "IsNoShow": "noshow",
    "IsCanceled": "canceled",
    "IsRescheduled": "rescheduled",
}


def normalised(status: Column | str) -> Column:
    """Lower-cased status with trailing spaces removed."""
    col = F.col(status) if isinstance(status, str) else status
    return F.lower(F.rtrim(col))


def canonical_status(status: Column | str = "Status") -> Column:
    """The canonical outcome a keyed status maps to, or NULL."""
    s = normalised(status)
    expr = None
    for spelling, name in CANONICAL.items():
        expr = (F.when(s == spelling, F.lit(name)) if expr is None
                else expr.when(s == spelling, F.lit(name)))
    return expr


def status_flags(status: Column | str = "Status") -> dict[str, Column]:
    """The four outcome flags of the fact table; an unrecognised status sets none.

    A NULL status sets no flag either (false, not NULL)."""
    s = normalised(status)
    return {name: F.coalesce(s == spelling, F.lit(False)) for name, spelling in FLAG_COLUMNS.items()}


def is_exact_no_show(status: Column | str = "Status") -> Column:
    """The dashboard's own no-show test: the status is exactly ``NoShow``."""
    col = F.col(status) if isinstance(status, str) else status
    return F.coalesce(col == "NoShow", F.lit(False))


def cancel_reason(status: Column | str = "Status") -> Column:
    """``Patient request`` for cancelled or rescheduled visits, NULL otherwise."""
    s = normalised(status)
    return F.when(s.isin("canceled", "rescheduled"), F.lit("Patient request"))
