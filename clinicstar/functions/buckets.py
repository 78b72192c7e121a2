"""Bucketing rules used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-hour start-time buckets as the dashboard labels them; both end buckets
# are open, so 07:30 falls in the first and 19:15 in the last.
HOUR_BUCKETS = ("8-10", "10-12", "12-2", "2-4", "4-6")
# The dashboard lists buckets by their leading number: 2, 4, 8, 10, 12.
BUCKET_DISPLAY_ORDER = ("2-4", "4-6", "8-10", "10-12", "12-2")

# Booking lead-time bands, in days, and their display order.
WAIT_BANDS = ("<0", "0", "1-7", "8-14", "15-30", "31-90", "91+")

# Patient age bands at the visit.
AGE_BANDS = ("<0", "0-17", "18-34", "35-49", "50-64", "65+")


def start_hour(start_time: Column | str = "StartTime") -> Column:
    c = F.col(start_time) if isinstance(start_time, str) else start_time
    return F.substring(c, 1, 2).try_cast("int")


def hour_bucket(start_time: Column | str = "StartTime") -> Column:
    h = start_hour(start_time)
    return (F.when(h < 10, "8-10").when(h < 12, "10-12").when(h < 14, "12-2")
            .when(h < 16, "2-4").when(h.isNotNull(), "4-6"))


def position_in(col: Column | str, labels: tuple[str, ...]) -> Column:
    """1-based position of a label in a fixed display order."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array_position(F.array(*[F.lit(x) for x in labels]), c).cast("int")


def wait_band(wait_days: Column | str = "WaitDays") -> Column:
    w = F.col(wait_days) if isinstance(wait_days, str) else wait_days
    return (F.when(w < 0, "<0").when(w == 0, "0").when(w <= 7, "1-7").when(w <= 14, "8-14")
            .when(w <= 30, "15-30").when(w <= 90, "31-90").when(w.isNotNull(), "91+"))


def age_band(age: Column | str) -> Column:
    """The band of an age in years; visits before the birth, such as prenatal ones, are a band of their own."""
    a = F.col(age) if isinstance(age, str) else age
    return (F.when(a < 0, "<0").when(a < 18, "0-17").when(a < 35, "18-34").when(a < 50, "35-49")
            .when(a < 65, "50-64").when(a.isNotNull(), "65+"))


def zip3(zip_code: Column | str = "ZipCode") -> Column:
    """First three characters of the zip code, leading zeros kept; NULL stays NULL."""
    z = F.col(zip_code) if isinstance(zip_code, str) else zip_code
    return F.substring(z, 1, 3)
